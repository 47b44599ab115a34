"""lmpflow: wholesale electricity price reports as Spark jobs.

Day-ahead (DAM), real-time (RTM) and ancillary-service (AS) price reports are
listed, chosen per delivery day, read, normalised into hourly series that keep
the repeated autumn hour distinct, merged into a de-duplicated history and
published as one gzip CSV per curve, node and month.
"""

__version__ = "0.1.0"

"""Table schemas and the fixed market vocabulary.

Every table in the library is flat. Report text is kept as text until the
feed transforms parse it, so that a malformed value can be quarantined with
its reason instead of failing a whole scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Market identifier used in published keys and in the canonical price table.
ISO = "ercot"

# Listing prefixes of the three report feeds in the source bucket.
FEED_PREFIXES = {
    "dam": "00012331/",
    "as": "00012329/",
    "rtm": "00012301/",
}

# Ancillary-service product names in the reports and the published curve each
# one becomes.
AS_PRODUCT_CURVES = {
    "REGUP": "regup",
    "REGDN": "regdown",
    "RRS": "spin",
    "NSPIN": "nonspin",
}

# Published ancillary-service curves, in output column order.
AS_CURVES = ["regup", "regdown", "spin", "nonspin"]

# Hubs that receive a copy of every system-wide ancillary-service curve.
AS_HUBS = [
    "ANCSVCS_HB_NORTH",
    "ANCSVCS_HB_SOUTH",
    "ANCSVCS_HB_WEST",
    "ANCSVCS_HB_HOUSTON",
    "ANCSVCS_HB_PAN",
]

# First delivery day of the price history.
HISTORY_START = "2022-01-01"

# Default market time zone for wall-clock report times.
MARKET_TZ = "America/Chicago"

DAM_REPORT_COLUMNS = ["DeliveryDate", "HourEnding", "SettlementPoint", "SettlementPointPrice", "DSTFlag"]
AS_REPORT_COLUMNS = ["DeliveryDate", "HourEnding", "AncillaryType", "MCPC", "DSTFlag"]
RTM_REPORT_COLUMNS = [
    "DeliveryDate",
    "DeliveryHour",
    "DeliveryInterval",
    "SettlementPointName",
    "SettlementPointPrice",
    "DSTFlag",
]

REPORT_COLUMNS = {"dam": DAM_REPORT_COLUMNS, "as": AS_REPORT_COLUMNS, "rtm": RTM_REPORT_COLUMNS}

DAM_REPORT = T.StructType(
    [
        T.StructField("DeliveryDate", T.StringType()),
        T.StructField("HourEnding", T.StringType()),
        T.StructField("SettlementPoint", T.StringType()),
        T.StructField("SettlementPointPrice", T.DoubleType()),
        T.StructField("DSTFlag", T.StringType()),
    ]
)

AS_REPORT = T.StructType(
    [
        T.StructField("DeliveryDate", T.StringType()),
        T.StructField("HourEnding", T.StringType()),
        T.StructField("AncillaryType", T.StringType()),
        T.StructField("MCPC", T.DoubleType()),
        T.StructField("DSTFlag", T.StringType()),
    ]
)

RTM_REPORT = T.StructType(
    [
        T.StructField("DeliveryDate", T.StringType()),
        T.StructField("DeliveryHour", T.IntegerType()),
        T.StructField("DeliveryInterval", T.IntegerType()),
        T.StructField("SettlementPointName", T.StringType()),
        T.StructField("SettlementPointPrice", T.DoubleType()),
        T.StructField("DSTFlag", T.StringType()),
    ]
)

REPORT_SCHEMAS = {"dam": DAM_REPORT, "as": AS_REPORT, "rtm": RTM_REPORT}

# Hourly rows of one published series, as typed values.
PUBLISHED_ROW = T.StructType(
    [
        T.StructField("output_key", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("repeated_hour_flag", T.IntegerType()),
    ]
)

# The canonical long price table that holds every feed.
PRICES = T.StructType(
    [
        T.StructField("curve", T.StringType()),
        T.StructField("iso", T.StringType()),
        T.StructField("node", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("repeated_hour_flag", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

# One row of a report listing.
LISTING = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

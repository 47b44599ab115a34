"""Column functions shared by every feed."""

from lmpflow.functions.clock import (
    fall_back_day,
    flag_code,
    hour_ending_number,
    hour_start,
    hours_in_day,
    report_date,
    spring_forward_day,
)
from lmpflow.functions.keys import curve_name, delivery_day, feed_of, file_date, is_readable, key_part, output_key

__all__ = [
    "curve_name",
    "delivery_day",
    "fall_back_day",
    "feed_of",
    "file_date",
    "flag_code",
    "hour_ending_number",
    "hour_start",
    "hours_in_day",
    "is_readable",
    "key_part",
    "output_key",
    "report_date",
    "spring_forward_day",
]

"""Column expressions shared by the reports, cleaning and profiling jobs."""

from civicdesk.functions.expressions import (
    created_window,
    duration_micros,
    duration_seconds,
    is_blank,
    is_known_borough,
    is_valid_duration,
    month_of,
    ratio_half_up,
    text_length,
    wall_clock_micros,
)
from civicdesk.functions.parsing import (
    empty_to_null,
    key_status,
    parse_coordinate,
    parse_key,
    parse_timestamp,
)

__all__ = [
    "created_window",
    "duration_micros",
    "duration_seconds",
    "empty_to_null",
    "is_blank",
    "is_known_borough",
    "is_valid_duration",
    "key_status",
    "month_of",
    "parse_coordinate",
    "parse_key",
    "parse_timestamp",
    "ratio_half_up",
    "text_length",
    "wall_clock_micros",
]

"""Column expressions shared by the operators and jobs."""

from eventide.functions.text import compact_json, decimal_or_empty, space_tokens
from eventide.functions.time import (
    ceil_to,
    epoch_millis,
    epoch_seconds,
    floor_to,
    parse_utc,
    seconds_of,
    utc_day,
)

__all__ = [
    "ceil_to",
    "compact_json",
    "decimal_or_empty",
    "epoch_millis",
    "epoch_seconds",
    "floor_to",
    "parse_utc",
    "seconds_of",
    "space_tokens",
    "utc_day",
]

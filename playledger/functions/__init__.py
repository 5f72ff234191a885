"""Column expressions used across the library (all JVM-side built-ins)."""

from playledger.functions.keys import (
    blank_to_null,
    business_key,
    first_nonblank,
    is_blank,
)
from playledger.functions.time import (
    MAX_EPOCH,
    RANGE_SPANS,
    calendar_parts,
    epoch_of,
    epoch_to_ts,
    epoch_status,
    parse_added_at,
    parse_epoch,
    ts_to_epoch,
    window_start_epoch,
)

__all__ = [
    "MAX_EPOCH", "RANGE_SPANS", "blank_to_null", "business_key", "calendar_parts",
    "epoch_of", "epoch_status", "epoch_to_ts", "first_nonblank", "is_blank",
    "parse_added_at", "parse_epoch", "ts_to_epoch", "window_start_epoch",
]

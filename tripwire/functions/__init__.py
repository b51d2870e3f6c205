"""Column-expression helpers shared by every job."""

from tripwire.functions.atoms import (
    DAY_MS,
    DEFAULT_TRAILING_MS,
    NO_TRAILING,
    OPEN_END_SENTINEL,
    atom_text,
    bucket_of,
    in_range,
    open_end,
    open_start,
    props_match,
    sorted_entries,
    start_or_zero,
    utc_day,
)

__all__ = [
    "DAY_MS", "DEFAULT_TRAILING_MS", "NO_TRAILING", "OPEN_END_SENTINEL", "atom_text",
    "bucket_of", "in_range", "open_end", "open_start", "props_match", "sorted_entries",
    "start_or_zero", "utc_day",
]

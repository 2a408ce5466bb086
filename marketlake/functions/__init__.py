"""Column expressions: text tidying, safe parsing, exact rounding and calendar parts.

Every helper returns a `Column` built from Spark's built-in functions, so it stays inside
whole-stage code generation and needs no Python worker.
"""

from marketlake.functions.numeric import (
    exact_avg,
    exact_sum,
    guarded_ratio,
    round_half_up,
    share,
)
from marketlake.functions.text import (
    collapse_whitespace,
    display_label,
    fold_accents,
    is_blank,
    normalize_text,
    null_if_blank,
    plain_int,
)
from marketlake.functions.time import (
    parse_timestamp,
    short_day_name,
    to_utc_timestamp_text,
)

__all__ = [
    "collapse_whitespace",
    "display_label",
    "exact_avg",
    "exact_sum",
    "fold_accents",
    "guarded_ratio",
    "is_blank",
    "normalize_text",
    "null_if_blank",
    "parse_timestamp",
    "plain_int",
    "round_half_up",
    "share",
    "short_day_name",
    "to_utc_timestamp_text",
]

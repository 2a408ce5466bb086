"""Time parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: str | Column, *patterns: str) -> Column:
    """The first pattern that parses the text wins; NULL when none does (never raises)."""
    pats = patterns or ("yyyy-MM-dd HH:mm:ss",)
    return F.coalesce(*[F.try_to_timestamp(_c(col), F.lit(p)) for p in pats])


def short_day_name(col: str | Column) -> Column:
    """Mon, Tue, ... Sun for a timestamp or date."""
    return F.date_format(_c(col), "E")


def to_utc_timestamp_text(col: str | Column) -> Column:
    """ISO-8601 text with an offset, read as the instant it denotes."""
    return F.try_to_timestamp(_c(col), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))

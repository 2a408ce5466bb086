"""Text expressions used by the cleaning jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# Accented letters folded to their plain letter (applied after lower-casing), and the
# plain letters they become, position by position.
ACCENTED = "áàãâäéèêëíìîïóòõôöúùûüçñýÿ"
PLAIN = "aaaaaeeeeiiiiooooouuuucnyy"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def collapse_whitespace(col: str | Column) -> Column:
    """Every run of ASCII whitespace becomes one space; NULL stays NULL."""
    return F.regexp_replace(_c(col), ASCII_WHITESPACE_RUN, " ")


def normalize_text(col: str | Column, case: str | None = "lower") -> Column:
    """Collapse whitespace runs, trim, then set the case (`lower`, `upper` or None)."""
    out = F.trim(collapse_whitespace(col))
    if case == "lower":
        return F.lower(out)
    if case == "upper":
        return F.upper(out)
    return out


def fold_accents(col: str | Column) -> Column:
    """Lower-case, map accented letters to plain ones, keep only a-z and space (no trim)."""
    return F.regexp_replace(F.translate(F.lower(_c(col)), ACCENTED, PLAIN), "[^a-z ]", "")


def display_label(col: str | Column) -> Column:
    """Underscores to spaces, then each space-separated word capitalised, the rest lower-case."""
    return F.initcap(F.regexp_replace(_c(col), "_", " "))


def is_blank(col: str | Column) -> Column:
    """True when the text is empty after trimming spaces (NULL on NULL)."""
    return F.trim(_c(col)) == F.lit("")


def null_if_blank(col: str | Column) -> Column:
    """NULL for empty-after-trim text, the text otherwise."""
    c = _c(col)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def plain_int(col: str | Column) -> Column:
    """The trimmed text as an int when it is a plain integer, else NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))

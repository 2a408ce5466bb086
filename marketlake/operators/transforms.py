"""Small table transforms used by the cleaning and report jobs."""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import round_half_up


def lowercase_columns(df: DataFrame) -> DataFrame:
    """All column names lower-cased."""
    return df.toDF(*[c.lower() for c in df.columns])


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each named column with its constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def clamp_min(df: DataFrame, col: str, floor: float) -> DataFrame:
    """Raise values below `floor` to it; NULL stays NULL (unlike `greatest`, which skips NULL)."""
    c = F.col(col)
    return df.withColumn(col, F.when(c < floor, F.lit(floor).cast(df.schema[col].dataType)).otherwise(c))


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast named columns; strict casts fail the job on a bad value, safe casts give NULL."""
    return df.withColumns({c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()})


def parse_dirty_number(col: str | Column, marks: Sequence[str] = (",",), null_text: str = "null") -> Column:
    """Text number with the literal `null` as NULL and any of `marks` used as the decimal point."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.when(c != null_text, c)
    if marks:
        text = F.regexp_replace(text, "[" + "".join("\\" + m if m in "]^\\-" else m for m in marks) + "]", ".")
    return text.try_cast("double")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Positional bag union; columns take the first input's names."""
    return reduce(DataFrame.union, dfs)


def global_dense_rank(df: DataFrame, order: Sequence[Column], out: str = "rnk") -> DataFrame:
    """Dense rank over the whole frame; meant for aggregated frames (the window has no partition)."""
    return df.withColumn(out, F.dense_rank().over(Window.orderBy(*order)))


def share_of_total(df: DataFrame, col: str, out: str, places: int = 4) -> DataFrame:
    """`col` divided by its grand total over an aggregated frame, rounded half-up."""
    total = F.sum(col).over(Window.partitionBy())
    return df.withColumn(out, round_half_up(F.try_divide(F.col(col).cast("decimal(24,8)"),
                                                         total.cast("decimal(24,8)")), places))


def running_total(df: DataFrame, col: str, order: Sequence[Column], out: str) -> DataFrame:
    """Cumulative sum of `col` in `order` (rows frame); meant for aggregated frames."""
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(col).over(w))


def top_by_rank(df: DataFrame, rank_col: str, n: int) -> DataFrame:
    """Rows ranked n or better, ties kept."""
    return df.where(F.col(rank_col) <= n)

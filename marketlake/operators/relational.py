"""Relational operators built from DataFrame calls.

Each one is planned by Catalyst: keyed windows get a per-group limit before the shuffle, grouped
statistics are aggregated partially on the map side, and small per-group results are joined back
(adaptive execution broadcasts them when their measured size is small).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import round_half_up


@dataclass(frozen=True)
class Order:
    """One sort key: column, direction and where NULLs go."""

    col: str
    desc: bool = False
    nulls_last: bool = True

    def expr(self) -> Column:
        c = F.col(self.col)
        if self.desc:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def _order_exprs(order: Iterable[Order | str]) -> list[Column]:
    return [(o if isinstance(o, Order) else Order(o)).expr() for o in order]


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Order | str]) -> DataFrame:
    """Keep the first row per key in the given order.

    `row_number() == 1` lets Spark insert a partial per-group limit before the shuffle, so a hot
    key is cut down to one row per input partition before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*_order_exprs(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def group_mode(df: DataFrame, keys: Sequence[str], values: Sequence[str], count_col: str = "_mode_cnt",
               tie_order: Sequence[Order | str] | None = None) -> DataFrame:
    """Most frequent value tuple per key, with its row count; ties go by `tie_order` (values ascending).

    Rows are first counted per (key, value) with a partial aggregate, so the window only sees
    distinct pairs.
    """
    counted = df.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias(count_col))
    ties = tie_order if tie_order is not None else list(values)
    return dedupe_by_key(counted, keys, [Order(count_col, desc=True), *ties])


def impute_group_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str], places: int = 0,
                      as_type: str = "int") -> DataFrame:
    """Fill NULLs with the group mean rounded half-up; a group with no value stays NULL.

    The means are a grouped aggregate joined back on the keys (NULL keys match each other).
    """
    means = df.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(
        *[round_half_up(F.avg(F.col(c).cast("decimal(30,8)")), places, as_type).alias(f"_mean_{c}") for c in cols]
    )
    joined = df.join(means, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys], "left")
    filled = {c: F.coalesce(F.col(c), F.col(f"_mean_{c}").cast(df.schema[c].dataType)) for c in cols}
    return joined.withColumns(filled).select(*df.columns)


def impute_group_median(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> tuple[DataFrame, Column]:
    """Fill NULLs with the exact group median (mean of the middle two when even) as double.

    Returns the filled frame and the name of a column counting filled cells per row.
    """
    meds = df.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(
        *[F.median(F.col(c).cast("double")).alias(f"_med_{c}") for c in cols])
    joined = df.join(meds, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys], "left")
    filled = sum((F.when(F.col(c).isNull() & F.col(f"_med_{c}").isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    out = joined.withColumns({
        **{c: F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")) for c in cols},
        "filled_cells": filled.cast("int"),
    }).select(*df.columns, "filled_cells")
    return out, F.col("filled_cells")


def bucketize(col: str | Column, rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """First rule whose condition is true gives the label; otherwise (NULL too) the default."""
    c = None
    for cond, label in rules:
        c = F.when(cond, label) if c is None else c.when(cond, label)
    return c.otherwise(default) if c is not None else F.lit(default)


def optional_filters(df: DataFrame, tests: Sequence[tuple[object, Column]]) -> DataFrame:
    """Apply each predicate whose parameter is not None; a None parameter switches its test off."""
    for param, predicate in tests:
        if param is not None:
            df = df.where(predicate)
    return df


def lookup_with_fallback(df: DataFrame, lookup: DataFrame, on: str, value: str, out: str) -> DataFrame:
    """Left lookup of `value` by `on`; rows without a match keep their own `on` value in `out`."""
    lk = lookup.select(F.col(on).alias("_lk_key"), F.col(value).alias("_lk_val"))
    joined = df.join(lk, df[on] == lk["_lk_key"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_lk_val"), df[on])).drop("_lk_key", "_lk_val")


def join_child_summaries(parent: DataFrame, key: str, children: Sequence[DataFrame]) -> DataFrame:
    """Left-join child tables already aggregated to one row per key, so parent rows never multiply."""
    out = parent
    for child in children:
        out = out.join(child, key, "left")
    return out


def top_k(df: DataFrame, order: Sequence[Order | str], k: int) -> DataFrame:
    """The first k rows in order (planned as a take-ordered top-k, no global sort)."""
    return df.orderBy(*_order_exprs(order)).limit(k)


def running_share(df: DataFrame, count_col: str, order: Sequence[Order | str], out: str, places: int = 3) -> DataFrame:
    """Running total of `count_col` in `order`, divided by the grand total, rounded half-up.

    Meant for aggregated inputs (one row per group): the running window has no partition key.
    """
    w = Window.orderBy(*_order_exprs(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy()
    ratio = F.try_divide(F.sum(count_col).over(w).cast("decimal(20,0)"), F.sum(count_col).over(total).cast("decimal(20,0)"))
    return df.withColumn(out, round_half_up(ratio, places))


def exact_quantile(df: DataFrame, col: str, q: float) -> float | None:
    """Exact q-quantile of a column with linear interpolation between closest ranks.

    Rows are first counted per value, so a very common value is one row. The values are range-partitioned
    and checkpointed once (range bounds are sampled, so this must not be repeated). The rows of each
    partition give the offsets of the others, so every value gets its ranks without a sort in one task.
    Only the values around the quantile's position reach the driver. NULLs are ignored; None when there
    is no value.
    """
    from marketlake.session import work_root

    work_root(df.sparkSession)  # makes sure a shared checkpoint folder is set
    counted = df.select(F.col(col).cast("double").alias("v")).where("v is not null").groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = counted.repartitionByRange(parts, "v").withColumn("pid", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy("pid").agg(F.sum("n").alias("rows"))
    total = sums.agg(F.sum("rows").alias("n")).first()["n"]
    if not total:
        return None
    offsets = sums.select("pid", F.coalesce(F.sum("rows").over(
        Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    pos = q * (total - 1)
    lo, hi = int(pos // 1), int(-(-pos // 1))
    upto = F.col("offset") + F.sum("n").over(Window.partitionBy("pid").orderBy("v"))
    ranks = ranged.join(offsets, "pid").withColumn("end", upto).withColumn("begin", F.col("end") - F.col("n"))
    around = ranks.where((F.col("begin") <= hi) & (F.col("end") > lo)).select("begin", "v").orderBy("v").collect()
    low, high = around[0]["v"], around[-1]["v"]  # one value or two
    return low + (high - low) * (pos - lo)


def sequence_within_key(df: DataFrame, key: str, order: Sequence[str], next_of: str,
                        seq_col: str = "_seq", next_col: str = "_next") -> DataFrame:
    """Number rows 1, 2, ... within each key in `order`, and give each row the next row's `next_of`.

    Equivalent to `row_number()` and `lead(next_of)` over a window partitioned by `key`, but a
    key holding a large share of the rows is not sorted in one task: rows are range-partitioned
    on (key, order) and checkpointed, so a hot key spans many partitions. Each (partition, key)
    segment gets its offset from the segments before it (one row per segment), and a row's next
    value is the following row of its partition, or the first row of the key's next segment.
    Order columns must not be NULL.
    """
    ranged = _by_range(df, [key, *order])
    segments = ranged.groupBy("_pid", key).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"),
        F.min_by(next_of, "_idx").alias("_first_val"))
    by_key = Window.partitionBy(key).orderBy("_pid")
    segments = segments.select(
        "_pid", key, "_first", "_n",
        F.coalesce(F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first_val").over(by_key).alias("_next_seg_val"))
    following = ranged.select("_pid", (F.col("_idx") - 1).alias("_idx"), F.col(next_of).alias("_next_in"))
    joined = (ranged.join(segments, ["_pid", key]).join(following, ["_pid", "_idx"], "left"))
    pos = F.col("_idx") - F.col("_first")
    return joined.select(
        *df.columns,
        (F.col("_offset") + pos + 1).cast("int").alias(seq_col),
        F.when(pos + 1 < F.col("_n"), F.col("_next_in")).otherwise(F.col("_next_seg_val")).alias(next_col),
    )


def _by_range(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """The rows in order over all partitions, checkpointed, with `_pid` (partition) and `_idx` (place in it).

    A key that holds a large share of the rows spans many partitions. Range bounds are sampled, so rows must be
    dealt once and kept; hence the checkpoint.
    """
    from marketlake.session import work_root

    work_root(df.sparkSession)
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("_mid", F.monotonically_increasing_id()).checkpoint())
    return ranged.withColumns({"_pid": F.shiftright("_mid", 33), "_idx": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))}).drop("_mid")


def as_of_join(rows: DataFrame, events: DataFrame, key: str, at: str, since: str, order: Sequence[str] = (),
               out: str = "event") -> DataFrame:
    """Each row with `out`: the latest event of its `key` whose time `since` isn't after the row's time `at`.

    Events of one time are taken by `order`, the last one winning. `out` is a struct of the event's columns, NULL if
    there is no such event, or if the row's key or time is NULL. Events without key or time are ignored.

    Rows and events are sorted together by key and time, range by range, so the rows of a popular key are
    spread over many tasks. Within a range the latest event is carried along; what an earlier range carries
    into it comes from one row for each key and range.
    """
    kinds = {"_event": F.struct(*events.columns), "_row": F.struct(*rows.columns), "_tie": F.struct(F.lit(0).alias("_none"), *order)}
    types = {"_row": rows.select(kinds["_row"]).schema[0].dataType,
             **{n: events.select(kinds[n]).schema[0].dataType for n in ("_event", "_tie")}}
    missing = {n: F.lit(None).cast(t).alias(n) for n, t in types.items()}
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    marks = events.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_at"), F.lit(0).alias("_kind"), kinds["_tie"].alias("_tie"),
        F.lit(0).cast("long").alias("_spread"), kinds["_event"].alias("_event"), missing["_row"])
    asked = rows.where(known).select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_kind"), missing["_tie"],
        F.xxhash64(*rows.columns).alias("_spread"), missing["_event"], kinds["_row"].alias("_row"))
    ranged = _by_range(marks.unionByName(asked), ["_key", "_at", "_kind", "_tie", "_spread"])

    segments = ranged.groupBy("_pid", "_key").agg(F.max_by("_event", F.when(F.col("_kind") == 0, F.col("_idx"))).alias("_last"))
    before = Window.partitionBy("_key").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = segments.select("_pid", "_key", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    upto = Window.partitionBy("_pid", "_key").orderBy("_idx")
    found = (ranged.withColumn("_latest", F.last("_event", ignorenulls=True).over(upto)).where(F.col("_kind") == 1)
             .join(carried, ["_pid", "_key"]).select("_row.*", F.coalesce("_latest", "_carried").alias(out)))
    return found.unionByName(rows.where(~known).withColumn(out, F.lit(None).cast(types["_event"])))


def dense_rank_of(df: DataFrame, col: str, out: str, desc: bool = False) -> DataFrame:
    """Add the dense rank of a column's value over the whole table: equal values share a rank, the next gets the next.

    NULL has a NULL rank and uses none up. Distinct values are ranked range by range, each range starting after the
    ranks of those before it, so no task sees the whole table.
    """
    values = df.select(F.col(col).alias("_value")).where("_value is not null").distinct()
    values = values.withColumn("_order", F.col("_value") * (-1 if desc else 1))
    ranged = _by_range(values, ["_order"])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranks = ranged.join(offsets, "_pid").select("_value", (F.col("_before") + F.col("_idx") + 1).cast("int").alias(out))
    return df.join(ranks, F.col(col) == F.col("_value"), "left").drop("_value")

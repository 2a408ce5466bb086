"""Shards of nearly equal size in bytes, in which equal texts stay together.

The Karmarkar-Karp differencing method balances indivisible groups: every group starts as a partial
partition (its size in one shard, nothing in the others); the two partial partitions with the
largest spread are combined in opposite order, largest shard with smallest, until one is left. Spark
deals the groups out, each task differences its own share down to one partial partition, and the few
numbers of those (tasks x shards) are differenced in turn.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.sources.raw import read_raw

OVERHEAD_BYTES = 16
#: Rows of a shard are numbered in so many lanes at once, so that a very large shard isn't one task.
LANES = 256


def difference(partials: list[tuple[list[int], list]], shards: int) -> tuple[list[int], list]:
    """Combine partial partitions into one: sizes by shard and, by shard, a tree of members.

    A partial partition is (sizes in falling order, member trees in the same order). A tree is None,
    a member, or a pair (tree, tree); `members` lists what a tree holds.
    """
    heap = [(sizes[-1] - sizes[0], i, sizes, trees) for i, (sizes, trees) in enumerate(partials)]
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, sizes, trees = heapq.heappop(heap)
        spread, tie, others, other_trees = heap[0]
        joined = sorted(((a + b, k) for k, (a, b) in enumerate(zip(sizes, reversed(others)))), reverse=True)
        both = [x if y is None else y if x is None else (x, y) for x, y in zip(trees, reversed(other_trees))]
        sizes = [s for s, _ in joined]
        heapq.heapreplace(heap, (sizes[-1] - sizes[0], order, sizes, [both[k] for _, k in joined]))
        order += 1
    return heap[0][2:] if heap else ([0] * shards, [None] * shards)


def members(tree) -> Iterator:
    """The members that a tree of `difference` holds."""
    todo = [tree]
    while todo:
        x = todo.pop()
        if isinstance(x, tuple):
            todo.extend(x)
        elif x is not None:
            yield x


def balanced_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal documents into `shards` shards of nearly equal bytes; equal texts share a shard.

    A document's size is its text's UTF-8 bytes plus 16. NULL and empty texts form one group.
    Repeated rows are kept, each with a slot of its own. A group larger than a fair share fills its
    shard alone; it is never split. Returns doc_id, size, text_crc32, shard and slot (from 0,
    without gaps in a shard). An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
                        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("copies"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def difference_share(batches):
        groups = [pair for b in batches for pair in zip(b["bytes"].to_pylist(), b["copies"].to_pylist())]
        groups.sort()
        if not groups:
            return
        rest = [0] * (shards - 1)
        sizes, trees = difference([([n, *rest], [g, *([None] * (shards - 1))]) for n, g in groups], shards)
        share = int(groups[0][1].hex()[:15], 16)  # names the share: no other holds this group
        for bundle, (size, tree) in enumerate(zip(sizes, trees)):
            keys = list(members(tree))
            yield pa.RecordBatch.from_pydict(
                {"copies": keys, "share": [share] * len(keys), "bundle": [bundle] * len(keys),
                 "bundle_bytes": [size] * len(keys)},
                pa.schema([("copies", pa.binary()), ("share", pa.int64()), ("bundle", pa.int32()), ("bundle_bytes", pa.int64())]))

    groups = sized.groupBy("copies").agg(F.sum("size").alias("bytes")).repartition(tasks, "copies")
    bundled = stored(groups.mapInArrow(difference_share, "copies binary, share long, bundle int, bundle_bytes long"), "shares")

    # One row for each task and shard comes here, whatever the number of documents.
    partials: dict[int, list[tuple[int, tuple[int, int]]]] = {}
    for r in bundled.select("share", "bundle", "bundle_bytes").distinct().collect():
        partials.setdefault(r["share"], []).append((r["bundle_bytes"], r["bundle"]))
    starts = []
    for share, bundles in sorted(partials.items()):
        bundles = sorted(bundles, reverse=True)
        empty = shards - len(bundles)
        starts.append(([n for n, _ in bundles] + [0] * empty, [f"{share}:{b}" for _, b in bundles] + [None] * empty))
    _, trees = difference(starts, shards)
    placed = [(*map(int, m.split(":")), shard) for shard, tree in enumerate(trees) for m in members(tree)]
    places = spark.createDataFrame(placed, "share long, bundle int, shard int")

    lane = F.pmod(F.xxhash64("doc_id", "copies"), F.lit(LANES)).cast("int")
    dealt = stored(sized.join(bundled.join(F.broadcast(places), ["share", "bundle"]).select("copies", "shard"), "copies")
                   .select("doc_id", "size", "text_crc32", "shard", lane.alias("lane")), "dealt")
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "lane").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = dealt.withColumn("at", F.row_number().over(Window.partitionBy("shard", "lane").orderBy("doc_id", "text_crc32")))
    return numbered.join(F.broadcast(offsets), ["shard", "lane"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("at") - 1).cast("long").alias("slot"))


def run_balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return balanced_shards(read_raw(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

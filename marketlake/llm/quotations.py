"""Conversations from messages that quote each other.

Lines that begin with `>` are quoted, and each further `>` is a level deeper: level 1 is the message
replied to, level 2 the one before it. The quoted passages are hashed in a normal form and joined to
the messages they come from: whole levels first, and for partial quotes each sentence. The longest run of levels
that matches names the parent, so that a common phrase doesn't tie unrelated threads together; of equal
matches, the latest earlier message is the parent. Where it is known who wrote to whom, a message from the one who is
answered goes first, and a short phrase proves nothing between strangers. DataFrame functions do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.operators.relational import sequence_within_key
from marketlake.sources.raw import read_raw

MARKS = r"^(\s*>)+ ?"
#: Lines that mail programs put above a quote, in several languages.
INTRODUCTION = r"(?i)^\s*(on|em|el|am|le|il)\b.*\b(wrote|escreveu|escribi\u00f3|schrieb|\u00e9crit|scritto)\s*:\s*$"
#: A match between the same two people counts more than any number of matching levels.
SAME_PEOPLE = 1000
#: Between others, a quote of fewer characters links nothing if people are known.
STRANGERS_CHARS = 25


def _normal(text: Column) -> Column:
    """Letters and digits in lower case, with one space between words."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Replace `text` by its parts: what was written, and what is quoted at each level.

    body: the unquoted lines, trimmed, without lines that introduce a quote; own: its words; passages: the quoted words of level
    1, 2, ...; own_sentences and quoted_sentences: the words of each sentence of the body and of level 1. NULL counts as the empty text.
    A level without words is an empty passage.
    """
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"[^>]", "")).alias("level"),
        F.regexp_replace(line, MARKS, "").alias("line")))
    written = F.filter(lines, lambda x: ~x["line"].rlike(INTRODUCTION))
    parsed = messages.withColumn("lines", written).drop("text")

    def of_level(level) -> Column:
        return F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["line"]), "\n")

    def sentences(text: Column) -> Column:  # lines may be broken anew in a quote, sentences stay
        return F.array_distinct(F.filter(F.transform(F.split(text, r"(?<=[.!?])\s+|\n\s*\n"), _normal), lambda x: x != ""))

    levels = F.sequence(F.lit(0), F.coalesce(F.array_max(F.transform("lines", lambda x: x["level"])), F.lit(0)))
    texts = parsed.withColumn("texts", F.transform(levels, of_level)).drop("lines")
    texts = texts.withColumns({
        "body": F.regexp_replace(F.col("texts")[0], r"^\s+|\s+$", ""), "normal": F.transform("texts", _normal), "own_sentences": sentences(F.col("texts")[0]),
        "quoted_sentences": F.coalesce(sentences(F.get("texts", F.lit(1))), F.array().cast("array<string>"))}).drop("texts")
    return texts.withColumns({"own": F.col("normal")[0], "passages": F.slice("normal", 2, F.size("normal"))}).drop("normal")


def _keys(levels: Column, sentences: Column, people: str) -> Column:
    """What a passage can be found by: a hash for each beginning of its levels that ends with words (the first, the first
    two, and so on), and for each sentence of the first level. Sentences have 0 levels and weigh as much as they are long.

    Each comes a second time together with `people`, who wrote to whom, if that is known.
    """
    ends = F.filter(F.sequence(F.lit(1), F.size(levels)), lambda n: F.element_at(levels, n) != "")
    whole = F.transform(ends, lambda n: F.struct(n.alias("levels"), F.lit(0).alias("weight"), F.to_json(F.slice(levels, 1, n)).alias("text")))
    parts = F.transform(sentences, lambda x: F.struct(F.lit(0).alias("levels"), F.length(x).alias("weight"), x.alias("text")))
    found = F.concat(F.when(F.size(levels) > 0, whole).otherwise(F.slice(parts, 1, 0)), parts)
    between = F.transform(found, lambda x: F.struct((x["levels"] + SAME_PEOPLE).alias("levels"), x["weight"].alias("weight"),
                                                    F.concat_ws("\n", people, x["text"]).alias("text")))
    telling = F.filter(found, lambda x: F.length(x["text"]) >= STRANGERS_CHARS)
    both = F.when(F.col(people).isNotNull(), F.concat(telling, between)).otherwise(found)
    return F.transform(both, lambda x: F.struct(F.struct(x["levels"].alias("levels"), x["weight"].alias("weight")).alias("ask"),
                                                F.sha2(x["text"], 256).alias("key")))


def _latest_offers(asks: DataFrame, offers: DataFrame) -> DataFrame:
    """message_id, ask and parent_id: for each ask, the latest message before it that offers its key.

    Both have message_id, block and key; blocks are ranges of ids in rising order. Within a block the
    answer is a running maximum, and earlier blocks add one row each, so a key that very many
    messages share is spread over tasks.
    """
    rows = offers.select("key", "block", "message_id", F.col("message_id").alias("offered"), F.lit(None).cast(asks.schema["ask"].dataType).alias("ask")).unionByName(
        asks.select("key", "block", "message_id", F.lit(None).cast(offers.schema["message_id"].dataType).alias("offered"), "ask"))
    here = Window.partitionBy("key", "block").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("key", "block").agg(F.max("offered").alias("last"))
               .select("key", "block", F.max("last").over(before).alias("earlier")).where("earlier is not null"))
    return (rows.withColumn("near", F.max("offered").over(here)).where("ask is not null").join(earlier, ["key", "block"], "left")
            .select("message_id", "ask", F.coalesce("near", "earlier").alias("parent_id")).where("parent_id is not null"))


def link_quotations(messages: DataFrame, with_people: bool = False) -> DataFrame:
    """Order messages (message_id, text) into conversations by what they quote.

    `with_people` heeds the columns sender and recipient too. Returns message_id,
    parent_id (the message replied to; NULL at a start), conversation_id (its first message), depth (replies since that
    one), position (from 1, in the order of ids) and body (the text without quotes). Where several
    messages match equally well, the latest one before the reply is the parent; a parent's id is always
    smaller than its replies'. Rows with a NULL id are left out, and repeated rows count once. An empty table gives no rows.
    """
    names = [F.col("sender"), F.col("recipient")] if with_people else [F.lit(None).cast("string")] * 2
    usable = messages.where(F.col("message_id").isNotNull()).select(
        "message_id", "text", F.concat(names[0], F.lit("\n"), names[1]).alias("wrote"), F.concat(names[1], F.lit("\n"), names[0]).alias("answered"))
    texts = usable.groupBy("message_id").agg(F.min(F.struct("text", "wrote", "answered")).alias("m")).select("message_id", "m.*").repartitionByRange("message_id")
    parsed = stored(parse_quotes(texts.withColumn("block", F.spark_partition_id())), "parsed")

    # What a reply to a message would quote: its own words, then what it quotes itself.
    offered = _keys(F.concat(F.array("own"), "passages"), F.col("own_sentences"), "wrote")
    offers = parsed.select("message_id", "block", F.explode(offered).alias("r")).select("message_id", "block", "r.key")
    asks = parsed.where(F.size("passages") > 0).select("message_id", "block", F.explode(_keys(F.col("passages"), F.col("quoted_sentences"), "answered")).alias("r"))
    parents = (_latest_offers(asks.select("message_id", "block", "r.*"), offers)
               .groupBy("message_id", F.col("ask.levels").alias("levels"), "parent_id").agg(F.sum("ask.weight").alias("weight"))
               .groupBy("message_id").agg(F.max(F.struct("levels", "weight", "parent_id")).alias("best")).select("message_id", "best.parent_id"))

    # Each round doubles how far a message sees towards the start of its conversation.
    up = stored(parsed.select("message_id").join(parents, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"),
        F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth")), "threads")
    while True:
        onward = up.where("depth > 0").select(F.col("message_id").alias("via"), F.col("top").alias("onward"), F.col("depth").alias("steps"))
        further = up.join(onward, up["top"] == onward["via"], "left")
        moved = stored(further.select("message_id", "parent_id", F.coalesce("onward", "top").alias("top"),
                                      (F.col("depth") + F.coalesce("steps", F.lit(0))).alias("depth"),
                                      F.col("via").isNotNull().alias("moved")), "threads")
        up = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    threads = up.join(parsed.select("message_id", "body"), "message_id").withColumnRenamed("top", "conversation_id")
    ordered = sequence_within_key(threads, "conversation_id", ["message_id"], "message_id", "position")
    return ordered.select("message_id", "parent_id", "conversation_id", "depth", "position", "body")


def run_linked_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The mail between buyers and sellers, rebuilt into conversations."""
    mail = read_raw(spark, folder, "messages").withColumnRenamed("body", "text")
    return link_quotations(mail, with_people=True)

"""Language of texts by compression: the dictionary of the right language compresses best.

For each language a sample of its labelled texts becomes a raw-content zstandard dictionary. A text
is compressed with each; the smallest result names the language, and the margin to the next tells how
sure that is. Long texts are compressed in pieces that each start afresh from the dictionary: in one
stream, all but the beginning would refer to the text itself, whatever the language.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.toxicity import in_held_out_fold
from marketlake.sources.raw import read_raw

#: Texts of a language are sampled up to about this many, and a stretch from anywhere in each fills its dictionary.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 400
#: Characters compressed at a time.
PIECE_CHARS = 4000
#: Below this share of bytes saved against the second-best language, a result is not reliable.
MIN_MARGIN = 0.01
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each value of `lang`, the most frequent first, from about 400 texts of each.

    Rows without text, language or letters teach nothing. The sample is chosen by a hash of the
    text, so it is the same on every run.
    """
    usable = labelled.where(F.col("lang").isNotNull()).select("lang", "text")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, SAMPLE_TEXTS / n)))])
    chosen = usable.where(F.col("text").rlike(r"\p{L}")).where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    begin = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    stretches = chosen.select("lang", F.substring("text", begin.cast("int"), F.lit(SAMPLE_CHARS)).alias("stretch")).distinct().collect()
    known = sorted({r["lang"] for r in stretches}, key=lambda k: (-counts[k], k))
    return {k: "\n".join(sorted(r["stretch"].lower() for r in stretches if r["lang"] == k)).encode() for k in known}


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for lang, content in dictionaries:
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        how = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=4000, dict_size=len(content), min_match=3, strategy=zstandard.STRATEGY_BTOPT,
            write_content_size=False, write_dict_id=False)
        words.precompute_compress(compression_params=how)
        out.append((lang, zstandard.ZstdCompressor(dict_data=words, compression_params=how)))
    return out


def identify(text: str | None, compressors: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float]:
    """The best language and its margin: the share of bytes it saves against the second best.

    A text without letters is `und` with margin 0; a single known language has margin 1; ties go to
    the language that comes first, which is the more frequent one.
    """
    if not text or not compressors or not _LETTER.search(text):
        return UNKNOWN, 0.0
    text = text.lower()
    pieces = [text[at : at + PIECE_CHARS].encode() for at in range(0, len(text), PIECE_CHARS)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), i, lang) for i, (lang, c) in enumerate(compressors))
    return sizes[0][2], (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else 1.0


def language_of(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct of `lang`, `margin` (0 to 1) and `reliable` (false where the margin is narrow)."""
    known = tuple(dictionaries.items())
    kind = pa.struct([("lang", pa.string()), ("margin", pa.float64()), ("reliable", pa.bool_())])

    @F.arrow_udf("struct<lang: string, margin: double, reliable: boolean>")
    def best(texts: pa.Array) -> pa.Array:
        compressors = _compressors(known)
        found = [identify(t.as_py(), compressors) for t in texts]
        return pa.array([{"lang": k, "margin": m, "reliable": m >= MIN_MARGIN} for k, m in found], kind)

    return best(text)


def run_language_identification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_raw(spark, sf_dir, "documents")
    held_out = in_held_out_fold(F.col("doc_id"))
    found = language_of(F.col("text"), learn_dictionaries(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.margin").alias("score"),
        F.col("found.reliable").alias("reliable"))

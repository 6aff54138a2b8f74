"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short test item inside a long document is nothing like the document, so
signatures of both sides would hardly ever agree. What counts is containment:
the share of the item's shingles that the document holds. The items are
therefore partitioned by size, and every item gets a sketch of its smallest
shingle hashes, as long as its partition needs: a document that holds enough
of the item can't miss the whole sketch. Documents that hit a sketch are
candidates, and containment is then counted on all shingles.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import with_row_key, written

WORDS = 5
#: Letters of scripts that put no spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese).
_UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}])"


def _words(text: Column) -> Column:
    """Runs of letters and digits in lower case, so neither the punctuation nor
    the line breaks around a copied passage matter. In scripts without spaces,
    every letter is a word."""
    spaced = F.regexp_replace(F.lower(text), _UNSPACED, " $1 ")
    return F.split(F.trim(F.regexp_replace(spaced, r"[^\p{L}\p{N}]+", " ")), " ")


def _run_hashes(length: int) -> Column:
    """One hash per run of ``length`` neighbours in the column ``words``, in text order."""
    at = F.sequence(F.lit(0), F.size("words") - length)
    hashes = F.transform(at, lambda i: F.xxhash64(*(F.get("words", i + n) for n in range(length))))
    return F.when(F.size("words") >= length, hashes).otherwise(F.array().cast("array<bigint>"))


def _shingle_hashes(table: DataFrame, text: Column, lengths: list[int]) -> DataFrame:
    """``table`` with ``hashes``: one per run of each of the ``lengths`` in words."""
    runs = [_run_hashes(n) for n in lengths]
    return table.withColumn("words", _words(text)).withColumn("hashes", runs[0] if len(runs) == 1 else F.concat(*runs)).drop("words")


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    containment: float = 0.75,
) -> DataFrame:
    """Find the documents that hold at least ``containment`` of an item's shingles.

    Shingles are runs of five words; an item of fewer words is one shingle.
    Returns one row per pair: ``doc`` and ``item`` (their ids), ``shared`` and
    ``item_shingles`` (distinct shingles) and ``containment``. No pair above
    the threshold is missed.

    Null and texts without words match nothing. Documents that repeat an id
    count as one; different items that share an id, or have none, are each
    searched and give a row each.
    """
    wanted = items.select(F.col(item_col).alias("item_id"), _words(F.col(item_text_col)).alias("words"))
    wanted = wanted.where(F.get("words", F.lit(0)) != "").distinct()
    length = F.least(F.size("words"), F.lit(WORDS))
    hashes = F.coalesce(*(F.when(length == n, _run_hashes(n)) for n in range(1, WORDS + 1)))
    wanted = wanted.select(
        F.monotonically_increasing_id().alias("item"), "item_id", length.alias("length"), F.array_sort(F.array_distinct(hashes)).alias("hashes")
    )
    wanted = written(wanted, "items")
    lengths = sorted(r["length"] for r in wanted.select("length").distinct().collect()) or [WORDS]
    # sizes from 2^p up to below 2^(p+1) are one partition
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.size("hashes").cast("double"))) + 1) - 1
    sketch = F.slice("hashes", 1, (F.floor(largest * (1 - containment)) + 1).cast("int"))
    sketches = written(wanted.select("item", F.explode(sketch).alias("hash")), "sketches")

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("doc_text"))
    # explode_outer: for explode, Spark first filters on the array's size, which computes it twice
    held = _shingle_hashes(texts, F.col("doc_text"), lengths).select("doc", F.explode_outer("hashes").alias("hash"))
    candidates = written(held.join(sketches, "hash").select("doc", "item").distinct(), "candidates")

    again = texts.join(candidates.select("doc").distinct(), "doc", "left_semi")
    again = _shingle_hashes(again, F.col("doc_text"), lengths).select("doc", F.explode_outer(F.array_distinct("hashes")).alias("hash"))
    all_hashes = wanted.select("item", "item_id", F.size("hashes").alias("item_shingles"), F.explode("hashes").alias("hash"))
    shared = again.join(all_hashes, "hash").distinct().groupBy("doc", "item", "item_id", "item_shingles").agg(F.count(F.lit(1)).alias("shared"))
    found = shared.join(candidates, ["doc", "item"], "left_semi")
    return found.select(
        "doc", F.col("item_id").alias("item"), "shared", "item_shingles", (F.col("shared") / F.col("item_shingles")).alias("containment")
    ).where(F.col("containment") >= containment)


def without_benchmark_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; same columns.

    An item of fewer than five words, such as "House", says nothing inside
    other text. It only counts where it is a whole line or the whole text.
    """
    rows, key = with_row_key(docs)  # ids may be missing or shared
    words = _words(F.col(item_text_col))
    long_items = items.where(F.size(words) >= WORDS)
    found = find_benchmark_items(rows, long_items, key, text_col, item_text_col=item_text_col).select(F.col("doc").alias(key))
    short = items.where((F.size(words) < WORDS) & (F.get(words, F.lit(0)) != "")).select(F.array_join(words, " ").alias("said")).distinct()
    if not short.isEmpty():
        lines = rows.select(key, F.explode(F.array_append(F.split(text_col, r"\R"), F.col(text_col))).alias("line"))
        found = found.unionByName(lines.select(key, F.array_join(_words(F.col("line")), " ").alias("said")).join(short, "said", "left_semi").select(key))
    return rows.join(written(found.distinct(), "leaks"), key, "left_anti").select(*docs.columns)

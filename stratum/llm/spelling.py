"""Spelling variants in a corpus: words one letter apart, led back to the most frequent form.

Pairs are found by pivotal grams. A word's prefix is its three rarest pairs of
neighbouring letters (bigrams), its pivots two of them that don't overlap. One
changed letter spoils at most one pivot, so of two near words the one whose
prefix ends with the rarer bigram has a pivot in the other's prefix.

Joins ask for a merge: both sides grow with the vocabulary. Compressed files make
them look small enough to broadcast, which would gather them on the driver.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import written

_WORD = re.compile(r"[A-Za-z\u00C0-\u00FF]+")
_BUCKETS = 1 << 16


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of every word in all texts: ``word`` and ``n``.

    Words are runs of Latin letters up to U+00FF; A-Z are lower-cased, accented
    letters stay. Null texts have no words.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = Counter()
            for text in batch.iloc[:, 0].dropna():
                words.update(_WORD.findall(text.encode().lower().decode()))  # bytes.lower() changes A-Z only
            if words:
                yield pd.DataFrame(words.items(), columns=["word", "n"])

    counted = docs.select(text_col).mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def lightest_pair(places: list[int], weights: list[int]) -> tuple[int, int]:
    """The two bigrams that don't overlap and weigh least together.

    By dynamic programming: a place's best partner is the lightest of all
    places at least two before it. ``places`` ascend.
    """
    best = partner = None
    before = 0
    for place, weight in zip(places, weights):
        while places[before] <= place - 2:
            partner = min(partner or (weights[before], places[before]), (weights[before], places[before]))
            before += 1
        if partner:
            best = min(best or (weight + partner[0], partner[1], place), (weight + partner[0], partner[1], place))
    return best[1:]


def _bigram_weights(words: DataFrame) -> np.ndarray:
    """How many words hold each bigram, by a hash of 16 bits, whatever the alphabet."""
    bigrams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.col("word").substr(i, F.lit(2)))
    buckets = F.transform(bigrams, lambda bigram: F.crc32(bigram.cast("binary")) % _BUCKETS)
    weights = np.zeros(_BUCKETS, np.int64)
    for row in words.select(F.explode(buckets).alias("bucket")).groupBy("bucket").count().collect():  # at most 65,536 rows
        weights[row["bucket"]] = row["count"]
    return weights


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` that differ by one inserted, deleted or replaced letter.

    ``words`` holds distinct words of at least four letters with their count
    ``n``. Returns each pair both ways, as ``word``, ``near`` and ``near_n``.
    """
    weights = _bigram_weights(words)

    @F.pandas_udf("prefix array<int>, pivots array<int>, last long")
    def grams(batch: pd.Series) -> pd.DataFrame:
        def pick(word: str) -> tuple[list[int], tuple[int, int], int]:
            weight = [int(weights[zlib.crc32(word[i : i + 2].encode()) % _BUCKETS]) for i in range(len(word) - 1)]
            last = sorted(weight)[2]
            prefix = [i for i, w in enumerate(weight) if w <= last]  # all bigrams as rare as the third
            return prefix, lightest_pair(prefix, [weight[i] for i in prefix]), last

        return pd.DataFrame(map(pick, batch), columns=["prefix", "pivots", "last"])

    picked = written(words.select("word", "n", grams("word").alias("grams")).select("word", "n", "grams.*"), "word_grams")
    index, probes = _keyed(picked, "prefix", 0).alias("a"), _keyed(picked, "pivots", 1).alias("b")
    found = index.join(
        probes.hint("merge"),
        (F.col("a.key") == F.col("b.key"))
        & (F.col("b.last") <= F.col("a.last"))
        & ((F.col("a.place") == F.col("b.place")) | (F.col("a.rest") == F.col("b.rest")))
        & (F.levenshtein("a.word", "b.word", 1) == 1),
    )
    ways = [F.struct(F.col(f"{x}.word"), F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")]
    return found.select(F.inline(F.array(*ways))).distinct()


def _keyed(picked: DataFrame, bigrams: str, reach: int) -> DataFrame:
    """A row per bigram in column ``bigrams`` and half of the word, under a key that near words share.

    Cut the indexed word in the middle, and the other word as far from its
    start or its end: one of the two halves is the same in both. Probes don't
    know the indexed word's length, so they try all within ``reach``.
    """
    word, size, half = F.col("word"), F.length("word"), F.floor(F.col("length") / 2).cast("int")
    rows = picked.withColumn("length", F.explode(F.sequence(size - reach, size + reach)))
    rows = rows.withColumn("place", F.explode(bigrams))
    halves = F.array(word.substr(F.lit(1), half), word.substr(size - F.col("length") + half + 1, size))
    rows = rows.select("*", F.posexplode(halves).alias("side", "half"))
    key = F.xxhash64(word.substr(F.col("place") + 1, F.lit(2)), "length", "side", "half")
    return rows.select(key.alias("key"), "word", "n", "last", "place", (size - F.col("place")).alias("rest"))


def group_variants(
    counts: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2
) -> DataFrame:
    """Lead each word back to the spelling it is most likely a variant of.

    ``counts`` holds distinct words and how often each occurs (``word``, ``n``), as
    :func:`count_words` returns them. Words with fewer than ``least_letters``
    letters or ``least_count`` occurrences, and null ones, take no part.

    Returns per word: ``form``, the most frequent word one letter away (ties:
    the first in code-point order), if it occurs at least ``times`` as often,
    else null; ``root``, where following the forms ends (the word itself if it has
    none); ``n``; ``n_near``, the number of words one letter away; and
    ``form_n``. An empty table gives an empty result.
    """
    if least_letters < 4 or times < 2:
        raise ValueError("least_letters must be 4 or more, and times 2 or more")
    taking_part = (F.length("word") >= least_letters) & (F.col("n") >= least_count)
    words = written(counts.where(taking_part).select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    follows = -F.col("best.less") >= times * F.col("n")
    formed = words.join(near.hint("merge"), "word", "left").select(
        "word",
        F.when(follows, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, -F.col("best.less")).alias("form_n"),
    )
    formed = written(formed, "word_forms")
    roots = _ends(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _ends(links: DataFrame) -> DataFrame:
    """Where each chain of ``word`` to ``root`` links ends; every round doubles the links taken at once.

    A form is more frequent than its word by a factor, so there are no cycles
    and chains are short.
    """
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = links.join(onward.hint("merge"), "root", "left")
        links = written(joined.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word_roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")

"""Language identification that weighs all evidence about a text.

For every language, Bayes' rule multiplies

* the likelihood of the text, by character trigrams;
* the likelihood of the language that the markup declares, by how often texts
  of each language are declared so in this corpus;
* a prior of the host, smoothed towards its address suffix (``.de``) and that
  towards the whole corpus, so that a host with few texts says little.

The corpus counts behind the last two come from grouped aggregations over all
rows. A text that no language explains better than noise is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import free_names, text_function, written

UNKNOWN = "und"
#: Trigram bins; a power of two.
BINS = 1 << 15
#: A language code, with or without regions or scripts after it.
CODE = r"^([A-Za-z]{2,3})([-_][A-Za-z0-9]+)*$"


def language_code(declared: Column) -> Column:
    """The language part of a declared code, in lower case; empty for anything else."""
    return F.coalesce(F.lower(F.regexp_extract(F.trim(declared.cast("string")), CODE, 1)), F.lit(""))


def _bins(text: str) -> np.ndarray:
    """Bin of every byte trigram, in lower case, all digits alike."""
    letters = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    letters[(letters >= 48) & (letters <= 57)] = 48
    mixed = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA6B) + letters[2:] * np.uint32(0xC2B2AE35)
    return (mixed ^ (mixed >> 15)) * np.uint32(0x2C1B3C6D) >> 17


@dataclass(frozen=True)
class TextModel:
    """Log probability of each trigram bin per language; the last row is noise."""

    languages: list[str]
    log_p: np.ndarray

    @classmethod
    def fit(cls, trigrams: dict[str, np.ndarray], smoothing: float = 0.05, noise_margin: float = 1.0) -> TextModel:
        """Fit on the number of trigrams in each bin, per language."""
        languages = sorted(trigrams)
        counts = np.array([trigrams[x] for x in languages], float).reshape(-1, BINS)
        log_p = np.log((counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True))
        noise = np.full((1, BINS), -np.log(BINS) - noise_margin)
        return cls(languages, np.vstack([log_p, noise]).T.astype(np.float32).copy())

    def scores(self, text: str) -> np.ndarray:
        """Log likelihood of a text per language, then of noise.

        Neighbouring trigrams share letters, so three count as one.
        """
        return self.log_p[_bins(text)].sum(axis=0, dtype=np.float64) / 3


def fit_on_declared(
    docs: DataFrame, text_col: str, declared: Column, id_col: str, rows_per_language: int = 300, least_texts: int = 10
) -> TextModel:
    """Fit the text model on a bounded sample of texts by their declared language.

    About ``rows_per_language`` whole texts for every language code that at
    least ``least_texts`` rows declare, whatever the size of the table.
    Regions and scripts don't count, and other names declare nothing.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), language_code(declared).alias("label"))
    named = named.where((F.length("text") > 0) & (F.col("label") != ""))
    counts = {r["label"]: r["count"] for r in named.groupBy("label").count().where(F.col("count") >= least_texts).collect()}
    if not counts:
        return TextModel([], np.full((BINS, 1), -np.log(BINS), np.float32))
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows_per_language / n))))
    chance = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1e6
    sample = named.where(chance < share[F.col("label")]).select("label", "text")

    def count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("label")["text"]:
                total = sum(np.bincount(_bins(t), minlength=BINS) for t in texts)
                yield pd.DataFrame({"label": [label], "trigrams": [total.astype(np.int64).tobytes()]})

    def add_up(counts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in counts["trigrams"])
        return pd.DataFrame({"label": counts["label"].iloc[:1], "trigrams": [total.tobytes()]})

    form = "label string, trigrams binary"
    counted = sample.mapInPandas(count_trigrams, form).groupBy("label").applyInPandas(add_up, form).collect()
    return TextModel.fit({r["label"]: np.frombuffer(r["trigrams"], np.int64) for r in counted})


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    text_col: str = "text",
    declared: Column | None = None,
    host: Column | None = None,
    suffix: Column | None = None,
    weight: float = 10.0,
) -> DataFrame:
    """Identify the language of every whole text.

    ``declared`` is the language named by the markup, ``host`` the place the
    text comes from and ``suffix`` the last part of its address; each may be
    left out. ``weight`` is how many texts a broader group counts for in the
    prior of a narrower one.

    Returns all columns of ``docs`` plus ``language`` (``und`` where unknown)
    and ``language_p``, its probability; input columns of these names are
    replaced. Null and empty texts are ``und`` with probability 1. A null
    declaration, host or suffix is a value like any other.
    """
    languages = model.languages
    size = len(languages)
    docs = docs.drop("language", "language_p")
    scores, said, at_host, at_suffix, best = names = free_names(docs, "scores", "said", "host_key", "suffix_key", "best")

    def key(value: Column | None) -> Column:
        return F.lit("") if value is None else F.coalesce(value.cast("string"), F.lit(""))

    def first_greatest(values: Column) -> Column:
        return F.array_position(values, F.array_max(values)).cast("int")

    code = F.lit("") if declared is None else language_code(declared)
    known = F.when(code.isin(languages), code).otherwise("") if languages else F.lit("")
    # texts are scored once for the counts and once more for the result, which costs less than writing them
    score_texts = text_function(lambda t: model.scores(t) if t else None, "array<double>", pa.list_(pa.float64()))
    scored = docs.withColumns({scores: score_texts(F.col(text_col)), said: known, at_host: key(host), at_suffix: key(suffix)})
    scored = scored.withColumn(best, first_greatest(F.col(scores)))

    counts = written(
        scored.where((F.col(best) <= size) & F.col(best).isNotNull())
        .groupBy(F.col(at_host).alias("host"), F.col(at_suffix).alias("suffix"), F.col(said).alias("said"), F.col(best).alias("best"))
        .count(),
        "language_counts",
    )
    per_language = F.array(*(F.sum(F.when(F.col("best") == i + 1, F.col("count")).otherwise(0)) for i in range(size)), F.lit(0).cast("long"))
    table = {(r["said"], r["best"]): r["n"] for r in counts.groupBy("said", "best").agg(F.sum("count").alias("n")).collect()}
    texts = [sum(n for (_, b), n in table.items() if b == i + 1) for i in range(size)]
    overall = [(n + 1) / (sum(texts) + size + 1) for n in texts] + [1e-3]

    def towards(found: Column, broader: Column) -> Column:
        total = F.aggregate(found, F.lit(0.0), lambda a, n: a + n)
        return F.zip_with(found, broader, lambda n, p: (n + weight * p) / (total + weight))

    suffixes = counts.groupBy("suffix").agg(per_language.alias("n")).select(
        "suffix", towards(F.col("n"), F.array(*map(F.lit, overall))).alias("broader")
    )
    hosts = counts.groupBy("host", "suffix").agg(per_language.alias("n")).join(suffixes, "suffix").select(
        F.col("host").alias(at_host), F.col("suffix").alias(at_suffix), towards(F.col("n"), F.col("broader")).alias("prior")
    )
    (prior,) = free_names(scored, "prior")
    hosts = hosts.withColumnRenamed("prior", prior)

    # log P(declared | language), for every declaration; noise declares anything
    told = [
        (d, [float(np.log((table.get((d, i + 1), 0) + 1) / (texts[i] + size + 1))) for i in range(size)] + [float(-np.log(size + 1))])
        for d in [*languages, ""]
    ]
    (by_markup,) = free_names(scored, "by_markup")
    told = docs.sparkSession.createDataFrame(told, f"`{said}` string, `{by_markup}` array<double>")
    joined = scored.join(hosts, [at_host, at_suffix], "left").join(F.broadcast(told), said, "left")
    chances = F.coalesce(F.col(prior), F.array(*map(F.lit, overall)))
    total = F.zip_with(F.zip_with(F.col(scores), F.col(by_markup), lambda a, b: a + b), chances, lambda a, p: a + F.log(p))
    (log_p,) = free_names(joined, "log_p")
    joined = joined.withColumn(log_p, total)
    top = F.array_max(log_p)
    label = F.element_at(F.array(*map(F.lit, [*languages, UNKNOWN])), first_greatest(F.col(log_p)))
    share = 1 / F.aggregate(log_p, F.lit(0.0), lambda a, x: a + F.exp(x - top))
    return joined.withColumns({
        "language": F.coalesce(label, F.lit(UNKNOWN)), "language_p": F.coalesce(share, F.lit(1.0)),
    }).drop(*names, prior, by_markup, log_p)

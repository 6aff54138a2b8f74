"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the Parquet
tables, and returns what it keeps. All but the last return the columns of
``docs``. :func:`run` writes every stage's result to the shared folder and
hands it to the next one, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import decontamination, language, near_duplicates, packing, secrets
from stratum.llm.queries import byte_bpe
from stratum.llm.tables import with_row_key, written
from stratum.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language, such as empty ones or noise.

    Languages with too few texts for a model can't be told from noise, so
    documents that declare one are kept unless they hold no letters.
    """
    model = language.fit_on_declared(docs, "text", F.col("lang"), "doc_id")
    found = language.identify_languages(docs, model, declared=F.col("lang"), host=F.col("source"))
    code = language.language_code(F.col("lang"))
    unjudged = (code != "") & ~code.isin(model.languages) & F.col("text").rlike(r"\p{L}")
    return found.where((F.col("language") != language.UNKNOWN) | unjudged).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Different texts that share an id, or have none, are all kept.
    """
    rows, key = with_row_key(docs)
    groups = near_duplicates.near_duplicates(rows, key).join(rows.select(key, "doc_id"), key)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("key")))["key"]
    kept = groups.groupBy("component_id").agg(first.alias(key)).select(key)
    return rows.join(kept, key, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_benchmark_items(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece, with its token ids."""
    return packing.pack_documents(docs, byte_bpe())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs

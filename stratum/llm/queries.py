"""The corpus jobs by name: functions of ``(spark, folder)`` over Parquet tables.

Each job runs one operator of this package over a whole table and reduces
its output to ids, counts and digests that are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import (
    decontamination, filter_audit, language, main_text, neighbours, packing, repeated_text, secrets, sharding, tables, token_counts,
    url_filter,
)
from stratum.llm import near_duplicates as near_duplicate_texts
from stratum.sources.tables import read_table

#: Path rules of the URL job; the longest fitting one wins.
URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]


def byte_bpe(tokenizers: str | None = None) -> str:
    """Path of the byte-level BPE tokenizer in the folder of tokenizer files."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of near-equal bytes."""
    placed = sharding.shard_by_bytes(read_table(spark, folder, "documents"), shards=8)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL; the documents tell which words joined names are made of."""
    known = url_filter.count_words(read_table(spark, folder, "documents"))
    judged = url_filter.filter_urls(read_table(spark, folder, "pages"), URL_RULES, word_counts=known)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document: counts per pattern and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens.

    ``tokenizers`` is the folder of tokenizer files (default: TOKENIZER_DIR).
    """
    packed = packing.pack_documents(read_table(spark, folder, "documents"), byte_bpe(tokenizers))
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document; those without one are not kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    model = language.fit_on_declared(docs, "text", F.col("lang"), "doc_id")
    found = language.identify_languages(docs, model, declared=F.col("lang"), host=F.col("source"))
    return found.select("doc_id", "language", "language_p", (F.col("language") != language.UNKNOWN).alias("kept"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every web page from its main text, markup, host and address suffix."""
    pages = main_text.extract_main_text(read_table(spark, folder, "pages"))
    host, _ = url_filter.split_url(F.col("url"))
    declared = F.regexp_extract("html", r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]+)""", 1)
    pages = pages.select("page_id", "main_text", declared.alias("declared"), host.alias("host"))
    pages = tables.written(pages, "page_texts")
    model = language.fit_on_declared(pages, "main_text", F.col("declared"), "page_id")
    found = language.identify_languages(
        pages, model, "main_text", F.col("declared"), F.col("host"), F.substring_index("host", ".", -1)
    )
    return found.select("page_id", "declared", "host", "language", "language_p")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents; the smallest id of each group is kept."""
    groups = near_duplicate_texts.near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that documents hold, with the share they hold."""
    found = decontamination.find_benchmark_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.withColumnsRenamed({"doc": "doc_id", "item": "item_id"})


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest vectors of every hundredth embedding among all others."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all strings of 100 bytes that repeat earlier text of any document."""
    cut = repeated_text.remove_repeats(read_table(spark, folder, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def audit_quality_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Show per language what five quality filters remove in every order they could run in.

    A: too few words, B: repetitive, C: too many capitals, D: markup signs,
    E: a copy of a document with a smaller id. The labels tell how many good
    and toxic documents each step removes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "lang", F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), filter_audit.text_faults("text").alias("faults")
    )
    docs = filter_audit.mark_copies(tables.written(docs, "text_faults"), "doc_id", "digest", "copy")
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    filters = {
        "A": F.col("faults.few_words"),
        "B": F.col("faults.repetitive"),
        "C": F.col("faults.capitals"),
        "D": F.col("faults.marks"),
        "E": F.col("copy"),
    }
    return filter_audit.audit_filters(
        docs.join(labels, "doc_id", "left"), filters, F.col("lang"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    )


def count_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Count the tokens of every document and mark those over 1024.

    ``tokenizers`` is the folder of tokenizer files (default: TOKENIZER_DIR).
    """
    return token_counts.count_tokens(read_table(spark, folder, "documents"), byte_bpe(tokenizers))

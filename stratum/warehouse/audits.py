"""Checks that loads lose nothing and that the tables fit together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FATES = ["received", "quarantined", "chosen", "opened"]


def load_fates(source: str, ts: str, received: DataFrame, rejected: DataFrame, usable: DataFrame, versions: DataFrame) -> DataFrame:
    """What became of the records that each daily load of one source received.

    ``usable`` holds ``id`` and ``load`` (the day) of the records that
    ``rejected`` doesn't; one per id and day represents the id.
    ``versions`` is the versioned table. The four counts after ``received`` add up to it:
    ``quarantined``, ``superseded`` by another record of that day,
    ``unchanged``, and ``opened`` a version.
    """
    days = {
        "received": received.select(F.to_date(ts).alias("day")),
        "quarantined": rejected.select(F.to_date(ts).alias("day")),
        "chosen": usable.select("id", F.col("load").alias("day")).distinct(),
        "opened": versions.select(F.to_date("valid_from").alias("day")),
    }
    counts = None
    for fate, rows in days.items():
        part = rows.groupBy("day").agg(*[F.count("*").alias(f) if f == fate else F.lit(0).cast("bigint").alias(f) for f in FATES])
        counts = part if counts is None else counts.unionByName(part)
    n = {fate: F.sum(fate) for fate in FATES}
    return counts.groupBy("day").agg(
        n["received"].alias("received"),
        n["quarantined"].alias("quarantined"),
        (n["received"] - n["quarantined"] - n["chosen"]).alias("superseded"),
        (n["chosen"] - n["opened"]).alias("unchanged"),
        n["opened"].alias("opened"),
    ).select(F.lit(source).alias("source"), "*")


def check_link(link: str, left: DataFrame, column: str, right: DataFrame, target: str) -> DataFrame:
    """How many rows of ``left`` point nowhere: one row, also for an empty table.

    Rows are counted per value first, so neither a frequent value nor
    repeats on the right multiply anything.
    """
    counts = left.groupBy(F.col(column).alias("_v")).agg(F.count("*").alias("_n"))
    known = right.select(F.col(target).alias("_v")).where("_v is not null").distinct().withColumn("_known", F.lit(True))
    lost = F.col("_v").isNotNull() & F.col("_known").isNull()

    def total(rows: Column | str) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")

    return counts.join(known, "_v", "left").agg(
        total("_n").alias("rows"),
        total(F.when(F.col("_v").isNull(), F.col("_n"))).alias("missing"),
        total(F.when(lost, F.col("_n"))).alias("dangling"),
        F.count(F.when(lost, 1)).alias("dangling_values"),
    ).select(F.lit(link).alias("link"), "*")

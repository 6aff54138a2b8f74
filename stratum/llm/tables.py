"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.session import run_folder

#: Texts of a batch that become Python strings at a time.
TEXTS_AT_ONCE = 256


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts the lineage: a lost executor costs no more than the stages after
    the last written table.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_function(function: Callable[[str | None], Any], kind: str, arrow_kind: pa.DataType) -> Callable[[Column], Column]:
    """A column function that applies ``function`` to every text, nulls included.

    ``kind`` and ``arrow_kind`` both name the type of its results. Texts come in
    large batches; only a few at a time become Python strings, and their
    results leave before the next ones are read, so a worker stays small.

    The function is called nondeterministic, so Spark evaluates it once
    whatever reads its result.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                yield pa.array([function(t) for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()], arrow_kind)

    return F.arrow_udf(apply, kind).asNondeterministic()


def with_row_key(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a column that tells all rows apart, and its name.

    A row read from a file is known by the file and its place there, which
    every later read sees alike. Other tables are written first.
    """
    key, path, place = free_names(df, "row_key", "row_file", "row_place")
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(place))
    except AnalysisException as missing:
        if not (missing.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        return with_row_key(written(df, "row_keys"))
    files = sorted(r[0] for r in placed.select(path).distinct().collect())  # the driver lists them for any read
    numbers = df.sparkSession.createDataFrame(list(enumerate(files)), f"`{key}` long, `{path}` string")
    # one short row per file
    numbered = placed.join(F.broadcast(numbers), path).withColumn(key, F.shiftleft(key, 40) + F.col(place))
    return numbered.select(*df.columns, key), key


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names like ``wanted`` that ``df`` does not use yet (in any case)."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        names.append(name)
    return names

"""Reading raw input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(
    spark: SparkSession, base: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet table ``name`` under folder ``base``.

    With a schema the read binds columns by name and skips inference, so
    Catalyst can still prune columns and push filters into the scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{base.rstrip('/')}/{name}.parquet")


def table_pattern(base: str, name: str) -> str:
    """Path from which a stream reads Parquet table ``name`` under folder ``base``.

    It is a pattern that only fits this table. A stream takes a plain path
    for a folder and fails on a table that is a single file; a pattern finds
    the table either way.
    """
    return f"{base.rstrip('/')}/{{{name}}}.parquet"

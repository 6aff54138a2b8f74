"""Fetching one API response per key, on the executors.

``fetch_by_key`` takes the distinct keys of a driving query, spreads them
over ``partitions`` tasks and lets each task call a *transport* for its
keys inside ``mapInPandas``; the result is a landed response table
(key, fetched_at, status, body) that ``responses.classify`` parses later.
The number of tasks caps the number of requests in flight. Land the result
(write it) before branching on it, or every action fetches again.

A transport is any picklable object with ``get(key) -> (status, body)``;
``HttpTransport`` is the real one. Nothing here starts a server.

``replay_by_key`` answers the same question from responses already landed
in a log: per requested key, the latest logged response, or a
``request_failed`` row when the key was never fetched.
"""

from __future__ import annotations

import datetime as _dt
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.select import desc, first_per_key

RESPONSE_SCHEMA = "key bigint, fetched_at timestamp_ntz, status int, body string"


@dataclass(frozen=True)
class HttpTransport:
    """GET ``url_template.format(key=...)`` with the caller's headers."""

    url_template: str
    headers: dict = field(default_factory=dict)
    timeout: float = 30.0

    def get(self, key: int) -> tuple[int | None, str | None]:
        req = urllib.request.Request(self.url_template.format(key=key), headers=dict(self.headers))
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, OSError):
            return None, None


def _fetcher(transport, key_col: str):
    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        for pdf in batches:
            rows = []
            for k in pdf[key_col].tolist():
                status, body = transport.get(int(k))
                rows.append((int(k), _dt.datetime.utcnow(), status, body))
            yield pd.DataFrame(rows, columns=["key", "fetched_at", "status", "body"]).astype(
                {"status": "Int32"}
            )

    return run


def fetch_by_key(keys: DataFrame, transport, key_col: str = "key", partitions: int = 8) -> DataFrame:
    """One response per distinct non-NULL key, fetched in ``partitions`` parallel tasks."""
    k = keys.select(F.col(key_col).cast("bigint").alias(key_col)).where(F.col(key_col).isNotNull()).distinct()
    return k.repartition(partitions, key_col).mapInPandas(_fetcher(transport, key_col), RESPONSE_SCHEMA)


def replay_by_key(keys: DataFrame, log: DataFrame, key_col: str = "key") -> DataFrame:
    """Per distinct requested key, the latest response in ``log`` (ties to
    the greater status, then body), or a ``request_failed`` row (NULL status
    and body) when the log never saw the key."""
    k = keys.select(F.col(key_col).cast("bigint").alias("key")).where(F.col("key").isNotNull()).distinct()
    latest = first_per_key(
        log.join(k, "key", "left_semi"), ["key"], [desc("fetched_at"), desc("status"), desc("body")]
    )
    missing = k.join(latest.select("key"), "key", "left_anti").select(
        "key",
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("string").alias("body"),
    )
    return latest.select("key", "fetched_at", "status", "body").unionByName(missing)

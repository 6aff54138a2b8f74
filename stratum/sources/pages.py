"""Fetching a paged API listing whole.

Page 1 tells how many records there are, so the other pages are requested in
a second step, all at once. Who answers is a function of the requests: the
API itself, called on the executors, or the log of an earlier run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..operators.select import desc, first_per_key
from . import responses as R
from .fetch import fetch_by_key

#: Takes requests (``run_id``, ``page``), gives them back with ``status`` and ``body``.
Answer = Callable[[DataFrame], DataFrame]
#: Writes a table under a name and reads it back.
Land = Callable[[str, DataFrame], DataFrame]

PAGE_SIZE = 10


def called(transport, partitions: int = 8) -> Answer:
    """Ask the API for each page, in ``partitions`` parallel tasks.

    ``transport`` has ``get(page) -> (status, body)``, as ``fetch.HttpTransport`` does.
    """

    def answer(requests: DataFrame) -> DataFrame:
        got = fetch_by_key(requests, transport, "page", partitions)
        return requests.join(got.select(F.col("key").cast("int").alias("page"), "status", "body"), "page")

    return answer


def replayed(log: DataFrame) -> Answer:
    """Answer from logged pages: the latest answer to each request, or 404 where none was logged."""
    order = [desc("fetched_at"), desc("status"), desc("body")]

    def answer(requests: DataFrame) -> DataFrame:
        asked = log.join(requests, ["run_id", "page"], "left_semi")
        latest = first_per_key(asked, ["run_id", "page"], order).select("run_id", "page", "status", "body", F.lit(True).alias("_logged"))
        status = F.when(F.col("_logged"), F.col("status")).otherwise(404)
        return requests.join(latest, ["run_id", "page"], "left").select("run_id", "page", status.alias("status"), "body")

    return answer


def fetch_paged_listing(runs: DataFrame, answer: Answer, land: Land) -> DataFrame:
    """Request page 1 of every run, then every page that its record count promises.

    Each answer is landed as it came, failed ones included, before anything
    reads it; a failed page stops no other. Returns ``run_id``, ``page``,
    ``status``, ``body`` and ``records``, the number of listed records (NULL
    for a failed page).
    """
    first = runs.select("run_id").distinct().withColumn("page", F.lit(1))
    first = land("first_pages", answer(first).select("run_id", "page", "status", "body"))
    counted = R.usable(R.classify(first, R.PAGE, need_count=True))
    last = F.floor(J.integer_field(F.col("doc"), "$.count") / PAGE_SIZE) + 1
    further = counted.select("run_id", last.cast("int").alias("last")).where("last > 1")
    further = further.select("run_id", F.explode(F.sequence(F.lit(2), F.col("last"))).alias("page"))
    further = land("further_pages", answer(further).select("run_id", "page", "status", "body"))
    doc = J.parse("body")
    listed = F.when((F.col("status") == 200) & J.is_object(doc), F.size(J.elements(J.field(doc, "$.results"))))
    return first.unionByName(further).withColumn("records", F.when(listed >= 0, listed))


def failed_pages(landed: DataFrame) -> DataFrame:
    """The pages to request again, with the reason."""
    return R.failed(R.classify(landed.drop("records"), R.PAGE)).drop("doc")

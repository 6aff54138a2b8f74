"""Landed API responses: classify each one as usable or failed, with a reason.

A response row carries at least ``status`` and ``body``. The reason is the
first check that fails, in this order:

* ``request_failed`` - no body at all (the request itself failed);
* ``http_<status>`` - any status other than 200;
* ``empty`` - the body is empty or only white space;
* ``not_json`` - the body is not valid JSON;
* ``not_found`` - an object with a ``detail`` field (the API's error shape);
* ``no_id`` - for per-key responses, not an object with an integer ``id``;
  for listing pages, no array ``results`` (and, where required, no integer
  ``count``).

Usable responses get reason ``'ok'``. The body is parsed once into a VARIANT
column ``doc`` that later steps read from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J

PER_KEY = "per_key"
PAGE = "page"
OBJECT = "object"


def _shape_ok(doc: Column, shape: str, need_count: bool) -> Column:
    if shape == PER_KEY:
        return J.is_object(doc) & J.is_integer(J.field(doc, "$.id"))
    if shape == PAGE:
        ok = J.is_object(doc) & J.is_array(J.field(doc, "$.results"))
        if need_count:
            ok = ok & J.is_integer(J.field(doc, "$.count"))
        return ok
    return J.is_object(doc)


def classify(
    responses: DataFrame, shape: str = PER_KEY, need_count: bool = False
) -> DataFrame:
    """Adds ``doc`` (parsed body) and ``reason`` (``'ok'`` or the failure)."""
    body = F.col("body")
    reason = (
        F.when(body.isNull(), F.lit("request_failed"))
        .when(~F.col("status").eqNullSafe(F.lit(200)), F.concat(F.lit("http_"), F.col("status").cast("string")))
        .when(body.rlike(r"^\s*$"), F.lit("empty"))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .when(J.is_object(F.col("doc")) & J.field(F.col("doc"), "$.detail").isNotNull(), F.lit("not_found"))
        .when(~_shape_ok(F.col("doc"), shape, need_count), F.lit("no_id"))
        .otherwise(F.lit("ok"))
    )
    return J.with_parsed(responses, "body", "doc").withColumn("reason", reason)


def usable(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason") == "ok")


def failed(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason") != "ok")

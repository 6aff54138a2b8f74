"""Approximate nearest neighbours with balanced posting lists.

Centroids, fitted on a bounded sample, cut the space into lists of similar
size. A vector near a border goes into several lists, found by best-first
search on an in-memory graph that joins each centroid to its neighbours. A
query reads the lists of its nearest centroids, and its distances to their
vectors are exact. How many lists that takes depends on the data and grows with
the table, so it is measured: a sample of the queries is compared with all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.tables import written


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


class CentroidGraph:
    """Balanced centroids and the graph that leads to them."""

    def __init__(self, sample: np.ndarray, lists: int, degree: int = 16, rounds: int = 12) -> None:
        random = np.random.default_rng(3)
        self.centroids = sample[random.choice(len(sample), lists, replace=False)].copy()
        fair, sizes = len(sample) / lists, np.full(lists, len(sample) / lists)
        for _ in range(rounds):
            away = _distances(sample, self.centroids)
            # a full list looks farther away than it is
            own = (away * (0.9 + 0.1 * np.minimum(sizes / fair, 4))).argmin(1)
            sizes = np.bincount(own, minlength=lists).astype(float)
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, own, sample)
            full = sizes > 0
            self.centroids[full] = sums[full] / sizes[full, None]
        near = _distances(self.centroids, self.centroids).argsort(1)[:, 1 : degree + 1]
        far = random.integers(0, lists, (lists, min(4, lists)))  # long edges keep the graph connected
        self.neighbours = np.hstack([near, far]) if lists > 1 else np.zeros((1, 1), int)
        self.entries = random.choice(lists, min(8, lists), replace=False)

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each vector, nearest first, and their distances."""
        width = min(width, len(self.centroids))
        beam = np.tile(self.entries, (len(vectors), 1))
        before = None
        while True:
            seen = np.sort(np.hstack([beam, self.neighbours[beam].reshape(len(vectors), -1)]), axis=1)
            away = np.linalg.norm(self.centroids[seen] - vectors[:, None], axis=2)
            away[:, 1:][seen[:, 1:] == seen[:, :-1]] = np.inf
            best = away.argsort(1, kind="stable")[:, :width]
            beam, found = np.take_along_axis(seen, best, 1), np.take_along_axis(away, best, 1)
            if before is not None and beam.shape == before.shape and (beam == before).all():
                return beam, found
            before = beam


    def ranks(self, vectors: np.ndarray) -> np.ndarray:
        """Place of every centroid by its distance from each vector, from 0."""
        return _distances(vectors, self.centroids).argsort(1, kind="stable").argsort(1)


def lists_needed(placed: DataFrame, asked: DataFrame, graph: CentroidGraph, k: int, recall: float, probes: int) -> int:
    """How many lists a query must read to find the share ``recall`` of its ``k`` nearest vectors.

    Up to ``probes`` rows of ``asked`` are compared with every row of
    ``placed``, whose column ``lists`` tells where each vector stands.
    """
    probe = asked.orderBy(F.xxhash64("asker"), "asker").limit(probes).toPandas()
    if not len(probe):
        return 1
    askers, wanted = probe["asker"].to_numpy(), np.stack(probe["v"].to_numpy())

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                away = _distances(wanted, np.stack(batch["v"].to_numpy()))
                away[askers[:, None] == batch["id"].to_numpy()] = np.inf
                best = away.argsort(1, kind="stable")[:, :k]
                rows = batch.iloc[best.ravel()]
                yield pd.DataFrame({
                    "probe": np.repeat(np.arange(len(wanted)), best.shape[1]), "id": rows["id"].to_numpy(),
                    "away": np.take_along_axis(away, best, 1).ravel(), "lists": rows["lists"].to_numpy(),
                })

    near = placed.select("id", "v", "lists").mapInPandas(nearest, "probe int, id long, away double, lists array<int>")
    place = F.row_number().over(Window.partitionBy("probe").orderBy("away", "id"))
    near = near.where(F.col("away") < math.inf).withColumn("place", place).where(F.col("place") <= k).toPandas()
    if not len(near):
        return 1
    ranks = graph.ranks(wanted)
    needed = np.sort([ranks[p, lists].min() + 1 for p, lists in zip(near["probe"], near["lists"])])
    return int(needed[math.ceil(recall * len(needed)) - 1])


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    list_rows: int = 400,
    sample_rows: int = 20_000,
    width: int = 24,
    replicas: int = 4,
    border: float = 1.1,
    recall: float = 0.95,
    probes: int = 256,
) -> DataFrame:
    """Find the ``k`` nearest other vectors of every query row.

    All usable rows are indexed. ``sample_rows`` bounds the rows that the
    centroids are fitted on, ``border`` the distance ratio up to which a
    vector is copied into further lists (at most ``replicas``). A query reads
    at least ``width`` lists, and as many as it takes for ``probes`` queries,
    compared with all rows, to find the share ``recall`` of their neighbours.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id.
    Vectors that are null, zero or hold null or non-finite components take no
    part. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks")).where(usable(F.col("v")))
    rows = written(rows.dropDuplicates(["id"]), "vectors")
    # of equal vectors, only the k + 1 smallest ids can be among anyone's nearest
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    kept = written(rows.select("id", "v").withColumn("place", place).where(F.col("place") <= k + 1).drop("place"), "vectors")
    asked = written(rows.where("asks").groupBy("v").agg(F.min("id").alias("asker")), "queries")
    count = kept.count()
    sample = kept.where(F.pmod(F.xxhash64("id"), F.lit(max(1, count))) < sample_rows).select("v").toPandas()["v"]
    result = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], result)
    sample = np.stack(sample.to_numpy())
    graph = CentroidGraph(sample, max(1, min(count // list_rows, len(sample) // 8)))

    def place_in_lists(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            chosen = []
            for at in range(0, len(batch), 256):
                found, away = graph.search(np.stack(batch.iloc[at : at + 256].to_numpy()), replicas)
                chosen += [f[n] for f, n in zip(found, away <= away[:, :1] * border)]
            yield pd.Series(chosen, dtype="object")

    placed = written(kept.withColumn("lists", F.pandas_udf(place_in_lists, "array<int>")("v")), "postings")
    postings = placed.select("id", "v", F.explode("lists").alias("list"))
    width = max(width, lists_needed(placed, asked, graph, k, recall, probes))

    def lists_to_read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            chosen = []
            for at in range(0, len(batch), 256):
                ranks = graph.ranks(np.stack(batch.iloc[at : at + 256].to_numpy()))
                chosen += [np.flatnonzero(r < width) for r in ranks]
            yield pd.Series(chosen, dtype="object")

    # large lists are read in parts of about list_rows * 8 rows
    parts = {r["list"]: -(-r["count"] // (8 * list_rows)) for r in postings.groupBy("list").count().collect()}
    part_count = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))[F.col("list")]
    postings = postings.withColumn("part", F.pmod(F.xxhash64("id"), part_count))
    reads = asked.withColumn("list", F.explode(F.pandas_udf(lists_to_read, "array<int>")("v"))).where(part_count.isNotNull())
    reads = reads.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), part_count.cast("long") - 1)))

    def closest(queries: pd.DataFrame, posted: pd.DataFrame) -> pd.DataFrame:
        askers, near, scores = [], [], []
        if len(queries) and len(posted):
            ids, known = posted["id"].to_numpy(), np.stack(posted["v"].to_numpy())
            last = min(k, len(ids) - 1)
            for asker, v in zip(queries["asker"], queries["v"]):
                score = np.sqrt(((known - v) ** 2).sum(1))
                best = np.flatnonzero(score <= np.partition(score, last)[last])
                best = best[np.lexsort((ids[best], score[best]))[: k + 1]]
                askers.append(np.full(len(best), asker))
                near.append(ids[best])
                scores.append(score[best])
        if not askers:
            return pd.DataFrame({"asker": [], "vec_id": [], "score": []})
        return pd.DataFrame({"asker": np.concatenate(askers), "vec_id": np.concatenate(near), "score": np.concatenate(scores)})

    found = reads.groupBy("list", "part").cogroup(postings.groupBy("list", "part")).applyInPandas(closest, "asker long, vec_id long, score double")
    # copies of a vector from several lists share a place
    best = F.dense_rank().over(Window.partitionBy("asker").orderBy("score", "vec_id"))
    found = found.withColumn("place", best).where(F.col("place") <= k + 1).drop("place").dropDuplicates(["asker", "vec_id"])
    answers = rows.where("asks").join(asked, "v").select(F.col("id").alias("query_id"), "asker").join(found, "asker").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

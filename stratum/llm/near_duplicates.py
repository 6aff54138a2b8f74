"""Near-duplicate texts by circulant MinHash.

Two random permutations give all coordinates of a signature. The first spreads
the shingles over a circle, the second gives every place on it a value, and
coordinate ``k`` reads the values ``k`` places further. A shingle therefore
contributes one run of neighbouring values, and the signature of a text is the
minimum over its runs.

Texts that agree in a band of four coordinates share a bucket. With 32 bands,
a pair at similarity 0.75 shares none with a probability of 5 in a million.
Buckets are never expanded into pairs: a member is first compared with one hub
of its buckets, and links are joined into components. After a few turns with
other hubs, only members still outside the largest component of their bucket
are compared with the rest. There, parities of the shingles in 1024 cells give
a lower bound on how many shingles two texts don't share, so edited copies just
below the limit are told apart before they become pairs. Links are confirmed on
the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.shingles import mixed, shingle_set
from stratum.llm.tables import TEXTS_AT_ONCE, written

BANDS, ROWS = 32, 4
COORDINATES = 256
#: Bits of two signatures that may differ: far beyond what similarity 0.75 gives by chance.
MOST_DIFFERENT_BITS = 56
#: Comparisons with one hub per bucket before members meet all others.
HUB_TURNS = 3
PLACES = 1 << 20
#: Cells of a parity sketch.
CELLS = 1024
#: Bits of the bitmap that :func:`_narrowed` sends to all executors, as a power of two.
BITMAP = 24

_values = np.random.default_rng(11).permutation(PLACES).astype(np.uint32)
_RUNS = np.lib.stride_tricks.sliding_window_view(np.concatenate([_values, _values[:COORDINATES]]), COORDINATES)
_BAND = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates of the circulant MinHash of a non-empty shingle set."""
    places = (mixed(shingles) >> np.uint64(44)).astype(np.intp)
    least = np.full(COORDINATES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(places), 1024):
        np.minimum(least, _RUNS[places[at : at + 1024]].min(axis=0), out=least)
    return least


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band."""
    keys = _BAND.copy()
    for part in coordinates[: BANDS * ROWS].reshape(BANDS, ROWS).T:
        keys = mixed(keys + part)
    return keys.view(np.int64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """One bit per cell: whether it holds an odd number of the shingles.

    Shingles that two sets share cancel out, so the sets differ in at least as
    many shingles as their parities do in bits.
    """
    held = np.bincount((shingles % np.uint64(CELLS)).astype(np.intp), minlength=CELLS)
    return np.packbits((held & 1).astype(bool)).view(np.int64)


_LONGS = pa.list_(pa.int64())


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts, a few at a time, so that a large batch never becomes Python strings at once."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            yield part["id"], part["text"].to_pylist()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _parts(batches):
        rows = []
        for text in texts:
            shingles = shingle_set(text) if text else ()
            if not len(shingles):
                rows.append((0, None, None, None))
                continue
            coordinates = signature(shingles)
            bits = np.packbits((coordinates & 1).astype(bool)).view(np.int64)
            rows.append((len(shingles), hashlib.blake2b(shingles, digest_size=16).digest(), band_keys(coordinates), bits))
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.binary(), _LONGS, _LONGS))]
        yield pa.record_batch([ids, *columns], ["id", "n_shingles", "digest", "keys", "bits"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _parts(batches):
        sets = [shingle_set(t) for t in texts]
        columns = [
            pa.array([len(s) for s in sets], pa.int64()), pa.array([parities(s) for s in sets], _LONGS),
            pa.array([s.view(np.int64) for s in sets], _LONGS),
        ]
        yield pa.record_batch([ids, *columns], ["id", "size", "parity", "shingles"])


def _different_bits(a: str, b: str, size: int = COORDINATES) -> Column:
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(size // 64)), F.lit(0))


def _narrowed(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` is not in ``ids``; all others stay.

    The ids are hashed onto a bitmap of fixed size that every executor gets.
    A join with few ids then doesn't have to shuffle all ``rows``.
    """
    place = F.xxhash64("id").bitwiseAND(F.lit((1 << BITMAP) - 1))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    held = ids.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("held"))
    return rows.join(F.broadcast(held), (word == F.col("word")) & (F.getbit("held", bit) == 1), "left_semi")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = 75) -> DataFrame:
    """Group texts whose shingle sets are similar, directly or through others.

    Two texts are linked where they share at least ``similarity`` hundredths
    of all their shingles. Returns one row per row of ``docs``: its id column,
    ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Null and empty texts and texts of white space have no shingles and no
    links. Rows that repeat an id count as one document if their texts agree.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    signed = written(
        texts.mapInArrow(_signatures, f"id {id_type}, n_shingles long, digest binary, keys array<long>, bits array<long>"),
        "signatures",
    )
    # equal sets are one class, named after its smallest id
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("class"))
    leaders = signed.join(classes.select(F.col("class").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    bands = leaders.select("id", F.explode("keys").alias("key"))
    members = F.count(F.lit(1)).over(Window.partitionBy("key"))
    placed = written(bands.withColumn("members", members).where("members > 1").select("key", "id"), "buckets")

    bits = leaders.join(placed.select("id").distinct(), "id", "left_semi").select("id", "bits")
    bits = written(bits, "bits")
    sets = _narrowed(texts, bits).join(bits.select("id"), "id", "left_semi").dropDuplicates(["id"])
    sets = written(sets.mapInArrow(_sets, f"id {id_type}, size long, parity array<long>, shingles array<long>"), "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs ``a``, ``b`` whose full sets are similar enough."""
        pairs = written(pairs, "pairs")
        asked = _narrowed(sets, pairs.select(F.explode(F.array("a", "b")).alias("id")))
        one = asked.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
        two = asked.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
        common, size = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
        both = pairs.join(one, "a").join(two, "b").select("a", "b", size.alias("size"), common.alias("common"))
        return both.where(100 * F.col("common") >= similarity * (F.col("size") - F.col("common"))).select("a", "b")

    def open_buckets(links: DataFrame | None) -> DataFrame:
        """Members of buckets that still hold several components, with the bucket's largest."""
        members = placed.withColumn("component", F.col("id"))
        if links is not None:
            known = connected_components(links)
            members = placed.join(known, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
        shares = members.groupBy("key", "component").count().groupBy("key").agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("components")
        )
        still = members.join(shares.where("components > 1"), "key").join(bits, "id")
        return written(still.select("key", "id", "component", "largest", "bits"), "open_buckets")

    near = _different_bits("bits_a", "bits_b")
    links = None
    for turn in range(HUB_TURNS):
        still = open_buckets(links)
        hubs = still.where("component = largest").groupBy("key").agg(
            F.min(F.struct(F.xxhash64("id", F.lit(turn)).alias("order"), F.col("id"), F.col("bits"))).alias("hub")
        ).select("key", F.col("hub.id").alias("b"), F.col("hub.bits").alias("bits_b"))
        outside = still.where("component != largest").select("key", F.col("id").alias("a"), F.col("bits").alias("bits_a"))
        # of all hubs it meets, a member is compared with the one most like it
        pairs = outside.join(hubs, "key").where(near <= MOST_DIFFERENT_BITS).groupBy("a").agg(F.min(F.struct(near.alias("near"), F.col("b")))["b"].alias("b"))
        more = confirmed(pairs)
        links = written(more if links is None else links.unionByName(more), "hub_links")

    # what is still outside the largest component of a bucket meets all others there
    still = open_buckets(links).join(sets.select("id", "size", "parity"), "id")
    apart, others = (
        rows.select(F.col("key").alias(f"key_{x}"), *(F.col(c).alias(f"{c}_{x}") for c in ("id", "component", "bits", "size", "parity")))
        for rows, x in ((still.where("component != largest"), "a"), (still, "b"))
    )
    # similar sets differ in at most this share of their sizes
    few = (100 + similarity) * _different_bits("parity_a", "parity_b", CELLS) <= (100 - similarity) * (F.col("size_a") + F.col("size_b"))
    rest = apart.join(
        others, (F.col("key_a") == F.col("key_b")) & (F.col("component_a") != F.col("component_b")) & (near <= MOST_DIFFERENT_BITS) & few
    ).select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()
    components = connected_components(links.unionByName(confirmed(rest)))

    found = signed.select("id", "n_shingles", "digest").join(classes, "digest", "left")
    found = found.join(components.withColumnRenamed("id", "class"), "class", "left")
    return found.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "class", "id").alias("component_id"))

"""Removal of byte strings that repeat earlier text, within and across documents.

Every window of ``length`` bytes is named after the smallest hash of its short
substrings, so equal windows have equal names wherever they stand. Neighbouring
windows that owe their name to one substring form a segment; two windows of one
segment are never equal. Only names that occur twice matter from there on.

A segment equal to an earlier one repeats in full, which its hash tells. The
different segments of a name, found where repeated passages begin and end, meet
in one task with their bytes. There the repeated windows are found by interval
expansion on a Burrows-Wheeler transform (:mod:`stratum.llm.suffixes`). A name
with too many different segments for one task has them narrowed down instead:
they are cut into runs of 16, 4 and at last single windows. Of each length, only
the first of equal runs goes on, and only where another run shares the text that
all its windows have in common.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.shingles import hash_sums, mixed, range_hashes
from stratum.llm.suffixes import equal_windows
from stratum.llm.tables import written

#: Bytes of the substrings that name a window.
PIECE = 32
_SEGMENT = "name long, digest long, id long, start long, size int"
_RUN = "name long, shared long, digest long, id long, start long, size int, segment binary"


def segments(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names, digests, starts and sizes (in windows) of the segments of ``data``."""
    sums = hash_sums(np.frombuffer(data, np.uint8))
    pieces = range_hashes(sums, slice(0, len(data) - PIECE + 1), slice(PIECE, None))
    wanted, size, named = length - PIECE + 1, 1, pieces
    while size * 2 <= wanted:
        named = np.minimum(named[:-size], named[size:])
        size *= 2
    if size < wanted:
        named = np.minimum(named[: size - wanted], named[wanted - size :])
    # the naming piece changes where a smaller one enters or where it is left behind
    opens = np.flatnonzero(np.concatenate([[True], (named[1:] != named[:-1]) | (pieces[: len(named) - 1] == named[:-1])]))
    ends = np.append(opens[1:], len(named))
    return named[opens].view(np.int64), range_hashes(sums, opens, ends + length - 1).view(np.int64), opens, ends - opens


def cut_runs(name: int, data: bytes, length: int, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Runs of at most ``size`` neighbouring windows of a segment.

    Gives the text shared by all windows that such a run can have, the digest
    of the run itself, its start and its number of windows. Runs are cut at
    fixed distances from the piece that names the segment, so equal windows
    of two segments always lie in runs with the same shared text.
    """
    sums = hash_sums(np.frombuffer(data, np.uint8))
    pieces = range_hashes(sums, slice(0, len(data) - PIECE + 1), slice(PIECE, None)).view(np.int64)
    piece, count = int(np.argmax(pieces == name)), len(data) - length + 1
    runs = (piece - np.arange(count)) // size
    opens = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    ends, runs = np.append(opens[1:], count), runs[opens]
    farthest = np.minimum(runs * size + size - 1, length - PIECE)
    shared = mixed(range_hashes(sums, piece - runs * size, piece - farthest + length) + runs.astype(np.uint64))
    digests = range_hashes(sums, opens, ends + length - 1)
    return zip(shared.view(np.int64), digests.view(np.int64), opens, ends - opens)


def _repeats(rows: pd.DataFrame, length: int, most_bytes: int) -> Iterator[pd.DataFrame]:
    """Ranges of bytes covered by repeated windows, from different segments ordered by name."""
    sizes, names = rows["segment"].str.len().to_numpy() + 1, rows["name"].to_numpy()
    # whole names at a time, about most_bytes together
    opens = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    load = np.cumsum(sizes)[np.append(opens[1:], len(rows)) - 1] // most_bytes
    cuts = [*opens[np.concatenate([[True], load[1:] != load[:-1]])], len(rows)]
    for a, b in zip(cuts, cuts[1:]):
        part, size = rows.iloc[a:b], sizes[a:b]
        text = np.frombuffer(b"\0".join(part["segment"]) + b"\0", np.uint8).astype(np.int64) + 1
        ends = np.cumsum(size)
        text[ends - 1] = 0
        owner = np.repeat(np.arange(len(part)), size)
        place = np.arange(len(text)) - (ends - size)[owner]
        whole = place + length <= size[owner] - 1
        classes = equal_windows(text, length)[whole]
        ids = part["id"].to_numpy()[owner[whole]]
        starts = part["start"].to_numpy()[owner[whole]] + place[whole]
        order = np.lexsort((starts, ids, classes))
        later = order[1:][classes[order[1:]] == classes[order[:-1]]]
        later = later[np.lexsort((starts[later], ids[later]))]
        ids, starts = ids[later], starts[later]
        if len(ids):
            new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + 1)])
            last = np.append(np.flatnonzero(new)[1:], len(ids)) - 1
            yield pd.DataFrame({"id": ids[new], "start": starts[new], "end": starts[last] + length})


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 100,
    most_bytes: int = 1_000_000,
    most_segments: int = 500,
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Texts are UTF-8 bytes; earlier means a smaller id, or the same document
    and an earlier start. Strings never cross documents and are judged on the
    input. Returns the id column (a whole number, unique), ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the
    remaining bytes; a cut may fall inside a character).

    ``most_bytes`` is the text that one transform takes, ``most_segments`` the
    number of different segments of a name from which they are narrowed down;
    neither changes the result.

    Null and empty texts are no bytes. Texts shorter than ``length`` stay.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = []
                for row_id, text in zip(batch["id"].iloc[at : at + 500], batch["text"].iloc[at : at + 500]):
                    data = text.encode()
                    if len(data) >= length:
                        name, digest, start, size = segments(data, length)
                        found.append((name, digest, np.full(len(name), row_id), start, size.astype(np.int32)))
                if found:
                    yield pd.DataFrame(dict(zip(("name", "digest", "id", "start", "size"), map(np.concatenate, zip(*found)))))

    def runs(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 2000):
                    found = []
                    for name, row_id, start, data in batch.iloc[at : at + 2000].itertuples(index=False):
                        for shared, digest, a, n in cut_runs(name, data, length, size):
                            found.append((name, shared, digest, row_id, start + a, n, data[a : a + n + length - 1]))
                    yield pd.DataFrame(found, columns=["name", "shared", "digest", "id", "start", "size", "segment"])

        return cut

    def narrowed(crowded: DataFrame) -> Iterator[DataFrame]:
        """Ranges of repeated windows among segments that are too many for one task."""
        size = 4 ** max(0, int(math.log(length - PIECE + 1, 4)) - 1)
        while size:
            cut = written(crowded.mapInPandas(runs(size), _RUN), "runs")
            first = written(cut.groupBy("shared", "digest").agg(F.min(F.struct("id", "start", "size", "name", "segment")).alias("first")), "first_runs")
            yield later(cut, first, "shared")
            several = first.groupBy("shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            crowded = first.join(several, "shared", "left_semi").select("first.name", "first.id", "first.start", "first.segment")
            size //= 4

    def firsts(rows: DataFrame) -> DataFrame:
        """The earliest of equal segments."""
        return rows.groupBy("name", "digest").agg(F.min(F.struct("id", "start", "size")).alias("first"))

    def later(rows: DataFrame, first: DataFrame, group: str = "name") -> DataFrame:
        """Ranges of the segments that equal an earlier one."""
        again = rows.join(first.select(group, "digest", "first"), [group, "digest"]).where("id != first.id or start != first.start")
        return again.select("id", "start", (F.col("start") + F.col("size") + length - 1).alias("end"))

    def sliced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row_id, text, parts in zip(batch["id"], batch["text"], batch["parts"]):
                data = text.encode()
                rows += [(p["name"], row_id, p["start"], data[p["start"] : p["start"] + p["size"] + length - 1], p["many"]) for p in parts]
                if len(rows) >= 10_000:
                    yield pd.DataFrame(rows, columns=["name", "id", "start", "segment", "many"])
                    rows = []
            yield pd.DataFrame(rows, columns=["name", "id", "start", "segment", "many"])

    def repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:  # ordered by name: all but the last name are complete
            held.append(batch)
            size += len(batch)
            if size >= 50_000:
                rows = pd.concat(held)
                cut = np.searchsorted(rows["name"].to_numpy(), rows["name"].iloc[-1])
                if cut:
                    yield from _repeats(rows.iloc[:cut], length, most_bytes)
                held = [rows.iloc[cut:]]
                size = len(held[0])
        if size:
            yield from _repeats(pd.concat(held), length, most_bytes)

    found = texts.mapInPandas(placed, _SEGMENT)
    # written, so that the join can split the partition of a name that very many segments share
    names = written(found.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name"), "shared_names")
    shared = written(found.join(names, "name", "left_semi"), "shared_segments")
    first = written(firsts(shared), "first_segments")

    several = first.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = first.join(several, "name").groupBy("first.id").agg(
        F.collect_list(F.struct("name", "first.start", "first.size", (F.col("n") > most_segments).alias("many"))).alias("parts")
    )
    edges = texts.join(parts, "id").mapInPandas(sliced, "name long, id long, start long, segment binary, many boolean")
    edges = written(edges, "different_segments")
    crowded = edges.where("many").select("name", "id", "start", "segment")
    partly = edges.where("not many").drop("many").repartition("name").sortWithinPartitions("name")

    ranges = reduce(DataFrame.unionByName, narrowed(crowded), later(shared, first))
    ranges = ranges.unionByName(partly.mapInPandas(repeats, "id long, start long, end long"))
    ranges = written(ranges.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges")), "repeats")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row_id, text, spans in zip(batch["id"], batch["text"], batch["ranges"]):
                data, kept, at, runs, opened = text.encode(), [], 0, 0, -1
                for span in spans if spans is not None else ():
                    start, end = span["start"], span["end"]
                    if start > opened:
                        runs += 1
                        kept.append(data[at:start])
                    at = opened = max(opened, end)
                rest = b"".join([*kept, data[at:]])
                out.append((row_id, len(data), len(data) - len(rest), runs, rest))
            yield pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    result = texts.join(ranges, "id", "left").mapInPandas(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumnRenamed("id", id_col)

"""Packing of tokenized documents into sequences of fixed length.

Documents are dealt at random into groups of bounded size. Each group is
tokenized and packed by itself: whole sequences are cut off long documents,
and the remaining pieces go first-fit decreasing, largest first, each into
the first sequence with room. A tournament tree over the free room of all
sequences finds that one in logarithmic time.
"""

from __future__ import annotations

import gc
import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from stratum.llm.tables import free_names

#: How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RoomTree:
    """Free room of numbered bins; finds the first bin with enough of it.

    Leaves are bins, every inner node holds the greater room of its two
    children (the winner), so the leftmost fitting leaf is found from the root.
    """

    def __init__(self, bins: int, room: int) -> None:
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def put(self, length: int) -> tuple[int, int]:
        """Place ``length`` in the first bin that has room; return the bin and its room before."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        room = most[node]
        most[node] = room - length
        leaf = node - self.leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return leaf, room


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece; lengths are at most ``room``."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree = RoomTree(len(lengths), room)
    for i in np.argsort(-lengths, kind="stable"):
        bins[i], left = tree.put(int(lengths[i]))
        offsets[i] = room - left
    return bins, offsets


def _written_bytes() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, and the byte.

    Printable bytes stand for themselves, the others for letters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class _SpacesMeet(Exception):
    """White space follows a space, so the words around it can't be encoded apart."""


class WordTokens(dict):
    """Token ids of texts by a byte-level BPE tokenizer, each distinct word encoded once.

    Such a tokenizer never joins a word with the space-separated word before
    it, so a text's ids are those of its words in order. Texts where a space
    meets more white space are encoded whole. This dictionary
    maps a word to the ids of a space and the word (little-endian, 32 bits
    each); it is emptied when it holds ``most_words``.

    Single words go through the same vocabulary in tiktoken, several times
    faster per call, whose merge order is that of the ids. Words beyond the
    Latin letters or with special tokens stay with the tokenizer itself.
    """

    def __init__(self, path: str, most_words: int = 1_000_000) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        to_byte = _written_bytes()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self.merged = Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.marks = {mark: self._whole(mark) for mark in ".,;:!?"}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _SpacesMeet
        if word[-1:] in self.marks and word[:-1].isalpha():  # "word," is "word" and a comma
            ids = self[word[:-1]] + self.marks[word[-1]]
        elif max(word) > "\u024f" or "<|" in word:
            ids = self._whole(f" {word}")
        else:
            ids = array("I", self.merged(f" {word}")).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, little-endian unsigned 32-bit numbers."""
        if len(self) > self.most_words:
            self.clear()
        first, *words = text.split(" ")
        try:
            return self._whole(first) + b"".join(map(self.__getitem__, words))
        except _SpacesMeet:
            return self._whole(text)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    group_rows: int = 4096,
) -> DataFrame:
    """Pack all ``docs`` into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: its id column, ``start`` (ids of
    the document before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit token ids), ``doc_tokens`` (ids of the document, with the
    end id), ``sequence_id`` and ``offset`` (place in the sequence). Ids of
    special tokens are added nowhere but ``end_id`` after every document.

    A null or empty text is a document of the end id alone. Repeated rows are
    documents of their own. An empty table gives an empty result.
    """
    groups = max(1, -(-docs.count() // group_rows))
    (group,) = free_names(docs.select(id_col, text_col), "group")
    dealt = docs.select(
        id_col, text_col, F.pmod(F.xxhash64(F.col(id_col), F.lit("packing")), F.lit(groups)).alias(group)
    )
    dealt = dealt.repartitionById(groups, F.col(group).cast("int"))  # a partition is a group
    schema = StructType(
        [StructField(id_col, docs.schema[id_col].dataType)]
        + [StructField(c, LongType()) for c in ("start", "length")]
        + [StructField("ids", BinaryType())]
        + [StructField(c, LongType()) for c in ("doc_tokens", "sequence_id", "offset")]
    )

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [p for p in parts if len(p)]
        if not parts:
            return
        rows = pd.concat(parts).sort_values(id_col, kind="stable")
        first_id = int(rows[group].iloc[0]) << 32
        names = rows[id_col].tolist()
        encode, end = _words(tokenizer_path).encode, np.array([end_id], "<u4").tobytes()
        tokens = [encode(t) + end for t in rows[text_col].fillna("")]
        sizes = np.array([len(t) // 4 for t in tokens])
        rest = np.flatnonzero(sizes % length)
        bins, offsets = first_fit_decreasing(sizes[rest] % length, length)
        pieces = [
            (i, int(sizes[i] // length * length), int(b), int(o)) for i, b, o in zip(rest, bins, offsets)
        ]
        whole = int(bins.max()) + 1 if len(rest) else 0
        for i in np.flatnonzero(sizes >= length):
            for start in range(0, int(sizes[i]) - length + 1, length):
                pieces.append((i, start, whole, 0))
                whole += 1
        for at in range(0, len(pieces), 4096):
            yield pd.DataFrame(
                [
                    (names[i], start, len(ids := tokens[i][4 * start : 4 * (start + length)]) // 4, ids, sizes[i],
                     first_id + bin_, offset)
                    for i, start, bin_, offset in pieces[at : at + 4096]
                ],
                columns=schema.names,
            )

    return dealt.mapInPandas(pack, schema)


@cache
def _words(path: str) -> WordTokens:
    """One memory of words per Python worker."""
    words = WordTokens(path)
    gc.freeze()  # garbage collections needn't walk this large dictionary
    return words

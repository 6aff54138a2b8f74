"""Token counts of whole texts by a byte-level BPE vocabulary.

The distinct words of a batch lie end to end in flat numpy arrays. In every
step each of them merges its neighbouring symbols of lowest rank, all at the
same time, until no merge is left; the symbols that survive are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE splits a text before merging.
_SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters beyond these may be newer than one of the two Unicode tables, so the tokenizer itself splits their texts.
_SETTLED = regex.compile(r"[\x00-\u052F\u2000-\u2064\u20A0-\u20BF]*")
_GAP = regex.compile(r"\S(?=\s)")
_NEVER = np.iinfo(np.int32).max


def _letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, then U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Merges:
    """The ranked merges of a byte-level BPE tokenizer file, for whole arrays of symbols."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or spec["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        vocabulary, letters = model["vocab"], _letters()
        self.symbol = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.symbol[byte] = vocabulary[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        made = np.array([vocabulary[a + b] for a, b in pairs])
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made
        #: Which bytes stand next to each other in any token; words fall apart between all others.
        self.meet = np.zeros((256, 256), bool)
        for a, b in pairs:
            self.meet[letters[a[-1]], letters[b[0]]] = True

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NEVER)

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        counts, word = sizes.copy(), np.repeat(np.arange(len(words)), sizes)
        symbols = self.symbol[letters]
        ends = np.append((word[1:] != word[:-1]) | ~self.meet[letters[:-1], letters[1:]], True)[: len(letters)]
        while len(symbols):
            ranks = np.append(self._rank(symbols[:-1], symbols[1:]), _NEVER)
            ranks[ends] = _NEVER
            last = np.flatnonzero(ends)
            lengths = np.diff(last, prepend=-1)
            lowest = np.repeat(np.minimum.reduceat(ranks, last - lengths + 1), lengths)
            merged = np.flatnonzero((ranks == lowest) & (ranks < _NEVER))
            # of pairs that overlap, as in "aaa", every second one merges
            run = np.maximum.accumulate(np.where(np.diff(merged, prepend=-2) > 1, np.arange(len(merged)), 0))
            merged = merged[(np.arange(len(merged)) - run) % 2 == 0]
            counts -= np.bincount(word[merged], minlength=len(words))
            symbols[merged] = self.made[ranks[merged]]
            ends[merged] = ends[merged + 1]
            stay = lowest < _NEVER
            stay[merged + 1] = False
            symbols, word, ends = symbols[stay], word[stay], ends[stay]
        return counts


class TokenCounts(dict):
    """Tokens per word, remembered until there are ``most_words`` of them."""

    def __init__(self, path: str, most_words: int = 1_000_000) -> None:
        super().__init__()
        self.merges, self.most_words = Merges(path), most_words

    def _words(self, text: str) -> list[str]:
        if _SETTLED.fullmatch(text):
            return _SPLIT.findall(text)
        return [text[start:end] for _, (start, end) in self.merges.splitter.pre_tokenize_str(text)]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; none of them holds a special token."""
        split = [self._words(text) for text in texts]
        words = set().union(*split)
        new = list(words - self.keys())
        if len(self) + len(new) > self.most_words:
            self.clear()
            new = list(words)
        self.update(zip(new, self.merges.count([w.encode() for w in new]).tolist()))
        return [sum(map(self.__getitem__, words)) for words in split]

    def count_all(self, texts: list[str], letters: int = 1 << 20) -> np.ndarray:
        """The number of tokens of each text, special ones included, with about ``letters`` characters in hand."""
        counts = np.zeros(len(texts), np.int64)
        rows, parts, held = [], [], 0

        def settle() -> None:
            np.add.at(counts, rows, self.count(parts))
            rows.clear(), parts.clear()

        for row, text in enumerate(texts):
            for part in self.merges.special.split(text):
                counts[row] += 1  # the special token that ends the part
                for piece in _pieces(part, letters):
                    rows.append(row), parts.append(piece)
                    held += len(piece)
                    if held >= letters:
                        settle()
                        held = 0
            counts[row] -= 1
        settle()
        return counts


def _pieces(text: str, letters: int) -> Iterator[str]:
    """``text`` in pieces of at least ``letters`` characters, cut where white space follows a word: no token lies across."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + letters)
        end = gap.end() if gap else len(text)
        yield text[start:end]
        start = end


@cache
def _counts(path: str) -> TokenCounts:
    """One memory of words per Python worker."""
    return TokenCounts(path)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the tokens of every text in ``docs``, whole and without begin or end tokens.

    ``tokenizer_path`` names a byte-level BPE tokenizer file that every
    executor can read. Returns one row per input row: its id column,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than
    ``limit``). A special token's string inside a text counts as one token.

    A null text counts as empty, with no tokens. Repeated rows are counted
    each for itself; other columns are ignored.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(_counts(tokenizer_path).count_all(texts.tolist()))

    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(id_col, F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

"""Secrets in texts: fixed patterns plus tokens that look random.

Three patterns find credentials by their form. Keys without a telling form
are found by a battery of randomness tests: every long token gets the
smallest encoding that holds its characters (hexadecimal, base 32, base 64,
...), and its symbols are tested for a uniform alphabet (chi-squared), for
runs above and below the middle of the alphabet, and for serial correlation.
A token that any test calls ordered is dropped. The others get a p-value: how
probable it is that ordinary wording of that length looks so uniform.

Short tokens prove little and are many, so false discoveries are controlled
per length class, by the Benjamini-Hochberg rule over the distinct tokens of
the whole corpus: copies of a token are no further evidence.
"""

from __future__ import annotations

import hashlib
import math
import re
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import text_function

#: Kinds of spans, in their order where two spans start together.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

_LOWER, _UPPER, _DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits
#: Encodings from the smallest alphabet to the largest, with the sum of squared
#: symbol probabilities of ordinary wording in that alphabet. None: plain numbers, never secret.
ENCODINGS = [
    (_DIGITS, None),
    (_DIGITS + "abcdef", 0.15),
    (_DIGITS + "ABCDEF", 0.15),
    (_LOWER, 0.068),
    (_UPPER, 0.068),
    (_UPPER + "234567", 0.064),
    (_DIGITS + _LOWER, 0.062),
    (_DIGITS + _UPPER, 0.062),
    (_UPPER + _LOWER + _DIGITS, 0.058),
    (_UPPER + _LOWER + _DIGITS + "+/", 0.055),
    (_UPPER + _LOWER + _DIGITS + "-_", 0.055),
    (_UPPER + _LOWER + _DIGITS + "+/-_", 0.055),
]
_INDEX = [({c: i for i, c in enumerate(alphabet)}, wording) for alphabet, wording in ENCODINGS]

#: ``token`` is a hash that tells candidates apart.
SPANS = "array<struct<kind:string,start:int,end:int,log_p:double,token:binary>>"
_ARROW_SPANS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "log_p": pa.float64(), "token": pa.binary()}))


def _normal_tail(z: float) -> float:
    """Probability of a standard normal value below ``z``."""
    return 0.5 * math.erfc(-z / math.sqrt(2))


def wording_log_p(token: str, ordered: float = 1e-4) -> float:
    """Log10 of the probability that ordinary wording looks as random as ``token``.

    0.0 where a test of the battery finds order at level ``ordered``.
    """
    body = token.rstrip("=")
    symbols = set(body)
    index, wording = next((i, w) for i, w in _INDEX if symbols <= i.keys())
    if wording is None:
        return 0.0
    n, size = len(body), len(index)
    values = [index[c] for c in body]
    counts: dict[int, int] = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    chi = sum(c * c for c in counts.values()) * size / n - n
    z_uniform = (chi - (size - 1)) / math.sqrt(2 * (size - 1) * (1 - 1 / n))
    high = [v >= size / 2 for v in values]
    ups, runs = sum(high), 1 + sum(a != b for a, b in zip(high, high[1:]))
    expected = 1 + 2 * ups * (n - ups) / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    z_runs = abs(runs - expected) / spread if 0 < ups < n else math.sqrt(n)
    mean = sum(values) / n
    power = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / power if power else 1.0
    z_serial = abs(serial + 1 / n) * math.sqrt(n)
    if min(_normal_tail(-z_uniform), 2 * _normal_tail(-z_runs), 2 * _normal_tail(-z_serial)) < ordered:
        return 0.0
    excess = size * wording - 1  # by how much wording raises chi-squared per symbol
    z = (chi - (size - 1) - (n - 1) * excess) / math.sqrt(2 * (size - 1) + 4 * n * excess)
    return math.log10(max(_normal_tail(z), 1e-300))


def scan(text: str) -> list[tuple[str, int, int, float | None]]:
    """Spans of the fixed patterns and all candidate tokens, by start, then kind."""
    found = [(m.start(), 0, m.end(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), None) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), None) for m in HEX.finditer(text)]
    known, at, reach = sorted((start, end) for start, _, end, _ in found), 0, 0
    for m in TOKEN.finditer(text):
        while at < len(known) and known[at][0] <= m.start():
            reach = max(reach, known[at][1])  # the furthest end of all spans that start before
            at += 1
        if reach < m.end():
            found.append((m.start(), 3, m.end(), wording_log_p(m[0])))
    found.sort(key=lambda s: s[:3])
    return [(KINDS[kind], start, end, log_p) for start, kind, end, log_p in found]


def _with_tokens(text: str) -> list[tuple[str, int, int, float | None, bytes | None]]:
    """The spans of a text, each candidate with the hash of its token."""
    return [
        (*span, None if span[3] is None else hashlib.blake2b(text[span[1] : span[2]].encode(), digest_size=12).digest())
        for span in scan(text)
    ]


def _length_class(span: Column) -> Column:
    """Two classes per doubling of the length: the binary digits of its square, less one."""
    length = (span["end"] - span["start"]).cast("long")
    return F.length(F.bin(length * length)) - 1


def discovery_limits(candidates: DataFrame, rate: float) -> dict[int, float]:
    """Greatest accepted ``log_p`` per length class (Benjamini-Hochberg).

    Each distinct token is one test, however often it occurs.
    P-values are counted in steps of a hundredth of a decade and each counts
    as the upper edge of its step, so the driver gets a bounded table.
    """
    span = F.col("span")
    tokens = candidates.select(
        span["token"].alias("token"), _length_class(span).alias("length"),
        F.ceil(F.greatest(span["log_p"], F.lit(-20.0)) * 100).alias("step"),
    ).distinct()
    steps = tokens.groupBy("length", "step").count()
    limits, seen = {}, {}
    rows = sorted((r["length"], r["step"], r["count"]) for r in steps.collect())
    totals: dict[int, int] = {}
    for length, _, count in rows:
        totals[length] = totals.get(length, 0) + count
    for length, step, count in rows:
        seen[length] = seen.get(length, 0) + count
        if 10 ** (step / 100) <= rate * seen[length] / totals[length]:
            limits[length] = step / 100
    return limits


def _scanned(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with all spans and candidates in the column ``spans``."""
    spans = text_function(lambda t: _with_tokens(t) if t else [], SPANS, _ARROW_SPANS)
    return docs.drop("spans").withColumn("spans", spans(F.col(text_col)))


def _limits(docs: DataFrame, text_col: str, rate: float) -> dict[int, float]:
    spans = _scanned(docs.select(text_col), text_col).select(F.explode("spans").alias("span"))
    return discovery_limits(spans.where(F.col("span")["log_p"].isNotNull()), rate)


def find_secrets(docs: DataFrame, text_col: str = "text", rate: float = 0.01) -> DataFrame:
    """Find secrets in every whole text.

    Returns all columns of ``docs`` plus ``spans``: an array of ``kind``,
    ``start``, ``end`` (code points, end exclusive) and ``log_p`` (of random
    tokens only), by start, then kind. ``rate`` is the share of false
    discoveries accepted among random tokens. Texts are scanned twice, for
    the limits and for the result, which costs less than writing them.

    A null or empty text has no spans. An input column ``spans`` is replaced.
    """
    limits = _limits(docs, text_col, rate)
    kept = F.filter("spans", lambda s: s["log_p"].isNull())
    if limits:
        limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))
        kept = F.filter("spans", lambda s: s["log_p"].isNull() | F.coalesce(s["log_p"] <= limit[_length_class(s)], F.lit(False)))
    return _scanned(docs, text_col).withColumn("spans", F.transform(kept, lambda s: s.dropFields("token")))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]", rate: float = 0.01) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; same columns."""
    limits = _limits(docs, text_col, rate)
    redact = text_function(lambda t: _without(t, limits, mark) if t else t, "string", pa.string())
    return docs.withColumn(text_col, redact(F.col(text_col)))


def _without(text: str, limits: dict[int, float], mark: str) -> str:
    parts, at = [], 0
    for _, start, end, log_p in scan(text):
        length = end - start
        if log_p is not None and not log_p <= limits.get((length * length).bit_length() - 1, -math.inf):
            continue
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])

"""URL filter: path rules first, then a word-based judgement of host and path.

Host names join words without spaces ("cheappillsonline"). A unigram model
splits them: the Viterbi search finds the word sequence of greatest
probability, by how often words occur in a corpus of texts. A multinomial naive
Bayes classifier, fitted on labelled URL names, then scores the words of host
and path.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import free_names, written

#: Labelled names to fit on: words of hosts and paths, joined by spaces.
BLOCKED_NAMES = """
free bets; online casino; casino bonus; best casino games; poker room; live poker; slots jackpot;
free slots; sports betting; bet now; betting tips; roulette online; lottery winner; gambling site;
cheap pills; pills online; buy viagra; cheap viagra; cialis pharmacy; online pharmacy cheap; diet pills;
weight loss pills; miracle diet; buy drugs online; steroids shop; cheap meds; no prescription meds;
porn videos; free porn; xxx movies; adult videos; sex cams; live sex chat; hot escorts; nude girls;
adult dating; hookup tonight; payday loans; fast cash loan; easy loans; quick cash; debt relief now;
make money fast; earn cash online; get rich quick; free money; free iphone; win prize; prize winner;
claim gift cards; free gift; crypto doubler; bitcoin giveaway; replica watches; fake rolex; cheap replica bags;
warez download; crack serial keygen; torrent movies; free followers; buy followers; spam offers; hot deals cheap;
ads track; ad tracker; ads server; click track; banner ads; popup ads; spam farm; link farm; spam mail; adult x; xxx adult
""".replace("\n", " ").split(";")
ALLOWED_NAMES = """
daily news; world news; city times; morning post; weather report; science journal; nature research;
university library; school of arts; college courses; public library; history museum; art gallery;
health service; hospital care; medical journal; family doctor; city council; government office; law review;
tax office; travel guide; train times; hotel guide; mountain hiking; garden design; home cooking;
recipes blog; food magazine; book reviews; poetry archive; music school; film festival; football club;
sports results; chess club; open source; software docs; developer guide; data science; computer help;
tech blog; photo album; my blog; personal page; forum help; wiki articles; language learning; math lessons;
bank of the north; insurance help; job search; company profile; product manual; support center; contact about;
green energy; car repair; bicycle shop; local market; free library; online courses; free software; game reviews;
farm shop; organic farm; track and field; parcel tracking help; adult education
""".replace("\n", " ").split(";")

_WORDS = re.compile(r"[^\W\d_]+")
#: Letters of the longest word that a joined name is split into.
LONGEST_WORD = 24


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and every path below ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


class NameJudge:
    """Splits joined names into words and scores them as blocked or allowed."""

    def __init__(
        self, blocked: list[str], allowed: list[str], word_counts: dict[str, int] | None = None,
        prior_blocked: float = 0.2, longest_word: int = LONGEST_WORD,
    ) -> None:
        counts = [Counter(w for n in names for w in n.split()) for names in (blocked, allowed)]
        both = counts[0] + counts[1]
        # labelled words that the corpus lacks count once, so that they can still be told apart
        known = dict.fromkeys(both, 1) | word_counts if word_counts else both
        total = sum(known.values())
        self.longest = longest_word
        self.word_cost = {w: -math.log(n / (total + 1)) for w, n in known.items()}
        # an unknown run costs more for every letter, so known words win where they fit
        self.unknown_cost = math.log(total + 1) + math.log(26) / 2
        self.letter_cost = math.log(26)
        sizes = [sum(c.values()) + len(both) for c in counts]
        self.weight = {w: math.log((counts[0][w] + 1) / sizes[0]) - math.log((counts[1][w] + 1) / sizes[1]) for w in both}
        self.bias = math.log(prior_blocked) - math.log(1 - prior_blocked)
        self.words = lru_cache(maxsize=100_000)(self._words)

    def _words(self, name: str) -> tuple[str, ...]:
        """The most probable split of a run of letters (Viterbi).

        Letters outside known words form unknown runs. The search keeps, for
        every position, the best split that ends in a known word and the best
        that ends in an unknown run, so its time is linear in the length.
        """
        best = [(0.0, 0)] + [(math.inf, 0)] * len(name)
        run = (math.inf, 0)  # cost and start of the best unknown run ending here
        for end in range(1, len(name) + 1):
            opened = (best[end - 1][0] + self.unknown_cost + self.letter_cost, end - 1)
            run = min((run[0] + self.letter_cost, run[1]), opened)
            best[end] = run
            for start in range(max(0, end - self.longest), end):
                cost = self.word_cost.get(name[start:end])
                if cost is not None and best[start][0] + cost < best[end][0]:
                    best[end] = (best[start][0] + cost, start)
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return tuple(reversed(words))

    def score(self, host: str, path: str) -> float:
        """Log odds that the names are to be blocked; unknown words say nothing."""
        names = _WORDS.findall(host.lower()) + _WORDS.findall(path.lower())
        return self.bias + sum(self.weight.get(w, 0.0) for n in names for w in self.words(n))


def count_words(docs: DataFrame, text_col: str = "text", most_words: int = 200_000) -> dict[str, int]:
    """How often each word occurs in all texts, in lower case.

    Only words that make up more than one in ``most_words`` of all
    occurrences are returned, so there are fewer than ``most_words``.
    """
    words = F.explode(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+"))
    counts = docs.select(words.alias("word")).where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").count()
    counts = written(counts, "word_counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return {r["word"]: r["count"] for r in counts.where(F.col("count") * most_words > total).collect()}


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest fitting rule; null where none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.name)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def filter_urls(
    pages: DataFrame,
    rules: list[Rule],
    url_col: str = "url",
    blocked: list[str] = BLOCKED_NAMES,
    allowed: list[str] = ALLOWED_NAMES,
    word_counts: dict[str, int] | None = None,
) -> DataFrame:
    """Judge the URL of every row.

    ``word_counts`` (see :func:`count_words`) tells which words joined names
    are made of; without it, only the words of the labelled names are known.

    Returns all columns of ``pages`` plus ``host``, ``path``, ``rule`` (null
    where none fits), ``score`` (log odds of the word model) and ``verdict``
    (``allow`` or ``block``: the rule's, else ``block`` where the score is
    above 0). A null URL or one without ``://`` has an empty host and path
    and is allowed. Input columns with those names are replaced.
    """

    def scores(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        judge = NameJudge(blocked, allowed, word_counts)
        for hosts, paths in batches:
            yield pd.Series([judge.score(h, p) for h, p in zip(hosts, paths)], dtype="float64")

    host, path = split_url(F.col(url_col))
    own_host, own_path = free_names(pages, "host_of_url", "path_of_url")
    out = pages.withColumns({own_host: host, own_path: path}).drop("host", "path")
    out = out.withColumnsRenamed({own_host: "host", own_path: "path"})
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    score = F.pandas_udf(scores, "double")(F.col("host"), F.col("path"))
    return out.withColumns({"rule": rule, "score": score}).withColumn(
        "verdict", F.coalesce(verdict, F.when(F.col("score") > 0, "block").otherwise("allow"))
    )

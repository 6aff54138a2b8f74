"""Spelling variants, filter audits and token counts on small made-up rows, against brute force."""

import os
import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from stratum.llm import filter_audit, spelling, token_counts

TEXTS = [None, "", " \t\n", "one two", "one two", "naïve “quotes” 文字 it's <|endoftext|> x", "a" * 5000, "THE " * 300, "\x85 ​\r\n  z"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row and a column named like a result."""
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, N_tokens string")


def test_token_counts_are_those_of_the_tokenizer(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = token_counts.count_tokens(docs, path, limit=5)
    want = []
    for i, text in [*enumerate(TEXTS), (3, TEXTS[3])]:
        count = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want.append((i, len((text or "").encode()), count, count > 5))
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0

    counts, r = token_counts.TokenCounts(path, most_words=50), random.Random(5)
    texts = ["".join(r.choices("abest \n'.,1é文՘\U0001f600<|>", k=r.randint(0, 80))) for _ in range(500)]
    want = [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counts.count_all(texts, letters=20).tolist() == want == counts.count_all(texts).tolist()
    with pytest.raises(ValueError):
        token_counts.Merges(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_filter_audit_equals_running_every_order(spark):
    r = random.Random(7)
    rows = [(r.choice(["en", "de", None]), *(r.choice([True, False, False, None]) for _ in range(4))) for _ in range(400)]
    table = spark.createDataFrame(rows, "part string, p boolean, q boolean, r boolean, odd boolean")
    filters = {"P": F.col("p"), "Q": F.col("q"), "R": F.col("r")}
    found = filter_audit.audit_filters(table, filters, F.col("part"), {"odd_lost": F.col("odd")})
    want, shapley = {}, Counter()
    for part in ("en", "de", ""):
        for order in map("".join, permutations("PQR")):
            left = here = [row for row in rows if (row[0] or "") == part]
            for step, name in enumerate(order, 1):
                at = " PQR".index(name)
                gone, left = [x for x in left if x[at]], [x for x in left if not x[at]]
                shapley[part, name] += len(gone)
                alone = sum(bool(x[at]) and sum(map(bool, x[1:4])) == 1 for x in here)
                redundant = sum(bool(x[at]) for x in here) - len(gone)
                want[part, order, step] = [len(left), len(gone), redundant, alone, sum(bool(x[4]) for x in gone)]
    for (part, order, step), figures in want.items():
        figures.append(shapley[part, order[step - 1]])
    assert {tuple(row)[:3]: list(row)[3:] for row in found.collect()} == want
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "odd_lost", "shapley"]
    assert filter_audit.audit_filters(table.limit(0), filters, F.col("part")).count() == 0


def test_step_counters_hold_counts_beyond_32_bits():
    many = 3 << 60
    removed = filter_audit.StepCounters(2).removed([1, 2, 3], [many, 5, 7])
    assert removed.tolist() == [[many + 7, 5], [12, many]]


def test_faults_and_copies(spark, docs):
    faults = {r["doc_id"]: r["f"] for r in docs.select("doc_id", filter_audit.text_faults("text").alias("f")).collect()}
    assert tuple(faults[0]) == tuple(faults[1]) == (True, False, False, False)
    assert tuple(faults[7]) == (False, True, True, False) and tuple(faults[5]) == (True, False, False, True)
    rows = spark.createDataFrame([(2, "a"), (2, "a"), (5, "a"), (1, "b"), (None, "b"), (None, "c")], "id long, digest string")
    found = Counter(map(tuple, filter_audit.mark_copies(rows, "id", "digest", "copy").select("digest", "id", "copy").collect()))
    assert found == Counter([("a", 2, False)] * 2 + [("a", 5, True), ("b", 1, False), ("b", None, False), ("c", None, False)])


def _one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_brute_force(spark):
    r = random.Random(3)
    words = {"".join(r.choices("abé", k=r.choice([3, 4, 5, 5, 6, 7, 9]))) for _ in range(700)} | {"a" * k for k in range(3, 20)}
    counts = {w: r.choice([1, 2, 3, 4, 5, 7, 12, 30, 100]) for w in sorted(words)}
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {a: [b for b in known if _one_letter_apart(a, b)] for a in known}
    best = {a: min(near[a], key=lambda b: (-known[b], b.encode()), default=None) for a in known}
    form = {a: b if b and known[b] >= 2 * known[a] else None for a, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    found = spelling.group_variants(table)
    want = {(w, form[w], root(w), known[w], len(near[w]), known.get(form[w])) for w in known}
    assert set(map(tuple, found.collect())) == want and found.count() == len(want)
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_spelling_variants_gather_no_table_on_the_driver(spark, capsys):
    table = spark.createDataFrame([("letter", 9), ("leter", 3), ("lettr", 3)], "word string, n long")
    for result in (spelling.near_words(table), spelling.group_variants(table)):
        result.collect()
        result.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_words_are_runs_of_latin_letters(spark, docs):
    texts = spark.createDataFrame([("Été ÉTÉ x1y", "a"), ("été-X", "b"), (None, "c"), ("文字", "d")], "text string, n string")
    assert dict(map(tuple, spelling.count_words(texts).collect())) == {"Été": 1, "ÉtÉ": 1, "x": 2, "y": 1, "été": 1}


def test_lightest_pair_does_not_overlap():
    r = random.Random(1)
    for _ in range(300):
        places = sorted(r.sample(range(12), r.randint(3, 8)))
        weights = [r.randint(1, 5) for _ in places]
        cost = dict(zip(places, weights))
        a, b = spelling.lightest_pair(places, weights)
        assert b - a >= 2 and cost[a] + cost[b] == min(cost[x] + cost[y] for x in places for y in places if y - x >= 2)

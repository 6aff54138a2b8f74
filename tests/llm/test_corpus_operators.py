"""The corpus operators on small rows, against brute force or exact round trips."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stratum.llm import (
    decontamination, language, main_text, near_duplicates, neighbours, packing, repeated_text, secrets, sharding, url_filter,
)
from stratum.llm.shingles import shingle_set
from stratum.llm.suffixes import equal_windows
from stratum.llm.tables import text_function

DOCS = "doc_id long, text string, Key string, size string"


def words(seed, count):
    r = random.Random(seed)
    return ["".join(r.choices("abcdeinorst", k=r.randint(2, 8))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: null, empty, blank, copies, near copies, a long one, shared passages."""
    base, passage = words(1, 120), " ".join(words(2, 40))
    near = [*base]
    near[60] = "changed"
    texts = [None, "", " \n ", "few words", "few words", " ".join(base), " ".join(base), " ".join(near), " ".join(words(3, 9000))]
    texts += [f"{' '.join(words(i, 30))} {passage} {' '.join(words(i + 50, 30))}" for i in range(10, 16)]
    texts += ["ab" * 400, "x  y \n  z  ", "naïve “quotes” 文字 <|endoftext|> it's"]
    return [(i, t, "same", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    table = spark.createDataFrame([(i, "copy" * 20 if i % 3 == 0 else " ".join(words(i, 12)), "", "") for i in range(3000)], DOCS)
    found = sharding.shard_by_bytes(table, 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and sizes.max() < 1.06 * sizes.mean()
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {i: set(shingle_set(t).tolist()) if t else set() for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}


def test_edited_copies_below_the_limit_make_few_pairs(spark, monkeypatch):
    base, rng = words(1, 150), np.random.default_rng(5)
    rows = []
    for i in range(200):  # copies of a made-up text with three words changed each
        text = list(base)
        for at in rng.choice(150, 3, replace=False):
            text[at] = f"w{i}x{at}"
        rows.append((i, " ".join(text)))
    sets = {i: set(shingle_set(t).tolist()) for i, t in rows}
    group = {i: i for i in sets}
    near_limit = 0
    for a in sets:
        for b in range(a):
            common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            near_limit += 100 * common >= 74 * union
            if 100 * common >= 75 * union:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    compared, write = [], near_duplicates.written

    def counted(df, job):
        table = write(df, job)
        if job == "pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(near_duplicates, "written", counted)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert compared and max(compared) <= near_limit < 1000  # of 19,900 pairs in all


def test_pipeline_keeps_rows_without_an_id_of_their_own(spark):
    texts = [" ".join(words(i, 40)) for i in range(70, 76)]
    table = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (8, texts[4]), (None, texts[4]), (None, texts[5])]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {*table[:4], (8, texts[4]), table[7]} and kept.count() == 6
    items = spark.createDataFrame([(1, texts[5]), (2, texts[3])], "item_id long, text string")
    clean = decontamination.without_benchmark_items(kept, items)
    assert {tuple(r) for r in clean.collect()} == {*table[:3], (8, texts[4])}


def test_packing_is_an_exact_round_trip(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = packing.pack_documents(docs, path, length=64).orderBy("doc_id", "start").collect()
    ids = {i: b"" for i, *_ in rows}
    for r in found:
        assert r["start"] * 4 == len(ids[r["doc_id"]]) and r["length"] * 4 == len(r["ids"])
        ids[r["doc_id"]] += r["ids"]
    for i, text, *_ in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(ids[i], "<u4").tolist() == want
    filled = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64


def test_main_text_of_unseen_markup():
    page = (
        '<html><body><div class="cookie-notice"><p>We use cookies to improve this site.</p></div><nav><a href="/">Home</a></nav>'
        '<div class="post-content"><h1>A &amp; B</h1><p>First  line of\n the text.<p>Short.</p><script>var p = "<p>no</p>";</script>'
        "<p>Last <b>bold</b> words here.</p></div><div class=comments><p>Reader says hello to all of you.</p></div><footer>&copy; site</footer>"
    )
    assert main_text.trained_field().main_text(page) == "A & B First line of the text. Short. Last bold words here."


def test_formulas_and_figure_labels_are_text():
    def texts(html):
        return [b.text for b in main_text.blocks(html)]

    assert texts("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>") == ["So x=2 holds."]
    assert texts("<p>See<svg><path d='M0'/><text>Depth</text><text>Time</text></svg></p><p>End</p>") == ["See", "Depth", "Time", "End"]
    assert texts("<p>a<svg><path/></svg>b</p><p>c<select>d</p><p>e<svg>f</p>") == ["a b", "c d", "e f"]
    assert texts("<p>a</p><script>b <p>c</p>") == ["a"]


def test_benchmark_items_are_found_inside_long_texts(spark, docs, rows):
    item = " ".join(words(2, 40))  # the passage that six documents hold
    items = spark.createDataFrame([(1, item.upper()), (2, " ".join(words(99, 40))), (3, None), (4, "few words")], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, items).collect()
    short = {(i, 4) for i, t, *_ in rows if t == "few words"}
    assert len(short) == 2 and {(r["doc"], r["item"]) for r in found} == {(i, 1) for i, t, *_ in rows if t and item in t} | short
    assert decontamination.without_benchmark_items(docs, items).columns == docs.columns


def test_benchmark_items_of_any_length_script_and_id(spark):
    texts = ["So, who wrote Hamlet? Nobody", "问题:中国的首都是哪里?北京", "Hamlet wrote who", "the one two three four five six", "中国的河流", None, ""]
    items = [(1, "Who wrote Hamlet?"), (2, "中国的首都是哪里"), (None, "one two three four five"), (None, "two three four five six"), (5, ""), (6, "?")]
    found = decontamination.find_benchmark_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r["doc"], r["item"] or 0) for r in found.collect()) == [(0, 1), (1, 2), (3, 0), (3, 0)]


def test_neighbours_reach_high_recall(spark):
    values = np.random.default_rng(1).normal(size=(2000, 16)).astype("float32")
    values[5:40] = values[4]  # equal vectors, ties
    table = [(i, v.tolist()) for i, v in enumerate(values)] + [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(table, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0, list_rows=100)
    found, hits = found.toPandas().groupby("query_id"), 0
    assert len(found) == 20
    for query, near in found:
        away = np.sqrt(((values.astype(float) - values[query].astype(float)) ** 2).sum(1))
        away[query] = np.inf
        hits += len({*near["vec_id"]} & {*np.lexsort((np.arange(2000), away))[:10].tolist()})
    assert hits >= 0.9 * 200


def test_neighbours_read_more_lists_where_needed(spark):
    values = np.random.default_rng(2).uniform(-1, 1, size=(6000, 48))  # without clusters, neighbours are spread over many lists
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0, list_rows=20, width=4).toPandas()
    hits = 0
    for query, near in found.groupby("query_id"):
        away = ((values - values[query]) ** 2).sum(1)
        away[query] = np.inf
        hits += len({*near["vec_id"]} & {*away.argsort()[:10].tolist()})
    assert hits >= 0.9 * 600


def test_secrets_by_form_and_by_randomness(spark):
    # made-up credentials, none of them in use
    token = "q7Rk2ZpX9vLw4TbN8sYc1HdM6fGj3VaE5uQx0BiKoWtDzPyS"
    texts = [None, "", 'the password = "abc123x" and token: x', f"key {token} end", "donaudampfschifffahrtsgesellschaftskapitaen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secrets.find_secrets(docs).collect()}
    assert found == {0: [], 1: [], 2: [("assign", 4, 23)], 3: [("random", 4, 4 + len(token))], 4: []}
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert clean[3] == "key [secret] end" and clean[0] is None


def test_texts_of_a_large_batch_are_read_a_few_at_a_time(spark):
    held = text_function(lambda t: t and t.upper(), "string", pa.string())
    results = held.func(iter([pa.array(["text", None] * 5000)]))
    assert max(len(part) for part in results) <= 256
    # made-up passwords, none of them in use
    docs = spark.createDataFrame([(i, f"{i} password=made{i:05}up end" if i % 3 else None) for i in range(3000)], "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs.coalesce(1)).collect()}
    assert clean == {i: f"{i} [secret] end" if i % 3 else None for i in range(3000)}


def test_copies_of_an_ordinary_token_hide_no_secret(spark):
    # a made-up key, not in use
    token, path = "VMoulCcR37T7br7Wz6MYslBix7uackWwsg", "src/main/resources/messages/errors"
    texts = [f"key {token} end", *[" ".join([path] * 100)] * 100]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(docs).where(F.size("spans") > 0).collect()
    assert [(r["doc_id"], [(s["kind"], s["start"], s["end"]) for s in r["spans"]]) for r in found] == [(0, [("random", 4, 38)])]


def test_urls(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow")]
    urls = ["http://A.Example.net/en/1?q", "http://x.net/", "http://freecasinobonus.example.org/", "https://citylibrary.example.org/books", None, "no url"]
    table = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(table, rules).collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow") and found[1][2:] == ("net/", "block")
    assert [found[i][3] for i in (2, 3, 4, 5)] == ["block", "allow", "allow", "allow"] and found[4][:2] == ("", "")


def test_ordinary_words_in_urls_are_not_cut(spark):
    texts = ["Uploads of threads about roads, oil spills and Cheapside. The free casino has a bonus, ads and cheap pills."] * 50
    known = url_filter.count_words(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"))
    assert known["uploads"] == 50 and "" not in known
    names = ["uploads", "threads", "roads", "oilspills", "cheapside", "freecasinobonus"]
    table = spark.createDataFrame([(n, f"https://example.org/{n}/1") for n in names], "name string, url string")
    found = {r["name"]: r["verdict"] for r in url_filter.filter_urls(table, [], word_counts=known).collect()}
    split = url_filter.NameJudge(url_filter.BLOCKED_NAMES, url_filter.ALLOWED_NAMES, known).words
    assert [split(n) for n in names[:3]] == [(n,) for n in names[:3]] and split("oilspills") == ("oil", "spills")
    assert found == dict.fromkeys(names[:5], "allow") | {"freecasinobonus": "block"}


@pytest.mark.parametrize("size, letters, length", [(300, 2, 5), (2000, 3, 8), (1, 3, 4), (3, 2, 10), (5000, 2, 9), (1000, 1, 20)])
def test_window_classes_equal_brute_force(size, letters, length):
    text = np.random.default_rng(size).integers(1, letters + 1, size)
    classes = equal_windows(np.append(text, 0), length)[: max(0, size - length + 1)].tolist()
    windows = [tuple(text[i : i + length]) for i in range(len(classes))]
    assert len(set(zip(windows, classes))) == len(set(windows)) == len(set(classes))


def test_repeated_bytes_equal_brute_force(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = True
            seen.add(window)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    for most_segments in (500, 2):  # names met in one task, or narrowed down
        found = repeated_text.remove_repeats(docs, most_segments=most_segments).collect()
        assert {r[0]: (r[1], r[2], r[3], hashlib.sha256(r[4]).hexdigest()) for r in found} == want


def test_languages_use_all_evidence(spark):
    english, german = "the house and the garden of this town ", "das haus und der garten dieser stadt "
    table = [(i, (english, german)[i % 2] * (1 + i % 5), ("en", "de")[i % 2], ("a", "b")[i % 2]) for i in range(200)]
    table += [(900, None, "en", "a"), (901, "", None, None), (902, "文字" * 50, None, "a"), (903, german, "en", "b")]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string")
    model = language.fit_on_declared(docs, "text", F.col("lang"), "doc_id")
    found = language.identify_languages(docs, model, declared=F.col("lang"), host=F.col("source"))
    found = {r["doc_id"]: r["language"] for r in found.collect()}
    assert all(found[i] == ("en", "de")[i % 2] for i in range(200))
    assert [found[i] for i in (900, 901, 902, 903)] == ["und", "und", "und", "de"]


def test_rare_languages_are_fitted(spark):
    english, greek = "the house and the garden of this town ", "το σπίτι και ο κήπος αυτής της πόλης "
    table = [(i, english * (1 + i % 5), "en") for i in range(4000)] + [(5000 + i, greek * (1 + i % 3 + 1000 * (i % 2)), "el") for i in range(12)]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string")
    model = language.fit_on_declared(docs, "text", F.col("lang"), "doc_id")
    found = language.identify_languages(docs, model, declared=F.col("lang"))
    assert {(r["lang"], r["language"]) for r in found.collect()} == {("en", "en"), ("el", "el")}


def test_empty_tables(spark, docs):
    none, path = docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [
        sharding.shard_by_bytes(none, 4), near_duplicates.near_duplicates(none), packing.pack_documents(none, path),
        secrets.find_secrets(none), repeated_text.remove_repeats(none),
        language.identify_languages(none, language.fit_on_declared(none, "text", F.col("Key"), "doc_id")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_an_apostrophe_in_markup_hides_no_text():
    def texts(html):
        return [b.text for b in main_text.blocks(html)]

    assert texts("<p title=O'Brien>It's here.</p><p>Next</p>") == ["It's here.", "Next"]
    assert texts("""<p title="a > b" class = 'c > d'>x</p><p a='>y</p>""")[0] == "x"


def test_short_benchmark_items_count_only_as_whole_lines(spark):
    texts = ["The house is old and stands near the river", "intro\nHouse!\nmore text", "house", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "House"), (2, None), (3, " ")], "item_id long, text string")
    kept = decontamination.without_benchmark_items(docs, items)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4]


def test_documents_in_rare_languages_are_kept_at_any_table_size(spark):
    greek = "η γλώσσα αυτή είναι σπάνια και κανείς δεν την ξέρει καλά"
    for others in (1000, 3000):
        table = [(i, " ".join(words(i, 12)), "en", "a") for i in range(others)]
        table += [(others + i, f"{greek} {i}", "el-GR", "a") for i in range(7)] + [(-1, "", "el", "a")]
        docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string")
        kept = corpus_pipeline.keep_known_languages(spark, docs, "")
        assert kept.where(F.col("text").contains("γλώσσα")).count() == 7 and kept.where("doc_id < 0").count() == 0

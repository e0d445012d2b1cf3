"""Vector search, URL verdicts, packing, benchmark search and quality grades, on small made-up rows."""

import os
import zlib

import numpy as np
import pyspark.sql.functions as F

from wordshift.llm import decontamination, jobs, quality, url_filter, vector_search


def test_largest_products_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 40)).round(2)
    vectors[7] = vectors[8]  # a tie
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(900, None, 0), (950, [float("nan")] * 40, 0)]
    found = vector_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(vectors * 256).astype(int)
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best
    assert {r.query_id for r in found} == set(range(0, 300, 50))


def test_a_repeated_query_still_finds_different_rows(spark):
    rows = [(0, [1.0, 0.0])] * 3 + [(i, [i / 8, 1.0]) for i in range(1, 8)]
    found = vector_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, scale=8)
    assert [(r["rank"], r.vec_id) for r in found.orderBy("rank").collect()] == [(1, 7), (2, 6), (3, 5), (4, 4), (5, 3)]


def test_every_row_of_many_blocks_can_be_a_query(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES", 2)
    monkeypatch.setattr(vector_search, "CANDIDATES", 100)
    whole = np.random.default_rng(2).integers(-50, 50, (300, 8))
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(whole.astype(float).tolist())], "vec_id long, embedding array<double>").coalesce(1)
    found = {(r.query_id, r["rank"]): (-r.score, r.vec_id) for r in vector_search.top_products(rows, F.lit(True), scale=1).collect()}
    for q in range(300):
        best = sorted((-s, i) for i, s in enumerate((whole @ whole[q]).tolist()) if i != q)[:5]
        assert [found[q, rank] for rank in range(1, 6)] == best
    assert len(found) == 1500


def test_longest_rule_decides_a_url(spark):
    urls = ["http://WWW.example.com/en/1?x", "http://a.example.com/en/1", "http://example.com/fr", "https://x.net/es/#t", "nothing", None, "http://notexample.org"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id int, url string, host string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, jobs.SITE_RULES).orderBy("page_id").collect()]
    assert found[:4] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("example.com", "/fr", "com/", "allow"), ("x.net", "/es/", "net/es/", "block"),
    ]
    assert found[4][:3] == found[5][:3] == ("", "", None) and found[6][2] is None
    assert all(verdict in ("allow", "block") for *_, verdict in found)


def test_trees_judge_urls_that_no_rule_decides(spark):
    """The addresses are made up: listings carry numbers and parameters, articles carry words."""
    article = lambda k, site: f"https://{site}/news/river-town-{'abcdefgh'[k % 8] * 3}/story"
    listing = lambda k, site: f"https://{site}/x/{k * 7919 % 100000}/{k * 31}?id={k * 13}&page={k}&ref={k * k}"
    known = [(article(k, "good.org"),) for k in range(300)] + [(listing(k, "bad.org"),) for k in range(300)]
    unseen = [(article(k, "one.info"),) for k in range(50)] + [(listing(k, "two.info"),) for k in range(300, 350)]
    found = url_filter.judge(spark.createDataFrame(known + unseen, "url string"), [("allow", "good.org/"), ("block", "bad.org/")]).where("rule IS NULL").collect()
    right = [(r.verdict == "block") == ("?id=" in r.url) for r in found]
    assert len(right) == 100 and sum(right) > 90


def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "Hello  world,\n it's <b>1234</b> é 世界 ", "one two three " * 900, "a b", "a b"]
    texts += ["<|endoftext|>", "a <|endoftext|> b", "<|endoftext|><|endoftext|>  x <|endoftext", " \n<|endoftext|>\n"]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    pieces = jobs.packed(spark.createDataFrame(rows, "doc_id int, text string, part int")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] and own[0].doc_tokens == len(ids)
        assert all(p.ids_crc32 == zlib.crc32(p.ids) for p in own)
    at = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert (p.sequence_id, p.offset) == divmod(at, 1024)
        at += p.length


def test_benchmark_items_are_found_in_long_texts_only_where_they_are(spark):
    item = "which of these seven rivers flows north through the old town before it meets the sea\nthe third river does so because its valley was cut by ice long ago"
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, " ".join(f"w{k}" for k in range(40)))], "item_id int, text string")
    filler = " ".join(f"filler{k % 97}" for k in range(5000))
    rows = [(0, f"{filler} {item.upper()} {filler}", 5), (1, filler, 5), (2, None, 5), (3, "", 5), (4, item[:60], 5), (5, item, 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, item_id int")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find(docs, items).collect()) == [(0, 1), (5, 1)]
    assert sorted(r.doc_id for r in decontamination.drop_leaked(docs, items).collect()) == [1, 2, 3, 4]
    assert decontamination.find(docs, items.limit(0)).count() == 0


def test_long_and_scattered_benchmark_items_are_found(spark):
    words = [f"w{k * k % 1009}x{k % 7}" for k in range(1000)]
    short = [f"s{k}" for k in range(60)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(short))], "item_id int, text string")
    filler = " ".join(f"filler{k % 97}" for k in range(300))
    spread = lambda item, size: f" {filler} ".join(" ".join(item[k : k + size]) for k in range(0, len(item), size))
    rows = [(0, f"{filler} {' '.join(words)} {filler}"), (1, spread(words, 40)), (2, spread(short, 20)), (3, " ".join(words[:700])), (4, spread(words, 10))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find(docs, items).collect()) == [(0, 1), (1, 1), (2, 2)]
    assert [r.doc_id for r in decontamination.drop_leaked(docs, items).orderBy("doc_id").collect()] == [3, 4]


def test_held_out_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = jobs.read(spark, folder, "documents").select("doc_id", "text")
    graded = quality.judged_grades(docs, jobs.read(spark, folder, "labels").where("doc_id % 4 != 0"))
    found = quality.grade(docs.where("doc_id % 4 = 0"), quality.fit(graded)).join(jobs.read(spark, folder, "labels"), "doc_id")
    right = found.agg(F.avg((F.col("keep") == ((F.col("quality") == 1) & (F.col("toxic") == 0))).cast("double"))).first()[0]
    assert right > 0.9


def test_held_out_languages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = jobs.read(spark, folder, "documents").where("lang IS NOT NULL").select("doc_id", "lang")
    found = jobs.languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95


def test_grades_without_labels_are_defined(spark):
    docs = spark.createDataFrame([(1, "a", True), (2, None, False)], "doc_id int, text string, keep boolean")
    model = quality.fit(spark.createDataFrame([], "text string, grade int"))
    assert {r.expected_grade for r in quality.grade(docs, model).collect()} == {0.0}

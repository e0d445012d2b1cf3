"""Paragraph life spans, restored texts and edits between snapshots, against plain Python over made-up articles."""

import datetime as dt
import random
from itertools import groupby

import pytest

from wordshift.functions.names import parse_article_name
from wordshift.plans import articles, corpus, revisions, snapshots, tracing
from tests.conftest import rows

DAY = dt.date(2012, 3, 1)
LINES = ["tea leaf", "tea leaf \r", "pot", "  ", "sun cup tea", "pot\r", "cup"]


def _files():
    """Snapshots of two titles, some of one day, with lines that come and go; (title, date, path, lines)."""
    draw = random.Random(5)
    for title, count in (("Tea-Lexipedia", 40), ("Old_Pot-Lexipedia", 6)):
        day, text = DAY, "pot\n"
        for n in range(count):
            day += dt.timedelta(days=draw.choice([0, 1, 40]))
            text = draw.choice([text, "\n".join(draw.sample(LINES, draw.randint(0, 4))) + "\n", "pot\ncup\n", "pot\n\ncup\r\n"])
            yield f"corpus/batch_{n:06d}/article_{title}_{day.year}_{day.month}_{day.day}.txt", title, day, text


FILES = [*_files()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("articles"))
    texts = [(path, text, dt.datetime(2026, 1, 1)) for path, _, _, text in FILES] + [("corpus/batch_000001/notes.txt", "pot\n", dt.datetime(2026, 1, 1))]
    spark.createDataFrame(texts, "path STRING, text STRING, uploaded_at TIMESTAMP_NTZ").repartition(5).write.parquet(f"{out}/article_texts.parquet")
    draw = random.Random(6)
    log = [(n, draw.choice([1, 1, 1, 2, 3, 9]), None, dt.datetime(2012, 2, 20) + dt.timedelta(hours=draw.randrange(24 * 700)), draw.choice([None, "Ann", "Bo", "ann"]), False, 5, None,
            dt.datetime(2026, 1, 1)) for n in range(900)]
    spark.createDataFrame(log + log[:50], "rev_id BIGINT, page_id BIGINT, parent_id BIGINT, ts TIMESTAMP_NTZ, editor STRING, minor BOOLEAN, size_bytes BIGINT, comment STRING, seen_at TIMESTAMP_NTZ"
                          ).write.parquet(f"{out}/revision_log.parquet")
    pages = [(1, "Tea", 0, "Lexipedia", dt.datetime(2003, 1, 1), False), (2, "Tea", 4, "Lexipedia", dt.datetime(2003, 1, 1), True), (3, "Old_Pot", 0, "Lexipedia", dt.datetime(2003, 1, 1), False)]
    spark.createDataFrame(pages, "page_id BIGINT, title STRING, namespace INT, site STRING, created_at TIMESTAMP_NTZ, is_redirect BOOLEAN").write.parquet(f"{out}/wiki_pages.parquet")
    return out, log


def _titles():
    """For each title: (path, date, non-blank lines) in order."""
    for title, files in groupby(sorted(FILES, key=lambda f: (f[1], f[2], f[0])), key=lambda f: f[1]):
        yield title, [(path, day, [line.rstrip("\r") for line in text.split("\n") if line.strip()]) for path, _, day, text in files]


def test_life_of_every_paragraph(spark, folder):
    expected = []
    for title, files in _titles():
        for line in {line for *_, lines in files for line in lines}:
            held = [n for n, (*_, lines) in enumerate(files) if line in lines]
            spans = [[n for _, n in run] for _, run in groupby(enumerate(held), key=lambda x: x[1] - x[0])]
            for number, span in enumerate(spans, 1):
                after = files[span[-1] + 1][1] if span[-1] + 1 < len(files) else None
                expected.append((title, line, number, files[span[0]][1], files[span[-1]][1], len(span), after))
    order = lambda row: row[:3]
    assert sorted(map(tuple, snapshots.paragraph_lifespans(spark, folder[0]).collect()), key=order) == sorted(expected, key=order)


def test_restored_texts(spark, folder):
    expected = []
    for title, files in _titles():
        for n, (path, day, lines) in enumerate(files):
            same = [m for m in range(n) if files[m][2] == lines]
            if same and same[-1] < n - 1:
                expected.append((path, title, day, files[same[-1]][0], files[same[-1]][1], n - same[-1] - 1, len(lines)))
    assert expected and rows(snapshots.restored_texts(spark, folder[0])) == sorted(expected)


def test_edits_between_snapshots(spark, folder):
    changes = {r.path: r for r in articles.snapshot_line_changes(spark, folder[0]).collect()}
    expected = {}
    for title, files in _titles():
        pages = {"Tea-Lexipedia": (1, 2), "Old_Pot-Lexipedia": (3,)}[title]
        before = None
        for path, day, _ in files:
            edits = [r for r in folder[1] if r[1] in pages and r[3].date() <= day and (before is None or r[3].date() > before)]
            expected[path] = (path, title, day, before, len(edits), len({r[4] for r in edits} - {None}), changes[path].added, changes[path].removed)
            before = day
    assert {r.path: tuple(r) for r in snapshots.edits_between_snapshots(spark, folder[0]).collect()} == expected


def test_sources_of_top_pairs_sum_to_their_counts(spark, sf001, scratch):
    found = tracing.top_pair_sources(spark, sf001).checkpoint()
    sums = found.groupBy("year", "rank", "word_1", "word_2").sum("occurrences")
    assert rows(sums) == rows(corpus.yearly_top_pairs(spark, sf001, scratch + "/csv"))
    assert found.join(corpus.article_lines(spark, sf001), ["path", "line_no", "line"], "left_anti").isEmpty()
    assert found.groupBy("year", "rank", "path", "line_no").count().where("count > 1").isEmpty()


def test_occurrences_of_a_pair_in_a_line(spark):
    from pyspark.sql import functions as F

    line = spark.createDataFrame([("a b a c b a b".split(),), ([],)], "tokens ARRAY<STRING>")
    assert [r.n for r in line.select(tracing.occurrences(F.col("tokens"), F.lit("a"), F.lit("b")).alias("n")).collect()] == [6, 0]


def test_coverage_keeps_its_sums(spark, sf001):
    found = tracing.corpus_coverage_by_page_year(spark, sf001).toPandas()
    assert found.sampled.sum() == revisions.manifest(spark, sf001).count() and not found.duplicated(["page_id", "year"]).any()
    assert ((found.sampled >= found.fetched) & (found.fetched >= found.usable)).all() and found.usable.sum() > 0
    names = articles.latest_snapshots(spark, sf001).select(parse_article_name("path").alias("n")).select("n.title", "n.year").toPandas()
    for row in found[found.articles > 0].head(20).itertuples():
        assert row.articles == ((names.title == f"{row.title}-Lexipedia".replace(" - ", "-").replace("/", "-").replace(":", "-")) & (names.year == str(row.year))).sum()

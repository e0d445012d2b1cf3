"""Export lines, count files, stopword files and report folders."""

import os

import pytest
from pyspark.sql import functions as F

from wordshift.operators import rank
from wordshift.operators.exports import parse_count_line
from wordshift.plans import exports, reports
from wordshift.sources import stoplists
from tests.conftest import rows

LINES = ["a,b\t2", "a,b\t3", "c,d\t1.5", "broken", "e,f\t1", "g,h\t+7", "i,j\t-4 ", "k\tn/a", "l\t", "m\t1\t2", ""]


@pytest.fixture(scope="module")
def export_lines(spark):
    data = [("run_bigram_1", "part-00000", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(data, "run_id STRING, part_file STRING, line_no BIGINT, line STRING")


def part_lines(folder):
    """Lines of the part files of ``folder`` in file-name order."""
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as f:
                out.extend(f.read().splitlines())
    return out


def test_lenient_lines(export_lines):
    got = rows(exports.lenient_rows(export_lines), "kind", "key", "count")
    assert got == [("bigram", "a,b", 2), ("bigram", "a,b", 3), ("bigram", "e,f", 1), ("bigram", "g,h", 7),
                   ("bigram", "i,j", -4)]


def test_run_checks(export_lines):
    r = exports.run_checks(export_lines).first()
    assert (r.ok, r.kept, r.bad_count, r.bad_field, r.first_bad) == (False, 5, 2, 4, "part-00000:4")
    assert r.kept + r.bad_count + r.bad_field == len(LINES)
    with pytest.raises(exports.MalformedRun):
        exports.enforce_strict(exports.run_checks(export_lines), ["run_bigram_1"])


def test_global_positions_span_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("g"))
    pos = rank.with_position(df, [F.asc("v")], num_partitions=7)
    assert [(r.v, r.position) for r in pos.orderBy("v").collect()] == [(i, i + 1) for i in range(5000)]
    within = rank.with_position(df, [F.asc("v")], ["g"], num_partitions=5)
    for g in range(3):
        got = [r.position for r in within.where(F.col("g") == g).orderBy("v").collect()]
        assert got == list(range(1, len(got) + 1))


def test_stoplist_table_modes(spark):
    data = [("default", 1, "the"), ("default", 2, ""), ("default", 3, "# Topic Words"), ("default", 4, "AND"),
            ("default", 5, "  of\t"), ("default", 6, "\t")]
    lines = spark.createDataFrame(data, "list_name STRING, line_no INT, line STRING")
    assert rows(stoplists.stoplist_tokens(lines), "word") == [("#",), ("AND",), ("Topic",), ("Words",), ("of",), ("the",)]
    assert rows(stoplists.stoplist_phrases(lines), "phrase") == [("# topic words",), ("and",), ("of",), ("the",)]
    with pytest.raises(stoplists.StoplistMissing):
        stoplists.words_of(stoplists.stoplist_phrases(lines), "other", "phrase", required=True)


def test_report_lines(spark):
    data = [("reports/r1/cooccur_top10_2019.csv", 1, "year,word_1,word_2,count"),
            ("reports/r1/cooccur_top10_2019.csv", 2, '1999,"a,b",null,7'),
            ("reports/r1/cooccur_top10_2019.csv", 3, ""),
            ("reports/r1/notes.txt", 2, "2019,x,y,1")]
    df = spark.createDataFrame(data, "file_name STRING, line_no INT, line STRING")
    assert rows(reports.parse_report_lines(df), "report_dir", "year", "word_1", "word_2", "count") == [
        ("reports/r1", "2019", "a,b", "null", 7)]


def test_parse_count_line_fields(spark):
    df = spark.createDataFrame([("x\t 12 ",), ("x\t12\t1",)], "line STRING")
    got = [tuple(r.p[k] for k in ("fields_ok", "ok", "key", "count")) for r in
           df.select(parse_count_line(F.col("line")).alias("p")).collect()]
    assert got == [(True, True, "x", 12), (False, False, None, None)]


def test_previous_in_group_across_partitions(spark):
    import random

    rng = random.Random(9)
    data = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.randint(0, 50), f"p{i:04d}") for i in range(600)]
    df = spark.createDataFrame(data, "title STRING, d INT, path STRING")
    got = {r.path: r.prev for r in rank.previous_in_group(
        df, ["title"], [F.col("d"), F.col("path")], "path", "prev", num_partitions=7).collect()}
    expected = {}
    for t in {r[0] for r in data}:
        chain = sorted((d, p) for title, d, p in data if title == t)
        for i, (_, p) in enumerate(chain):
            expected[p] = chain[i - 1][1] if i else None
    assert got == expected

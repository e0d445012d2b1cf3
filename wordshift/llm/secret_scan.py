"""Secrets in texts: known formats, and strings that pass a battery of randomness tests.

Long unbroken strings are read as symbols of the encoding they look like (hexadecimal
or base 64). Three tests ask whether the symbols could be random: a chi-squared test
of even use of the alphabet, a runs test, and serial correlation. Words fail them;
short strings fail less surely, so the share of false finds is controlled for each
encoding and length on its own, from how the p-values of the whole corpus spread.
Everything is column expressions.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from wordshift.session import run_folder

#: Known formats: kind, pattern, group that has a least length, that length.
FORMATS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]++", 0, 20),
    ("hex", r"[0-9a-f]{24,}+", 0, 24),
]
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="
#: Candidates of one length class: up to so many symbols.
LENGTHS = [24, 32, 48, 96]
#: p-values from which strings may count as random.
LEVELS = [0.001, 0.003, 0.01, 0.03, 0.1, 0.3]
_BLOCK = 128


def running_sums(values: Column) -> Column:
    """Sums of an array's values up to and with each; in blocks, so that long arrays take no square of their length."""
    add = lambda a, b: a + b
    zero = F.lit(0).cast("long")
    blocks = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK)).cast("int"))
    parts = F.transform(blocks, lambda b: F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK)))
    zipped = F.transform(parts, lambda part: F.struct(part.alias("part"), F.aggregate(part, zero, add).alias("total")))
    before = lambda i: F.aggregate(F.slice(zipped, F.lit(1), i), zero, lambda a, x: a + x["total"])
    sums = lambda x, i: F.transform(x["part"], lambda _, j: before(i) + F.aggregate(F.slice(x["part"], F.lit(1), j + 1), zero, add))
    return F.flatten(F.transform(zipped, sums))


def _located(docs: DataFrame, text: str, pattern: str, out: str) -> DataFrame:
    """Add ``out``: start, end and text of every match. Positions are code points, from the lengths of matches and of what lies between."""
    matches, gaps, ends = f"{out}_matches", f"{out}_gaps", f"{out}_ends"
    docs = docs.withColumn(matches, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    docs = docs.withColumn(gaps, F.when(F.size(matches) > 0, F.transform(F.split(text, pattern), lambda x: F.length(x).cast("long"))))
    steps = F.transform(F.col(matches), lambda m, i: F.length(m) + F.get(F.col(gaps), i))
    docs = docs.withColumn(ends, F.when(F.size(matches) > 0, steps))
    docs = docs.withColumn(ends, F.when(F.size(matches) > 0, running_sums(F.col(ends))))
    span = lambda m, i: F.struct((F.get(F.col(ends), i) - F.length(m)).alias("start"), F.get(F.col(ends), i).alias("end"), m.alias("text"))
    spans = F.when(F.size(matches) > 0, F.transform(F.col(matches), span)).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,text:string>>"))
    return docs.withColumn(out, spans).drop(matches, gaps, ends)


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z, to about three digits."""
    return 1 / (1 + F.exp(F.greatest(F.lit(-40.0), F.least(F.lit(40.0), 1.5976 * z + 0.07056 * z * z * z))))


def _count(text: Column, part: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(part)))) / len(part)


def randomness(token: Column) -> Column:
    """Encoding, length and p-value of a string under the hypothesis that its symbols are random.

    Symbols are put into eight equal bins of the alphabet. The p-value is three times the
    smallest of the battery, at most 1.
    """
    hexadecimal = token.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    base64_bins = "".join(str(min(i, 63) // 8) for i in range(len(_BASE64)))
    hex_bins = "0011223344556677" + "556677"
    bins = F.when(hexadecimal, F.translate(token, "0123456789abcdefABCDEF", hex_bins)).otherwise(F.translate(F.rtrim(token, F.lit("=")), _BASE64, base64_bins))
    n = F.length(bins).cast("double")
    uneven = sum((_count(bins, str(k)) - n / 8) * (_count(bins, str(k)) - n / 8) for k in range(8)) / (n / 8)
    # Wilson and Hilferty: the cube root of chi-squared over its 7 degrees of freedom is near normal
    evenness = _tail((F.pow(uneven / 7, F.lit(1 / 3)) - (1 - 2 / 63)) / (2 / 63) ** 0.5)
    halves = F.translate(bins, "01234567", "00001111")
    high = _count(halves, "1")
    low = n - high
    runs = 1 + _count(halves, "01") + _count(halves, "10")
    expected = 1 + 2 * high * low / n
    spread = F.sqrt(F.greatest(F.lit(1e-9), (expected - 1) * (expected - 2) / (n - 1)))
    even_runs = F.when((high > 0) & (low > 0), 2 * _tail(F.abs(runs - expected) / spread)).otherwise(0.0)
    start = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("products"))
    step = lambda a, x: F.struct((x.cast("double") - 3.5).alias("last"), (a["products"] + F.coalesce(a["last"] * (x.cast("double") - 3.5), F.lit(0.0))).alias("products"))
    # neighbours of independent symbols have products of mean 0 and variance 5.25 squared
    serial = F.aggregate(F.split(bins, ""), start, step, lambda a: 2 * _tail(F.abs(a["products"]) / (5.25 * F.sqrt(n - 1))))
    p = F.least(F.lit(1.0), 3 * F.least(evenness, even_runs, serial))
    return F.struct(F.when(hexadecimal, "hex").otherwise("base64").alias("encoding"), F.length(token).alias("length"), F.coalesce(p, F.lit(0.0)).alias("p"))


def _test_class(test: Column) -> Column:
    """Encoding and length class of a tested string."""
    return F.concat_ws(":", test["encoding"], sum((test["length"] > most).cast("int") for most in LENGTHS).cast("string"))


def _span(start: Column, kind: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"))


def _needed(tested: DataFrame, false_share: float) -> DataFrame:
    """One row: for each encoding and length class, the lowest level whose finds hold at most ``false_share`` false ones.

    The p-values of random strings spread evenly over 0 to 1 while those of words lie near
    0, so twice the number above one half estimates how many strings are random. That holds
    for different strings only: each counts once, however often it was copied.
    """
    found = tested.select(F.explode("candidates").alias("candidate")).select(_test_class(F.col("candidate.test")).alias("class"), "candidate.test.p", "candidate.hash").distinct()
    above = {f"from_{k}": F.count(F.when(F.col("p") >= level, 1)) for k, level in enumerate(LEVELS)}
    counts = found.groupBy("class").agg(F.count(F.when(F.col("p") >= 0.5, 1)).alias("upper"), *[c.alias(name) for name, c in above.items()])
    level = F.lit(2.0)
    for k in reversed(range(len(LEVELS))):
        n = F.col(f"from_{k}")
        level = F.when((n > 0) & (n - 2 * (1 - LEVELS[k]) * F.col("upper") <= false_share * n), LEVELS[k]).otherwise(level)
    return counts.agg(F.map_from_entries(F.collect_list(F.struct("class", level))).alias("needed"))


def scan(docs: DataFrame, false_share: float = 0.05, text_col: str = "text") -> DataFrame:
    """Every row of ``docs``, without the text, with base_spans and added_spans: lists of start, kind, end in code points.

    base_spans holds matches of the known formats, by start and then by kind as listed in
    FORMATS; added_spans those strings of kind ``random`` that pass the tests and are not
    themselves a hexadecimal or access-key match. A null text counts as empty. Columns of
    these names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop(*(c for c in ("base_spans", "added_spans") if c != text_col))
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`") for c in others]).alias("row"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    for kind, pattern, _, _ in FORMATS:
        rows = _located(rows, "text", pattern, kind)
    rows = _located(rows, "text", CANDIDATE, "random").drop("text")

    kinds = F.array(*[F.lit(kind) for kind, *_ in FORMATS])
    parts = []
    for order, (kind, pattern, group, least) in enumerate(FORMATS):
        long_enough = F.filter(kind, lambda x: F.length(F.regexp_extract(x["text"], pattern, group)) >= least)
        parts.append(F.transform(long_enough, lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end"))))
    base = F.transform(F.array_sort(F.concat(*parts)), lambda x: _span(x["start"], F.get(kinds, x["order"]), x["end"]))
    candidates = F.transform("random", lambda x: F.struct(_span(x["start"], F.lit("random"), x["end"]).alias("span"), randomness(x["text"]).alias("test"), F.xxhash64(x["text"]).alias("hash")))
    # counted once and read once more: what is kept is small beside the texts
    path = run_folder(spark, "secret-candidates")
    rows.select("row", base.alias("base_spans"), candidates.alias("candidates")).write.parquet(path)
    tested = spark.read.parquet(path)

    needed = lambda test: F.coalesce(F.try_element_at("needed", _test_class(test)), F.lit(2.0))
    random = F.transform(F.filter("candidates", lambda x: x["test"]["p"] >= needed(x["test"])), lambda x: x["span"])
    known = F.transform(F.filter("base_spans", lambda x: x["kind"] != "assign"), lambda x: _span(x["start"], F.lit("random"), x["end"]))
    judged = tested.join(F.broadcast(_needed(tested, false_share)))  # one row with at most ten levels
    return judged.select(*[F.col("row").getField(c).alias(c) for c in others], "base_spans", F.array_except(random, known).alias("added_spans"))

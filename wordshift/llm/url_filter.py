"""Allow or block URLs: site rules first, boosted trees over the URL's wording for the rest.

A rule names a host and the start of a path; it holds for the host and its subdomains,
and the longest rule that fits a URL decides. URLs that rules decide are labelled
examples for gradient-boosted trees, which judge all others by length, depth, digits,
letter entropy, parameters and how often the host's suffix was blocked. Everything
runs as column expressions and MLlib stages.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame

#: (verdict, host and start of path)
Rule = tuple[str, str]
#: Labelled URLs that the trees are fitted on, at most.
TRAINING_URLS = 20_000

_MEASURES = ["url_length", "path_length", "depth", "host_labels", "digits", "digit_ratio", "entropy", "parameters", "hyphens", "has_fragment", "has_extension", "longest_part", "suffix_blocked"]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, ASCII letters in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def ruling(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does. Of equally long rules the first counts."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, where in sorted(rules, key=lambda r: len(r[1])):  # later ones, which are longer, go on top
        site, slash, start = where.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(where)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _measured(urls: DataFrame) -> DataFrame:
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    letters = F.transform(F.array_distinct(F.split(url, "")), lambda x: F.length(url) - F.length(F.replace(url, x)))
    share = lambda n: F.when(n > 0, -n / F.length(url) * F.log2(n / F.length(url))).otherwise(0.0)
    digits = F.length(F.regexp_replace(url, "[^0-9]", ""))
    return urls.withColumns(
        {
            "url_length": F.length(url).cast("double"),
            "path_length": F.length(path).cast("double"),
            "depth": F.size(F.split(path, "/")).cast("double"),
            "host_labels": F.size(F.split(host, r"\.")).cast("double"),
            "digits": digits.cast("double"),
            "digit_ratio": digits / F.greatest(F.length(url), F.lit(1)),
            "entropy": F.aggregate(F.transform(letters, share), F.lit(0.0), lambda a, b: a + b),
            "parameters": F.length(F.regexp_replace(url, "[^=]", "")).cast("double"),
            "hyphens": F.length(F.regexp_replace(url, "[^-]", "")).cast("double"),
            "has_fragment": F.contains(url, F.lit("#")).cast("double"),
            "has_extension": path.rlike(r"\.[A-Za-z0-9]{1,5}$").cast("double"),
            "longest_part": F.coalesce(F.array_max(F.transform(F.split(path, "/"), F.length)), F.lit(0)).cast("double"),
            "suffix": F.substring_index(host, ".", -1),
        }
    )


def judge(pages: DataFrame, rules: list[Rule], training_urls: int = TRAINING_URLS, block_from: float = 0.5, url_col: str = "url") -> DataFrame:
    """Every row of ``pages`` with host, path, rule, verdict and blocked_probability.

    The verdict is the rule's where one fits, else the trees': ``block`` from a probability
    of ``block_from``. The trees are fitted on at most about ``training_urls`` distinct URLs
    that rules decide, chosen by a hash; if those are all of one verdict (or there are
    none), other URLs get that verdict (or ``allow``). The 1,000 most frequent suffixes of
    the sample have a share of blocked URLs of their own; others count as average. A null
    URL, or one without ``://``, has an empty host and path; an empty table gives an empty
    one, and repeated URLs are judged alike. Columns of these names are replaced.
    """
    added = ["host", "path", "rule", "verdict", "blocked_probability"]
    pages = pages.drop(*(c for c in added if c != url_col))
    names = pages.columns
    kept = pages.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(url_col).alias("url"))
    kept = kept.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    rule, verdict = ruling(F.col("host"), F.col("path"), rules)
    kept = kept.withColumns({"rule": rule, "ruled": verdict})

    known = kept.where("ruled IS NOT NULL").select("url", "host", "path", "ruled").withColumn("label", (F.col("ruled") == "block").cast("double"))
    split = known.agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).first()
    if not split.n or split.low == split.high:
        chance = F.lit(float(split.high or 0))
        judged = kept.withColumn("blocked_probability", chance)
    else:
        sample = known.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, training_urls / split.n)))
        sample = _measured(sample.dropDuplicates(["url"])).drop("host", "path", "ruled")
        counts = sample.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count("*").alias("n"))
        counts = counts.orderBy(F.desc("n"), "suffix").limit(1000).collect()  # suffixes of a bounded sample
        mean = sum(r.blocked for r in counts) / max(1, sum(r.n for r in counts))
        rates = F.create_map(*[F.lit(x) for r in counts for x in (r.suffix, (r.blocked + 5 * mean) / (r.n + 5))])
        rated = lambda rows: rows.withColumn("suffix_blocked", F.coalesce(F.try_element_at(rates, F.col("suffix")), F.lit(mean)))
        trees = GBTClassifier(featuresCol="measures", labelCol="label", maxIter=12, maxDepth=4, maxBins=32, stepSize=0.3, seed=1)
        assembler = VectorAssembler(inputCols=_MEASURES, outputCol="measures")
        fitted = trees.fit(assembler.transform(rated(sample)).select("measures", "label"))
        from pyspark.ml.functions import vector_to_array

        judged = PipelineModel([assembler, fitted]).transform(rated(_measured(kept)))
        judged = judged.withColumn("blocked_probability", vector_to_array("probability")[1])
    decided = F.coalesce("ruled", F.when(F.col("blocked_probability") >= block_from, "block").otherwise("allow"))
    return judged.select(*[F.col("row").getField(c).alias(c) for c in names], "host", "path", "rule", decided.alias("verdict"), "blocked_probability")

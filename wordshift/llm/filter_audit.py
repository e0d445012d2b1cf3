"""What each filter of a chain removes, in every possible order of the filters.

Filters interact: a document that fails two of them is removed by whichever comes first.
Documents are counted once by part and by the set of filters they fail. These counts form
one tensor for each part, with an axis of length 2 (pass, fail) for each filter. Every
figure of every order is then a contraction of it that takes pass, fail or both along each
axis, so no order reads the documents again.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

PASS, FAIL, ALL = np.eye(2, dtype=np.int64)[0], np.eye(2, dtype=np.int64)[1], np.ones(2, np.int64)
#: Stands for a null id when ids are compared: larger than all others.
_LAST = 2**63 - 1
#: Columns of the tensor: all documents, and those with each mark.
_COUNTS = ["n", "good", "toxic"]
_FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def repeats_earlier(docs: DataFrame, id_col: str, text_hash: str) -> DataFrame:
    """``docs`` with ``repeated``: whether a row with a smaller id has the same text hash.

    The smallest id of each text is found first, with partial sums in every task. Joining it
    by text and id, not by text alone, keeps a text that many documents share spread out.
    """
    first = docs.groupBy(text_hash).agg(F.min(id_col).alias(id_col)).withColumn("_first", F.lit(True))
    return docs.join(first, [text_hash, id_col], "left").withColumn("repeated", F.col("_first").isNull()).drop("_first")


def count_failures(docs: DataFrame, failures: dict[str, str], part: str, good: str, toxic: str) -> DataFrame:
    """(part, failed, n, good, toxic): documents by the filters they fail, one bit for each filter."""
    failed = sum((F.col(column).cast("int") * (1 << k) for k, column in enumerate(failures.values())), F.lit(0))
    marked = lambda column: F.sum(F.col(column).cast("long"))
    return docs.groupBy(F.col(part).alias("part"), failed.alias("failed")).agg(F.count("*").alias("n"), marked(good).alias("good"), marked(toxic).alias("toxic"))


def contract(counts: np.ndarray) -> np.ndarray:
    """Figures of every order and step from a tensor (3, 2, ..., 2) of counts: (orders, steps, figures).

    The orders are those of ``itertools.permutations``; axis k + 1 belongs to filter k.
    """
    size = counts.ndim - 1
    orders = np.array(list(permutations(range(size))))
    place = np.argsort(orders, 1)[:, None, :]  # where each filter stands in the order
    step = np.arange(size)[None, :, None]
    at = lambda before, own, after: np.where((place < step)[..., None], before, np.where((place == step)[..., None], own, after))
    axes = list(range(2, 2 + size))

    def taken(chosen: np.ndarray) -> np.ndarray:
        pairs = [x for axis in axes for x in (chosen[:, :, axis - 2], [0, 2 + size, axis])]
        return np.einsum(counts, [1, *axes], *pairs, [0, 2 + size, 1])

    removed = taken(at(PASS, FAIL, ALL))
    kept, failing, alone = (taken(at(*x))[..., 0] for x in ((PASS, PASS, ALL), (ALL, FAIL, ALL), (PASS, FAIL, PASS)))
    by_filter = np.zeros(size, np.int64)
    np.add.at(by_filter, orders, removed[..., 0])
    return np.stack([kept, removed[..., 0], failing - removed[..., 0], alone, removed[..., 1], removed[..., 2], by_filter[orders]], -1)


def audit(docs: DataFrame, failures: dict[str, str], part: str, good: str, toxic: str) -> DataFrame:
    """One row for each part, order of the filters and step: what that step's filter does there.

    ``failures`` maps one-letter names of filters to boolean columns that say whether a row
    fails; ``good`` and ``toxic`` are boolean columns too. None of them may be null. Columns:
    part, filter_order, step (from 1), and numbers of documents: kept after the step, removed
    by it, redundant (failing its filter, but removed before), unique_fails (failing no other
    filter), good_lost and toxic_lost (marked ones among the removed), shapley (what its
    filter removes, summed over all orders). A part without documents has no rows.
    """
    names, size = "".join(failures), len(failures)
    orders = ["".join(x) for x in permutations(names)]

    def run(table: pa.Table) -> pa.Table:
        counts = np.zeros((len(_COUNTS), 1 << size), np.int64)
        counts[:, table.column("failed").to_numpy()] = [table.column(x).to_numpy() for x in _COUNTS]
        # the first filter has the lowest bit, and so the last axis
        found = contract(counts.reshape(-1, *[2] * size).transpose(0, *range(size, 0, -1))).reshape(-1, len(_FIGURES))
        keys = [pa.array([table.column("part")[0].as_py()] * len(found)), pa.array(np.repeat(orders, size)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)))]
        return pa.table([*keys, *map(pa.array, np.ascontiguousarray(found.T))], names=["part", "filter_order", "step", *_FIGURES])

    counted = count_failures(docs, failures, part, good, toxic)
    return counted.groupBy("part").applyInArrow(run, f"part string, filter_order string, step int, {', '.join(f'{x} long' for x in _FIGURES)}")


def text_failures(text: Column) -> dict[str, Column]:
    """Failures that show in the text alone; words are runs of anything but ASCII white space.

    A: fewer than 200 words. B: fewer than half of the words are different. C: more than 3 %
    of the characters are capital ASCII letters. D: a character of ``#$%&*|``.
    """
    words = F.filter(F.split(text, "[ \t-\r]+"), lambda word: word != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit`` of the filters in ``text_failures`` and of E, which removes repeated texts.

    ``docs`` has doc_id, text and lang, the part; ``labels`` has doc_id, quality and toxic (1
    marks a good or a toxic document). A null text counts as empty, a null lang as the part
    ''. A row fails E if a row with a smaller id has the same text, removed or not; a null id
    counts as larger than all others, so rows that repeat an id don't fail by each other. Of
    several labels of one id, a 1 counts. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    facts = own.select("id", "part", F.sha2("text", 256).alias("text_hash"), *[failed.alias(name) for name, failed in text_failures(F.col("text")).items()])
    facts = facts.checkpoint()  # read twice from here on, at a small part of the text's size
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("id"))
    marks = marks.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    facts = repeats_earlier(facts, "id", "text_hash").join(marks, "id", "left").fillna(False, ["good", "toxic"])
    return audit(facts, {"A": "A", "B": "B", "C": "C", "D": "D", "E": "repeated"}, "part", "good", "toxic")

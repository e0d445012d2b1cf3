"""Ordinal quality grades of texts by cumulative-link regression on hashed words.

One weight vector over hashed words gives each text a position on a line, and ordered
thresholds cut that line into grades: P(grade > k) = sigmoid(position - threshold_k).
The model is fitted on a bounded sample of graded rows; every row is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from wordshift.llm import hashing

#: Hashed features.
DIMENSIONS = 1 << 18
#: Length of the word beginnings and endings that are features too.
AFFIX_BYTES = 5
#: Graded rows that the model is fitted on, at most.
TRAINING_ROWS = 8_000


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray  # rising; one fewer than there are grades


def features(block: hashing.Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, and the bounds of each text's numbers.

    Features are the words, their first and last bytes, and the runs of other marks, plus
    one for how often words repeat, so that repeated filler differs from prose.
    """
    found = hashing.words(block, hashing.LETTERS)
    texts = len(block.offsets) - 1
    counts = np.diff(found.bounds)
    rows = np.repeat(np.arange(texts, dtype=np.uint64) << np.uint64(32), counts)
    sums = hashing.prefix_sums(block.data, hashing.FOLDED_CODES)
    long = np.flatnonzero(found.ends - found.starts > AFFIX_BYTES)
    heads = hashing.substring_hashes(sums, found.starts[long], found.starts[long] + AFFIX_BYTES)
    tails = hashing.substring_hashes(sums, found.ends[long] - AFFIX_BYTES, found.ends[long])
    parts = [(rows, found.hashes), (rows[long], heads >> np.uint64(1)), (rows[long], tails >> np.uint64(2))]
    keys = np.unique(np.concatenate([r | h % np.uint64(DIMENSIONS - 64) for r, h in parts]))
    distinct = np.bincount((np.unique(rows | found.hashes >> np.uint64(32)) >> np.uint64(32)).astype(np.int64), minlength=texts)
    repeats = np.floor(np.log2(np.maximum(counts, 1) / np.maximum(distinct, 1)) * 4).astype(np.uint64)
    shape = np.arange(texts, dtype=np.uint64) << np.uint64(32) | np.uint64(DIMENSIONS - 64) + np.minimum(repeats, np.uint64(63))
    keys = np.sort(np.concatenate((keys, shape)))
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), np.searchsorted(keys >> np.uint64(32), np.arange(texts + 1, dtype=np.uint64))


def _positions(weights: np.ndarray, numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[numbers], bounds[:-1]) / np.sqrt(np.diff(bounds))


def fit(graded: DataFrame, text_col: str = "text", grade_col: str = "grade", rows: int = TRAINING_ROWS, steps: int = 120) -> OrdinalModel:
    """Fit on at most about ``rows`` rows, chosen by a hash of their text; grades count from 0.

    Rows with a null grade are left out. With fewer than two grades every text gets the
    one grade there is (or 0).
    """
    known = graded.where(F.col(grade_col).isNotNull()).select(F.col(text_col).cast("string").alias("text"), F.col(grade_col).cast("int").alias("grade"))
    total = graded.where(F.col(grade_col).isNotNull()).count()
    if total > rows:
        known = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * rows / total))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in hashing.blocks(batch.column(0)):
                numbers, bounds = features(block)
                lists = [numbers[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.record_batch([pa.array(lists, pa.binary()), batch.column(1).slice(block.first, len(lists))], names=["numbers", "grade"])

    sample = known.mapInArrow(extract, "numbers binary, grade int").toPandas()
    grades = sample.grade.to_numpy(np.int64)
    levels = int(grades.max()) + 1 if len(grades) else 1
    weights = np.zeros(DIMENSIONS)
    if len(np.unique(grades)) < 2:
        return OrdinalModel(weights, np.where(np.arange(levels - 1) < levels - 1, -20.0, 20.0))
    lists = [np.frombuffer(x, "<u4") for x in sample.numbers]
    sizes = np.array([len(x) for x in lists])
    numbers, owners = np.concatenate(lists), np.repeat(np.arange(len(lists)), sizes)
    common = np.bincount(numbers, minlength=DIMENSIONS)[numbers] >= max(3, 0.003 * len(lists))  # rare ones teach nothing about other texts
    numbers, owners, scale = numbers[common].astype(np.int64), owners[common], 1 / np.sqrt(sizes)

    # every grade counts the same, however rare it is
    share = np.bincount(grades, minlength=levels)
    importance = (1 / (np.count_nonzero(share) * np.maximum(share, 1)))[grades]
    above = grades[:, None] > np.arange(levels - 1)
    thresholds = np.linspace(-1, 1, levels + 1)[1:-1] if levels > 2 else np.zeros(1)
    speed, cut_speed = np.zeros(DIMENSIONS), np.zeros(levels - 1)
    for _ in range(steps):  # gradient steps with momentum over the whole sample
        place = np.bincount(owners, weights[numbers], len(grades)) * scale
        wrong = (1 / (1 + np.exp(np.clip(thresholds - place[:, None], -30, 30))) - above) * importance[:, None]
        slope = np.bincount(numbers, (wrong.sum(1) * scale)[owners], DIMENSIONS) + 3e-6 * weights
        speed = 0.95 * speed - 60 * slope
        weights += speed
        cut_speed = 0.95 * cut_speed + 6 * wrong.sum(0)
        thresholds = np.sort(thresholds + cut_speed)
    return OrdinalModel(weights, thresholds)


def grade(docs: DataFrame, model: OrdinalModel, keep_at: float = 0.7, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with expected_grade, top_probability and keep.

    top_probability is that of the highest grade; keep says whether it reaches
    ``keep_at``. A null text counts as empty. Columns of these names are replaced.
    """
    added = ["expected_grade", "top_probability", "keep"]
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(OrdinalModel(model.weights.astype(np.float32), model.thresholds))
    names = docs.columns
    where = names.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for batch in batches:
            for block in hashing.blocks(batch.column(where)):  # handed over one by one, so that Spark holds no large batches
                place = _positions(weights, *features(block))
                tails = 1 / (1 + np.exp(np.clip(thresholds - place[:, None], -30, 30)))
                top = tails[:, -1] if len(thresholds) else np.ones(len(place))
                own = batch.slice(block.first, len(place))
                yield pa.record_batch([*own.columns, pa.array(tails.sum(1)), pa.array(top), pa.array(top >= keep_at)], names=[*names, *added])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, expected_grade double, top_probability double, keep boolean")


def judged_grades(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with grades from two yes-or-no judgements: one point for quality, one for not being toxic."""
    judged = labels.where(F.col("quality").isNotNull() & F.col("toxic").isNotNull())
    points = (F.col("quality").cast("int") + 1 - F.col("toxic").cast("int")).alias("grade")
    return docs.select("doc_id", "text").join(judged.select("doc_id", points), "doc_id").select("text", "grade")

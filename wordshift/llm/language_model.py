"""Probability of texts under a maximum-entropy model over hashed features of the words before.

The softmax has two factors: the class of the next word, then its slot in that class. Both
add up weights of three hashed features: the last word, the word before it (a skip), and the
two together. The commonest words have slots of their own; the others share slots by their
hash and divide a slot's probability by their counts, so that the probabilities of all known
words and one unknown word for each slot sum to 1. Untrained, the model equals the counts.

1. Words are counted over the whole corpus, each task summing its own first.
2. In each training round, every task takes gradient steps through its own share of that
   round's texts, starting from the weights so far; the results are averaged by words read.
   Each text trains once.
3. Texts are scored in batches of sparse features. Counts of common words are at hand in
   every task; rarer words are joined to the table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wordshift.llm import hashing
from wordshift.session import run_folder

CLASSES, SLOTS = 32, 32
#: The commonest words, each with a slot of its own.
OWN_SLOTS = 512
#: Rows of weights for class features and for slot features.
CLASS_ROWS, SLOT_ROWS = 1 << 13, 1 << 15
#: Words whose counts every task holds, at most.
COMMON_WORDS = 1 << 18
#: Words scored or trained on at once.
STEP_WORDS = 1 << 11
#: Three weights and no more add up to a logarithm, which must stay in the range of 32-bit numbers.
LARGEST_WEIGHT = 25
#: Parts in which weights are averaged.
PARTS = 16
#: Added to every count, so that unknown words have a probability.
SMOOTHING = 0.1

#: Closes every text, and stands for the words before its first.
END = np.uint64(0x0DDBA11CAFEF00D5)


class LanguageModel(NamedTuple):
    words: DataFrame  # (word, n): hash of each training word, and how often it occurs
    total: int
    distinct: int
    common: np.ndarray  # hashes of the commonest words, sorted
    common_counts: np.ndarray
    common_slots: np.ndarray
    slot_totals: np.ndarray  # smoothed counts of the words that share each slot
    weights: np.ndarray  # rows of CLASSES weights, then rows of SLOTS weights


class _Shared(NamedTuple):
    """What tasks need of a model."""

    common: np.ndarray
    common_counts: np.ndarray
    common_slots: np.ndarray
    slot_totals: np.ndarray
    weights: np.ndarray


def _tokens(block: hashing.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text closed by END, and the bounds of each text."""
    found = hashing.words(block)
    return np.insert(found.hashes, found.bounds[1:], END), found.bounds + np.arange(len(found.bounds))


def _features(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashes of the three features of each word; they never look past the start of its text."""
    last = np.r_[END, words[:-1]]
    skipped = np.r_[END, last[:-1]]
    skipped[bounds[:-1]] = END
    return np.stack((hashing.mix(last), hashing.mix(skipped + np.uint64(1)), hashing.mix(last * np.uint64(3) + hashing.mix(skipped))))


def _slots(words: np.ndarray, common: np.ndarray, common_slots: np.ndarray) -> np.ndarray:
    shared = CLASSES * SLOTS - OWN_SLOTS
    slots = OWN_SLOTS + (hashing.mix(words) % np.uint64(shared)).astype(np.int64)
    at, there = _places(words, common)
    slots[there] = common_slots[at]
    return slots


def _places(words: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where common words stand in their list, and which words are common."""
    if not len(common):
        return np.zeros(0, np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(common, words), len(common) - 1)
    there = common[at] == words
    return at[there], there


def _steps(words: np.ndarray, bounds: np.ndarray, slots: np.ndarray) -> Iterator[tuple[slice, list[tuple[np.ndarray, np.ndarray]]]]:
    """Runs of words with, for either factor, the rows of weights of their features and the right answer."""
    features = _features(words, bounds)
    for start in range(0, len(words), STEP_WORDS):
        own = slice(start, start + STEP_WORDS)
        kind, slot = slots[own] // SLOTS, slots[own] % SLOTS
        found = features[:, own]
        # each class has its own row of every feature, up to collisions
        slot_rows = (found >> np.uint64(20)) + kind.astype(np.uint64) * np.uint64(0x9E3779B1)
        rows = (found & np.uint64(CLASS_ROWS - 1)).astype(np.int64), (slot_rows & np.uint64(SLOT_ROWS - 1)).astype(np.int64)
        yield own, [(rows[0], kind), (rows[1] + CLASS_ROWS, slot)]


def _priors(slot_totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of each class's share, and of each slot's share of its class, by the counts."""
    totals = slot_totals.reshape(CLASSES, SLOTS)
    return np.log(totals.sum(1) / totals.sum()).astype(np.float32), np.log(totals / totals.sum(1, keepdims=True)).astype(np.float32)


def _powers(weights: np.ndarray, priors: tuple[np.ndarray, np.ndarray], factors: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For either factor, a number for each answer in proportion to its probability, and their sums."""
    (class_rows, kind), (slot_rows, _) = factors
    for rows, prior in ((class_rows, priors[0]), (slot_rows, priors[1][kind])):
        found = weights[rows[0]]
        found += weights[rows[1]]
        found += weights[rows[2]]
        found += prior
        np.exp(found, out=found)
        yield found, found @ np.ones(found.shape[1], np.float32)


def log_probabilities(words: np.ndarray, bounds: np.ndarray, slots: np.ndarray, weights: np.ndarray, slot_totals: np.ndarray) -> np.ndarray:
    """log10 of the probability of each word's slot after the words before it."""
    out, priors = np.empty(len(words)), _priors(slot_totals)
    for own, factors in _steps(words, bounds, slots):
        out[own] = sum(np.log10(p[np.arange(len(answer)), answer] / sums) for (p, sums), (_, answer) in zip(_powers(weights, priors, factors), factors))
    return out


def train(words: np.ndarray, bounds: np.ndarray, slots: np.ndarray, weights: np.ndarray, squares: np.ndarray, slot_totals: np.ndarray, rate: float = 0.5) -> None:
    """Gradient steps over the words, in place; ``squares`` sums each row's squared slopes, which slow its later steps."""
    priors = _priors(slot_totals)
    for _, factors in _steps(words, bounds, slots):
        for (wrong, sums), (rows, answer) in zip(_powers(weights, priors, factors), factors):
            wrong *= (1 / sums)[:, None]
            wrong[np.arange(len(answer)), answer] -= 1
            order = np.argsort(rows.ravel().astype(np.uint16), kind="stable")
            sorted_rows = rows.ravel()[order]
            starts = np.flatnonzero(np.r_[True, sorted_rows[1:] != sorted_rows[:-1]])
            slope = np.add.reduceat(wrong[order % len(answer)], starts, axis=0)
            changed = sorted_rows[starts]
            squares[changed] += np.einsum("ij,ij->i", slope, slope)
            slope *= (rate / np.sqrt(squares[changed] + 1))[:, None]
            weights[changed] = np.clip(weights[changed] - slope, -LARGEST_WEIGHT, LARGEST_WEIGHT)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): hashes of all words and ends of texts, with the number of their occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            words, counts = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(words)
            words, counts = words[order], counts[order]
            starts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
            return pa.record_batch([words[starts].view(np.int64), np.add.reduceat(counts, starts)], names=["word", "n"])

        for batch in batches:
            for block in hashing.blocks(batch.column(0)):
                held.append(np.unique(_tokens(block)[0], return_counts=True))
                size += len(held[-1][0])
                if size > 8_000_000:
                    yield summed()
                    held, size = [], 0
        if held:
            yield summed()

    found = docs.select(F.col(f"`{text_col}`").cast("string")).mapInArrow(run, "word long, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _commonest(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of at most ``most`` words: all that occur more often than some limit."""
    level = F.floor(F.log2("n") * 16).cast("int")
    levels = sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True)  # 1,024 rows at most
    held, least = 0, None
    for row in levels:
        held += row["count"]
        if held > most:
            break
        least = row.level
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    table = words.where(level >= least).toArrow()
    hashes, counts = table.column("word").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.argsort(hashes)
    return hashes[order], counts[order]


def _slot_totals(words: DataFrame, common: np.ndarray, common_slots: np.ndarray) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(CLASSES * SLOTS)
        for batch in batches:
            totals += np.bincount(_slots(batch.column(0).to_numpy().view(np.uint64), common, common_slots), batch.column(1).to_numpy() + SMOOTHING, len(totals))
        yield pa.record_batch([np.arange(len(totals)), totals], names=["slot", "total"])

    totals = np.full(CLASSES * SLOTS, SMOOTHING)  # one unknown word for each slot
    for row in words.mapInArrow(run, "slot long, total double").groupBy("slot").agg(F.sum("total").alias("total")).collect():
        totals[row.slot] += row.total
    return totals


def _trained(docs: DataFrame, shared: _Shared) -> np.ndarray:
    """Weights after one round: the average over all tasks, by the words that each has read."""
    sent = docs.sparkSession.sparkContext.broadcast(shared)
    size = shared.weights.size // PARTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, _, common_slots, slot_totals, start = sent.value
        weights, squares, read = start.copy(), np.zeros(len(start), np.float32), 0
        for batch in batches:
            for block in hashing.blocks(batch.column(0)):
                words, bounds = _tokens(block)
                train(words, bounds, _slots(words, common, common_slots), weights, squares, slot_totals)
                read += len(words)
        if read:
            pieces = [piece.tobytes() for piece in weights.reshape(PARTS, size)]
            yield pa.record_batch([pa.array(range(PARTS), pa.int32()), pa.array([read] * PARTS), pa.array(pieces, pa.binary())], names=["part", "read", "weights"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, reads = {}, {}
        for batch in batches:
            for part, read, piece in zip(*batch.columns):
                part, read = part.as_py(), read.as_py()
                reads[part] = reads.get(part, 0) + read
                sums[part] = sums.get(part, 0) + np.frombuffer(piece.as_buffer(), np.float32) * np.float64(read)
        pieces = [(sums[part] / reads[part]).astype(np.float32).tobytes() for part in sums]
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array(pieces, pa.binary())], names=["part", "weights"])

    found = docs.mapInArrow(run, "part int, read long, weights binary").repartitionById(PARTS, F.col("part")).mapInArrow(average, "part int, weights binary")
    weights = shared.weights.copy().reshape(PARTS, size)
    for row in found.collect():  # PARTS rows
        weights[row.part] = np.frombuffer(row.weights, np.float32)
    return weights.reshape(shared.weights.shape)


def fit(docs: DataFrame, text_col: str = "text", rounds: int = 2) -> LanguageModel:
    """Learn from every text of ``docs``; a null text counts as empty, and repeated rows count again.

    Without rows the model gives every slot the same probability.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "word-counts")
    count_words(docs, text_col).write.parquet(path)
    words = spark.read.schema("word long, n long").parquet(path)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common, counts = _commonest(words, COMMON_WORDS)
    own = np.argsort(-counts, kind="stable")[:OWN_SLOTS]  # neighbours by frequency share a class
    slots = OWN_SLOTS + (hashing.mix(common) % np.uint64(CLASSES * SLOTS - OWN_SLOTS)).astype(np.int64)
    slots[own] = np.arange(len(own))
    totals = _slot_totals(words, common, slots)
    weights = np.zeros((CLASS_ROWS + SLOT_ROWS, SLOTS), np.float32)
    texts = docs.select(F.col(f"`{text_col}`").cast("string").alias("text"))
    for number in range(rounds):
        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number)
        weights = _trained(share, _Shared(common, counts, slots, totals, weights))
    return LanguageModel(words, total, distinct, common, counts, slots, totals, weights)


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words, with ASCII letters in either case, and one end for each text; n_known
    of them occur in the training texts, which hold train_tokens. base_score is the log10
    probability of the text by smoothed word counts alone, score that of the model. A null
    text counts as empty and has its end only; other columns are ignored.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(_Shared(*model[3:]))
    names = ["n_tokens", "known", "log_counts", "log_slots"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts, common_slots, slot_totals, weights = sent.value
        log_counts, log_totals = np.log10(counts + SMOOTHING), np.log10(slot_totals)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in hashing.blocks(batch.column(1)):
                words, bounds = _tokens(block)
                at, there = _places(words, common)
                own = np.zeros(len(words))
                own[there] = log_counts[at]
                slots = _slots(words, common, common_slots)
                scores = log_probabilities(words, bounds, slots, weights, slot_totals) - log_totals[slots]
                rare = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(~there)][bounds], pa.int32()), pa.array(words[~there].view(np.int64)))
                n = len(bounds) - 1
                figures = [np.diff(bounds), *(np.add.reduceat(x, bounds[:-1]) for x in (there.astype(np.int64), own, scores))]
                yield pa.record_batch([np.arange(row, row + n), batch.column(0).slice(block.first, n), *figures, rare], names=["row", "doc_id", *names, "rare"])
                row += n

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_tokens long, known long, log_counts double, log_slots double, rare array<long>"
    path = run_folder(spark, "scored-texts")
    docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string")).mapInArrow(run, schema).write.parquet(path)
    scored = spark.read.schema(schema).parquet(path)

    rare = scored.select("row", F.explode("rare").alias("word")).join(model.words, "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_counts"))
    both = scored.drop("rare").join(rare, "row", "left").fillna(0, ["rare_known", "rare_counts"])
    whole = F.col("log_counts") + F.col("rare_counts")
    per_token = float(np.log10(model.total + SMOOTHING * (model.distinct + 1)))
    return both.select(
        "doc_id", "n_tokens", (F.col("known") + F.col("rare_known")).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (whole - F.col("n_tokens") * per_token).alias("base_score"), (whole + F.col("log_slots")).alias("score"),
    )

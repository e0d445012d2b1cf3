"""PageRank of words over their position pairs, from the lines themselves.

A pair (a, b) weighs as often as b follows a in a line, anywhere after it. What flows into a
place of a line is then the sum of what leaves the places before it, less that of the same
word. A round over running sums costs one step for each token, and no pair is ever made.

The lines of a group are packed into blocks of bounded size. A group of one block is solved
in its task; the blocks of larger groups exchange the scores of their words in rounds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordshift.session import ensure_checkpoint_dir

# Ship the solver to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Tokens of a block, about; a round takes some 50 bytes for each.
BLOCK_TOKENS = 1 << 21
_JOINT = "\n"  # words come from lines split at whitespace
_BLOCK = "words array<string>, codes binary, lengths binary, weights binary, same binary, after binary, before binary"


def _packed(table: pa.Table) -> list[pa.Array]:
    """One row for all lines: its words, the lines as word numbers, and for each word the pairs with itself, and those it begins and ends."""
    tokens = pc.split_pattern(table.column("_text").combine_chunks(), _JOINT)
    lengths = pc.list_value_length(tokens).to_numpy().astype(np.int64)
    flat = tokens.flatten().dictionary_encode()
    codes, words = flat.indices.to_numpy().astype(np.int32), flat.dictionary
    weights = table.column("_w").to_numpy().astype(float)
    each = np.repeat(weights, lengths)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = np.repeat(np.arange(len(lengths)), lengths) * len(words) + codes
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    earlier = np.empty(len(codes), np.int64)
    earlier[order] = np.arange(len(codes)) - np.repeat(first, np.diff(first, append=len(codes)))
    total = lambda values: np.bincount(codes, each * values, len(words))
    same = total(earlier)
    after, before = total(np.repeat(lengths, lengths) - 1 - place) - same, total(place) - same
    return [pa.array([words.to_pylist()], pa.list_(pa.string())), *(pa.array([x.tobytes()], pa.binary()) for x in (codes, lengths, weights, same, after, before))]


def _flow(codes: np.ndarray, lengths: np.ndarray, weights: np.ndarray, same: np.ndarray, sent: np.ndarray) -> np.ndarray:
    """What reaches each word if a word sends ``sent`` along each of its pairs."""
    values = sent[codes]
    sums = np.cumsum(values) - values
    sums -= np.repeat(sums[np.cumsum(lengths) - lengths], lengths)
    return np.maximum(np.bincount(codes, sums * np.repeat(weights, lengths), len(sent)) - sent * same, 0)


def _arrays(batch: pa.RecordBatch, row: int) -> list[np.ndarray]:
    """codes, lengths, weights, same, after and before of one block."""
    kinds = {"codes": np.int32, "lengths": np.int64, "weights": float, "same": float, "after": float, "before": float}
    return [np.frombuffer(batch.column(name)[row].as_buffer(), kind) for name, kind in kinds.items()]


def _rows(batch: pa.RecordBatch, row: int, groups: Sequence[str], chosen: np.ndarray, values: dict[str, np.ndarray]) -> pa.RecordBatch:
    """(group..., word, values...) of the chosen words of one block."""
    words = batch.column("words")[row].values.take(pa.array(chosen))
    keys = [pa.repeat(batch.column(g)[row], len(chosen)) for g in groups]
    return pa.record_batch([*keys, words, *(pa.array(v[chosen]) for v in values.values())], names=[*groups, "word", *values])


def word_rank(token_lines: DataFrame, group_cols: Sequence[str] = ("year",), damping: float = 0.85, tol: float = 1e-6,
              block_tokens: int = BLOCK_TOKENS, max_rounds: int = 1000) -> DataFrame:
    """(group..., word, score) of every word that has a different one in a line; the scores of a group sum to 1.

    Scores are final when none changes by more than ``tol`` of its value.
    """
    ensure_checkpoint_dir(token_lines.sparkSession)
    g = list(group_cols)
    types = "".join(f"`{c}` {token_lines.schema[c].dataType.simpleString()}, " for c in g)
    t = F.col("tokens")
    # The size guard sits inside the generator, so that the tokenizer runs once.
    texts = token_lines.select(*g, F.explode(F.when(F.size(t) >= 2, F.array(F.array_join(t, _JOINT)))).alias("_text"))
    lines = texts.groupBy(*g, "_text").agg(F.count(F.lit(1)).alias("_w")).checkpoint(eager=True)
    sizes = lines.groupBy(*g).agg(F.ceil(F.sum(F.size(F.split("_text", _JOINT))) / block_tokens).alias("_blocks"))
    dealt = lines.join(sizes, g).withColumn("_block", F.pmod(F.xxhash64("_text"), "_blocks"))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.table([*(pa.array([k.as_py()], k.type) for k in key), *_packed(table)], names=[*g, "_blocks", "_block", *(c.split()[0] for c in _BLOCK.split(", "))])

    blocks = dealt.groupBy(*g, "_blocks", "_block").applyInArrow(pack, f"{types}_blocks long, _block long, {_BLOCK}").checkpoint(eager=True)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                codes, lengths, weights, same, after, before = _arrays(batch, row)
                used = (after > 0) | (before > 0)
                n = max(1, used.sum())
                score = used / n
                for _ in range(max_rounds):
                    sent = np.divide(score, after, out=np.zeros(len(score)), where=after > 0)
                    new = used * ((1 - damping) / n + damping * (_flow(codes, lengths, weights, same, sent) + score[after == 0].sum() / n))
                    done = (np.abs(new - score) <= tol / 1000 * new).all()
                    score = new
                    if done:
                        break
                else:
                    raise RuntimeError(f"scores still moved after {max_rounds} rounds")
                yield _rows(batch, row, g, np.flatnonzero(used), {"score": score})

    solved = blocks.where("_blocks = 1").mapInArrow(solve, f"{types}word string, score double")
    large = blocks.where("_blocks > 1")
    if large.isEmpty():
        return solved
    return solved.unionByName(_in_rounds(large, g, types, damping, tol, max_rounds))


def _in_rounds(blocks: DataFrame, g: list[str], types: str, damping: float, tol: float, max_rounds: int) -> DataFrame:
    """(group..., word, score) of groups with several blocks."""

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                *_, after, before = _arrays(batch, row)
                yield _rows(batch, row, g, np.arange(len(after)), {"after": after, "before": before})

    def flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                codes, lengths, weights, same, *_ = _arrays(batch, row)
                sent = np.zeros(len(same))
                known = batch.column("sent")[row].values
                sent[known.field("place").to_numpy()] = known.field("value").to_numpy()
                yield _rows(batch, row, g, np.arange(len(sent)), {"flow": _flow(codes, lengths, weights, same, sent)})

    words = blocks.mapInArrow(margins, f"{types}word string, after double, before double").groupBy(*g, "word").agg(
        F.sum("after").alias("after"), F.sum("before").alias("before")).where("after > 0 OR before > 0")
    sizes = words.groupBy(*g).agg(F.count(F.lit(1)).alias("n"))
    scores = words.join(sizes, g).select(*g, "word", "after", "n", (1 / F.col("n")).alias("score")).checkpoint(eager=True)
    places = blocks.select(*g, "_block", F.posexplode("words").alias("place", "word")).checkpoint(eager=True)
    for _ in range(max_rounds):
        sent = places.join(scores.where("after > 0").select(*g, "word", (F.col("score") / F.col("after")).alias("value")), [*g, "word"])
        sent = sent.groupBy(*g, "_block").agg(F.collect_list(F.struct("place", "value")).alias("sent"))
        flow = blocks.join(sent, [*g, "_block"]).mapInArrow(flows, f"{types}word string, flow double").groupBy(*g, "word").agg(F.sum("flow").alias("flow"))
        lost = scores.groupBy(*g).agg(F.sum(F.when(F.col("after") == 0, F.col("score")).otherwise(0.0)).alias("lost"))
        new = (1 - damping) / F.col("n") + damping * (F.coalesce("flow", F.lit(0.0)) + F.col("lost") / F.col("n"))
        step = scores.join(flow, [*g, "word"], "left").join(lost, g).select(
            *g, "word", "after", "n", new.alias("score"), F.col("score").alias("previous")).checkpoint(eager=True)
        scores = step.drop("previous")
        if step.where(F.abs(F.col("score") - F.col("previous")) > tol * F.col("score")).isEmpty():
            return scores.select(*g, "word", "score")
    raise RuntimeError(f"scores still moved after {max_rounds} rounds")

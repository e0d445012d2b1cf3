"""Language labels for spans of mixed-language text.

Each word gets a score for every language from the letter triples it holds. The
word's script first rules out languages that are not written in it. A Viterbi pass
over the words of a text then finds the likeliest sequence of languages, where each
change of language costs a penalty, so single odd words don't break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from wordshift.llm import hashing

#: Hashed letter triples.
TRIPLES = 1 << 16
#: Labelled rows that the model is fitted on, at most, for each language.
TRAINING_ROWS = 3_000
UNKNOWN = "und"

#: First code points of script ranges above ASCII, with the script's name.
SCRIPTS = [
    (0x80, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"), (0x600, "arabic"),
    (0x900, "indic"), (0xE00, "southeast asian"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x323B0, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})

_STARTS = np.array([0, *(start for start, _ in SCRIPTS)])
_NUMBERS = np.array([SCRIPT_NAMES.index(name) for name in ("latin", *(name for _, name in SCRIPTS))])
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


class LanguageModel(NamedTuple):
    languages: list[str]
    triples: np.ndarray  # [triple, language] log-likelihoods
    allowed: np.ndarray  # [script, language] 0, or a large penalty where the language isn't written so


class _Letters(NamedTuple):
    triples: np.ndarray  # hashed triple around each letter byte
    starts: np.ndarray  # first of those of each word
    scripts: np.ndarray  # script of each word's first letter
    places: np.ndarray  # code points of the text before each word
    bounds: np.ndarray  # first word of each text, and the number of words


def _letters(block: hashing.Block) -> _Letters:
    data, offsets = block.data, block.offsets
    letter = hashing.LETTERS[data] == 1
    # punctuation and digits beyond ASCII aren't letters: ask the Unicode tables about the few distinct ones
    lead = np.flatnonzero(data >= 0xC0)
    wide = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.uint32)
    a, b, c, d = (wide[lead + k] for k in range(4))
    points = np.where(a < 0xE0, (a & 31) << 6 | b & 63, np.where(a < 0xF0, (a & 15) << 12 | (b & 63) << 6 | c & 63, (a & 7) << 18 | (b & 63) << 12 | (c & 63) << 6 | d & 63))
    distinct, which = np.unique(points, return_inverse=True)
    marks = lead[~np.array([chr(x).isalpha() for x in distinct], bool)[which]] if len(lead) else lead
    for k in range(4):
        at = marks[marks + k < len(data)] + k
        letter[at if k == 0 else at[(data[at] & 0xC0) == 0x80]] = False
    change = np.ones(len(data) + 1, bool)
    np.not_equal(letter[1:], letter[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts = edges[:-1][letter[edges[:-1]]] if len(data) else edges[:0]
    folded = np.where(letter, _LOWER[data], 32).astype(np.uint32)
    around = np.concatenate(([32], folded, [32])).astype(np.uint32)
    triples = ((around[:-2] * np.uint32(0x9E3779B1) + folded * np.uint32(0x85EBCA77) + around[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16))[letter]
    places = np.cumsum(letter)
    first = np.zeros(len(data) + 1, np.int64)
    first[lead] = points
    scripts = _NUMBERS[np.searchsorted(_STARTS, first[starts], "right") - 1]
    points_before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    bounds = np.searchsorted(starts, offsets)
    begins = points_before[starts] - np.repeat(points_before[offsets[:-1]], np.diff(bounds))
    return _Letters(triples, places[starts] - 1, scripts, begins, bounds)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on about ``rows`` texts of each language at most, chosen by a hash of the text.

    Rows without a text or language are left out. A fit on no rows knows no language.
    """
    known = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row for each language
    languages = sorted(sizes)
    share = F.lit(0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, int(1_000_000 * min(1, rows / n))).otherwise(share)
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
    width = TRIPLES + len(SCRIPT_NAMES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), width), np.int64)
        for batch in batches:
            langs = pc.index_in(batch.column(1), pa.array(languages)).to_numpy()
            for block in hashing.blocks(batch.column(0)):
                found = _letters(block)
                texts = np.repeat(np.arange(len(block.offsets) - 1), np.diff(found.bounds))
                of_word = langs[block.first + texts]
                lengths = np.diff(np.append(found.starts, len(found.triples)))
                for k in range(len(languages)):
                    counts[k, :TRIPLES] += np.bincount(found.triples[np.repeat(of_word == k, lengths)], minlength=TRIPLES)
                    counts[k, TRIPLES:] += np.bincount(found.scripts[of_word == k], minlength=len(SCRIPT_NAMES))
        lang, feature = np.nonzero(counts)
        yield pa.record_batch([pa.array(lang), pa.array(feature), pa.array(counts[lang, feature])], names=["lang", "feature", "n"])

    found = sample.mapInArrow(count, "lang long, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((width, len(languages)))
    counts[found.feature, found.lang] = found.n
    triples, scripts = counts[:TRIPLES] + 0.5, counts[TRIPLES:]
    used = scripts / np.maximum(scripts.sum(0), 1) > 0.001
    used |= ~used.any(1, keepdims=True)  # a script that no language uses says nothing
    return LanguageModel(languages, np.log(triples / triples.sum(0)).astype(np.float32), np.where(used, 0, -1000).astype(np.float32))


def word_scores(block: hashing.Block, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """[word, language] scores, letters (bytes) and first code point of each word, and the first word of each text."""
    found = _letters(block)
    if not len(found.starts):
        return np.zeros((0, len(model.languages)), np.float32), np.zeros(0, np.int64), np.zeros(0, np.int64), found.bounds
    scores = np.add.reduceat(model.triples[found.triples], found.starts, axis=0) + model.allowed[found.scripts]
    return scores, np.diff(np.append(found.starts, len(found.triples))), found.places, found.bounds


def _spans(path: np.ndarray, places: np.ndarray, bounds: np.ndarray, lengths: np.ndarray, languages: np.ndarray) -> pa.Array:
    """Runs of words in one language for each text: lang, start, end; a run ends where the next one or the text does."""
    first = np.ones(len(path), bool)
    np.not_equal(path[1:], path[:-1], out=first[1:])
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    runs = np.flatnonzero(first)
    of_text = np.searchsorted(runs, bounds)
    starts, ends = places[runs], np.append(places[runs][1:], 0)
    last = of_text[1:][np.diff(of_text) > 0] - 1
    ends[last] = lengths[np.diff(of_text) > 0]
    found = pa.StructArray.from_arrays([pa.array(languages[path[runs]], pa.string()), pa.array(starts, pa.int64()), pa.array(ends[: len(runs)], pa.int64())], names=["lang", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), found)


def best_paths(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Likeliest language of each word, where each change within a text costs ``penalty``.

    All texts advance together, word by word; longer texts come first, so those still
    running are always the first rows.
    """
    number = np.min_scalar_type(-max(1, scores.shape[1]))  # the smallest integers that can name every language
    path = np.zeros(len(scores), number)
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    if not len(order):
        return path
    starts, lengths = bounds[:-1][order], lengths[order]
    running = len(order) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), "right")
    best = scores[starts].copy()
    came = np.zeros(scores.shape, number)  # language of the word before, on the best way to this one
    same = np.arange(scores.shape[1], dtype=number)
    for t in range(1, lengths[0]):
        k = running[t]
        now = best[:k]
        top = now.argmax(1).astype(number)[:, None]
        changed = now.max(1, keepdims=True) - penalty
        at = starts[:k] + t
        came[at] = np.where(now >= changed, same, top)
        np.maximum(now, changed, out=now)
        now += scores[at]
    state = best.argmax(1)
    for t in range(lengths[0] - 1, -1, -1):
        k = running[t]
        at = starts[:k] + t
        path[at] = state[:k]
        if t:
            state[:k] = came[at, state[:k]]
    return path


def label(docs: DataFrame, model: LanguageModel, penalty: float = 12.0, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with lang_pred, score, lang_shares and lang_spans.

    lang_shares lists each language of the text with its share of the letters, largest
    first; lang_pred is the first of these and score its share (0 to 1; ties go to the
    first language in order). lang_spans lists the stretches of one language each as lang,
    start and end in code points, from a first word to the next span or the end of the
    text. A text that is null or without letters gets ``und``, 0 and empty lists; an empty
    table gives an empty one, and repeated rows are labelled alike. Columns of these names
    are replaced.
    """
    added = ["lang_pred", "score", "lang_shares", "lang_spans"]
    docs = docs.drop(*added)
    names = docs.columns
    where = names.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    pair = pa.struct([("lang", pa.string()), ("share", pa.float64())])
    span = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        languages, n = np.array([*model.languages, UNKNOWN], object), len(model.languages)
        for batch in batches:
            for first in range(0, len(batch), 4000):
                part = batch.slice(first, 4000)
                scores, letters, places, bounds = [np.zeros((0, n), np.float32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
                for block in hashing.blocks(part.column(where)):
                    s, lengths, begins, b = word_scores(block, model)
                    scores.append(s)
                    letters.append(lengths)
                    places.append(begins)
                    bounds.append(b[1:] + bounds[-1][-1])
                bounds, letters = np.concatenate(bounds), np.concatenate(letters)
                if n:
                    path = best_paths(np.concatenate(scores), bounds, penalty)
                    texts = np.repeat(np.arange(len(part)), np.diff(bounds))
                    totals = np.bincount(texts * n + path, letters, len(part) * n).reshape(-1, n)
                    sizes = pc.fill_null(pc.utf8_length(part.column(where).cast(pa.string())), 0).to_numpy(zero_copy_only=False)
                    spans = _spans(path, np.concatenate(places), bounds, sizes, languages)
                else:
                    totals = np.zeros((len(part), 1))
                    spans = pa.array([[]] * len(part), span)
                shares = totals / np.maximum(totals.sum(1, keepdims=True), 1)
                top = np.where(totals.any(1), shares.argmax(1), n)
                order = np.argsort(-shares, axis=1, kind="stable")
                lists = [[{"lang": languages[k], "share": row[k]} for k in ks if row[k] > 0] for row, ks in zip(shares.tolist(), order.tolist())]
                yield pa.record_batch([*part.columns, pa.array(languages[top], pa.string()), pa.array(shares.max(1)), pa.array(lists, pa.list_(pair)), spans], names=[*names, *added])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, lang_pred string, score double, lang_shares array<struct<lang:string,share:double>>, lang_spans array<struct<lang:string,start:bigint,end:bigint>>")

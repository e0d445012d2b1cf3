"""Text probabilities: word counts against brute force, and a model that beats them on held-out texts."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from wordshift.llm import jobs, language_model


def _words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in re.split("[\x20\x09-\x0d]+", lowered) if w] + [None]


def _by_counts(texts, learned):
    counts = Counter(w for text in learned for w in _words(text))
    total, distinct = sum(counts.values()), len(counts)
    for text in texts:
        words = _words(text)
        yield len(words), sum(w in counts for w in words), total, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)


@pytest.mark.parametrize("common", [1 << 18, 3])
def test_counts_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    texts = [None, "", "Tea tea\x0bTEA é", "\x1c É \t", "pot leaf tea", "pot leaf tea", "x " * 5000, "new word"]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    model = language_model.fit(docs.where("doc_id < 7"))
    found = language_model.score(docs, model).orderBy("doc_id").collect()
    for row, (tokens, known, total, base) in zip(found, _by_counts(texts, texts[:7]), strict=True):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (tokens, known, total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert language_model.score(docs.limit(0), model).count() == 0
    empty = language_model.score(docs, language_model.fit(docs.limit(0))).collect()
    assert {(r.n_known, r.train_tokens) for r in empty} == {(0, 0)} and all(math.isfinite(r.score) and r.base_score == 0 for r in empty)


def test_probabilities_of_all_slots_sum_to_one():
    rng = np.random.default_rng(3)
    size = language_model.CLASSES * language_model.SLOTS
    totals = rng.random(size) * 100 + 0.1
    weights = rng.normal(size=(language_model.CLASS_ROWS + language_model.SLOT_ROWS, language_model.SLOTS)).astype(np.float32)
    words = np.tile(np.array([5, 9, 7], np.uint64), size)  # each slot in turn after the same two words
    slots = np.repeat(np.arange(size), 3)
    found = language_model.log_probabilities(words, np.arange(0, 3 * size + 1, 3), slots, weights, totals)
    assert np.allclose((10**found).reshape(size, 3).sum(0), 1, atol=1e-4)


def test_model_beats_counts_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = jobs.text_probabilities(spark, folder).toPandas()
    docs = jobs.read(spark, folder, "documents").select("doc_id", "text").toPandas()
    held = docs.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 10 == 0)
    expected = dict(zip(docs.doc_id, _by_counts(docs.text, docs.text[~held])))
    for row in found.itertuples():
        tokens, known, total, base = expected[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (tokens, known, total) and row.base_score == pytest.approx(base)
    held = found[found.held_out]
    assert len(held) and held.score.sum() > held.base_score.sum() + 0.02 * held.n_tokens.sum()

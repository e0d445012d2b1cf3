"""Repeated strings and similar texts against brute force, on rows made up for these tests."""

import hashlib
import random

import pytest

from wordshift.llm import repeated_text, similar_texts

SCHEMA = "doc_id long, text string, id string, key int, block string"  # the last three clash with names used inside


def made_up_texts():
    """Copies, near copies, shared passages, periodic and very short texts."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdé") for _ in range(draw.randint(2, 7)))
    base = [word() for _ in range(120)]
    texts = [None, "", " \t ", "one", "ab " * 90, "x" * 400, " ".join(base), " ".join(base)]
    for k in range(60):
        near = list(base)
        for _ in range(k % 4):
            near[draw.randrange(len(near))] = word()
        texts.append(" ".join(near[: 120 - k % 3]))
    passage = " ".join(base[:30])
    texts += [" ".join(word() for _ in range(40)) + " " + passage + " " + word() for _ in range(20)]
    texts += [f"{a} b c d e f g h i j" for a in "Aapq"] + [" ".join(word() for _ in range(3000))]
    return texts


def rows_of(texts):
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts)]
    return rows + [rows[6]]  # a row that is given twice


def brute_repeats(texts, length):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            piece = data[at : at + length]
            if piece in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(piece)
        out.append(hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest())
    return out


@pytest.mark.parametrize("many", [0, 1000])
def test_repeats_match_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(repeated_text, "MANY", many)
    texts = made_up_texts()
    found = repeated_text.remove_repeats(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert len(found) == len(texts) + 1
    expected = brute_repeats(texts, 100)
    for row in found:
        assert hashlib.sha256(row.kept_bytes).hexdigest() == expected[row.doc_id]
        assert row.n_bytes == len(row.kept_bytes) + sum(s.end - s.start for s in row.removed_spans)


def brute_groups(texts, words, percent):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        own = (text or "").translate(fold).split()
        sets.append({tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("short_list, chunk, most_bytes", [(1, 3, 0), (2, 512, 1 << 26), (32, 512, 1 << 26)])
def test_groups_match_brute_force(spark, monkeypatch, short_list, chunk, most_bytes):
    monkeypatch.setattr(similar_texts, "SHORT_LIST", short_list)
    monkeypatch.setattr(similar_texts, "CHUNK", chunk)
    monkeypatch.setattr(similar_texts, "SHARED_TEXTS", most_bytes)
    monkeypatch.setattr(similar_texts, "FOLLOWED_BYTES", most_bytes)
    texts = made_up_texts()
    found = similar_texts.group(spark.createDataFrame(rows_of(texts), SCHEMA), words=4, percent=85).collect()
    assert len(found) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts, 4, 85)


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", "x", 1, "y"), (2, "A b c d e f", "x", 1, "y"), (2, "A b c d e f", "x", 1, "y"), (5, None, "x", 1, "y"), (None, "other words here", "x", 1, "y")]
    kept = similar_texts.keep_one(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "id", "key", "block"]
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect() if r.text) == [(-1, "other words here"), (2, "A b c d e f")]
    assert kept.where("text IS NULL").count() == 1


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_text.remove_repeats(none).count() == 0
    assert similar_texts.group(none).count() == 0


def test_subsets_are_named_while_they_cost_less():
    assert similar_texts.boundary(85) == 13
    assert similar_texts.boundary(80) == 9


def test_more_text_goes_to_more_tasks(spark, monkeypatch):
    texts = made_up_texts()
    df = spark.createDataFrame(rows_of(texts), SCHEMA)
    few = similar_texts._parts(df)
    monkeypatch.setattr(similar_texts, "TASK_BYTES", 4000)
    monkeypatch.setattr(similar_texts, "HELD", 500)
    assert similar_texts._parts(df) > few
    found = similar_texts.group(df, words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts, 4, 85)

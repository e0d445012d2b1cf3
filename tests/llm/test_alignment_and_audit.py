"""Token alignment and filter audits against brute force, on small made-up rows."""

import hashlib
import os
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from wordshift.llm import filter_audit, jobs, token_alignment

#: Byte-level vocabularies show each byte as one character: printable ones as themselves, the others from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _SHOWN} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in _SHOWN)}

TEXTS = [
    None, "", "Hello  world,\n it's <b>1234</b> é 世界 ", "<|endoftext|> and <s> stay text", "a ▁ b", " \t x\r\n;\r y", "one two three " * 700, "tea tea", "tea tea",
    "x" * 5000, "👩‍👩‍👧 é \x00  　", "   ", "Ünïcödé wörds thändtion" * 3, "\n\n\n",
]


def _expected(texts, folder):
    """Figures of each text by comparing all token ranges that can overlap, one text at a time."""
    import sentencepiece

    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found, documents = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(_BYTE_OF[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        whole = b" " + (text or "").encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append((0, 0, [], ""))
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        both = {*a_ends} & {*b_ends}
        groups, links, i, j = [], [], 0, 0
        for end in sorted(both):
            x, y = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            links += [(a[m], b[n]) for m in range(i, x) for n in range(j, y) if a_ends[m] > b_ends[n] - len(b_bytes[n]) and b_ends[n] > a_ends[m] - len(a_bytes[m])]
            i, j = x, y
        documents.update({*links})
        found.append((len(a), len(b), links, ";".join(groups)))
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    for a, b, links, groups in found:
        best = sum(documents[x] == most[x[0]] for x in links)
        yield a, b, groups.count("|"), len(links), best, sum(documents[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else ""


@pytest.mark.parametrize("shared", [1 << 22, 50])
def test_links_match_all_overlapping_ranges(spark, monkeypatch, shared):
    monkeypatch.setattr(token_alignment, "SHARED_PAIRS", shared)
    monkeypatch.setattr(token_alignment, "BATCH_CHARS", 6000)
    folder = os.environ["TOKENIZER_DIR"]
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id int, text string, links int").repartition(3)
    found = token_alignment.compare(rows, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")).orderBy("doc_id").collect()
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r[x] for x in names) for r in found] == list(_expected(TEXTS, folder))
    assert token_alignment.compare(rows.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")).count() == 0


@pytest.mark.parametrize("every", [1, 3, 1000])
def test_long_texts_are_merged_in_several_places(every):
    rng = np.random.default_rng(every)
    ends = [np.unique(np.r_[rng.choice(np.arange(1, 3000), 900, False), 1000, 1001, 3000]) for _ in "ab"]
    sides = [token_alignment.Tokens(np.arange(len(x), dtype=np.uint16), x, np.r_[0, np.searchsorted(x, [1000, 1001, 3000]) + 1]) for x in ends]
    links = token_alignment.align(*sides, every)
    starts = [np.r_[0, x[:-1]] for x in ends]
    expected = [(i << 16) + j for i in range(len(ends[0])) for j in range(len(ends[1])) if ends[0][i] > starts[1][j] and ends[1][j] > starts[0][i]]
    assert links.pairs.tolist() == expected and len(links.bounds) == 4
    assert [*ends[0][links.first_cuts]] == sorted({*ends[0]} & {*ends[1]}) == [*ends[1][links.second_cuts]]


def test_alignment_gives_ids_and_group_ends(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(TEXTS)], "doc_id string, text string")
    hashes = {r.doc_id: r.groups_sha256 for r in token_alignment.compare(rows, *paths).collect()}
    for r in token_alignment.align_texts(rows, *paths).collect():
        cuts = zip([0, *r.a_ends], r.a_ends, [0, *r.b_ends], r.b_ends)
        text = ";".join(",".join(map(str, r.a_ids[a:b])) + "|" + ",".join(map(str, r.b_ids[c:d])) for a, b, c, d in cuts)
        assert (hashlib.sha256(text.encode()).hexdigest() if text else "") == hashes[r.doc_id]


def _audited(docs, labels):
    """Every order applied document by document."""
    marks = {}
    for doc, quality, toxic in (x for x in labels if x[0] is not None):
        good, bad = marks.get(doc, (False, False))
        marks[doc] = good or quality == 1, bad or toxic == 1
    facts = []
    for doc, text, lang in docs:
        text = text or ""
        words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
        fails = {"A": len(words) < 200, "B": 100 * len({*words}) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text)}
        fails["E"] = any((x or "") == text and other is not None and (doc is None or other < doc) for other, x, _ in docs)
        facts.append((lang or "", fails, *marks.get(doc, (False, False))))
    out, shapley = {}, Counter()
    for part in {f[0] for f in facts}:
        for order in permutations("ABCDE"):
            left = [f for f in facts if f[0] == part]
            for step, own in enumerate(order, 1):
                failing = [f for f in facts if f[0] == part and f[1][own]]
                removed = [f for f in left if f[1][own]]
                left = [f for f in left if not f[1][own]]
                shapley[part, own] += len(removed)
                unique = sum(sum(f[1].values()) == 1 for f in failing)
                out[part, "".join(order), step] = [len(left), len(removed), len(failing) - len(removed), unique, sum(f[2] for f in removed), sum(f[3] for f in removed)]
    return {(*key, *figures, shapley[key[0], key[1][key[2] - 1]]) for key, figures in out.items()}


def test_every_order_of_filters_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    words = ["tea", "Leaf", "POT", "c&p", "é", "sun"]
    # half of the texts draw from many words, so that each filter passes some
    texts = [" ".join(f"w{rng.integers(300)}" if k % 2 else words[rng.integers(6 if k % 3 else 1)] for _ in range(int(rng.choice([3, 199, 200, 230])))) for k in range(40)]
    texts += [None, "", "\x1c \v\f", "A" * 3 + "b" * 97, "A" * 4 + "b" * 96, *texts[:15]]
    docs = [(i, t, [None, "", "aa", "bb"][i % 4]) for i, t in enumerate(texts)] + [(3, texts[3], "aa"), (None, texts[3], "bb"), (None, "odd", "bb")]
    labels = [(i, int(rng.integers(2)), int(rng.integers(2))) for i in range(0, 60, 2)] + [(0, 1, None), (None, 1, 1)]
    rows = spark.createDataFrame([(*d, False) for d in docs], "doc_id long, text string, lang string, repeated boolean")
    found = filter_audit.audit_text_filters(rows, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r) for r in found.collect()} == _audited(docs, labels)
    assert filter_audit.audit_text_filters(rows.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


def test_audit_keeps_its_sums_on_a_corpus(spark, data_root):
    found = jobs.filter_interactions(spark, os.path.join(data_root, "sf0.001")).toPandas()
    total = jobs.read(spark, os.path.join(data_root, "sf0.001"), "documents").count()
    assert len(found) == 600 * found.part.nunique()
    assert (found.groupby(["filter_order"]).removed.sum() + found[found.step == 5].groupby("filter_order").kept.sum() == total).all()

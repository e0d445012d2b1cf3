"""The corpus pipeline as a chain: every stage's decisions take effect on the rows that the one before kept."""

import os

import corpus_pipeline
import numpy as np

from wordshift.llm import jobs, packing


def test_stages_hand_on_what_they_keep(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    docs = before = jobs.read(spark, folder, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = docs
        if name != "packing":
            assert docs.schema.simpleString() == before.schema.simpleString()
    ids = {name: {r.doc_id for r in rows.select("doc_id").collect()} for name, rows in kept.items()}
    order = [ids[name] for name, _ in corpus_pipeline.STAGES]
    assert all(later <= earlier for earlier, later in zip(order, order[1:])) and order[0] < {r.doc_id for r in before.select("doc_id").collect()}

    # one text of equal ones stays, and the packed ids spell the redacted texts
    texts = {r.doc_id: r.text or "" for r in kept["personal_data"].collect()}
    assert len({*texts.values()}) == len(texts)
    encoding = packing.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encoding
    pieces = {}
    for r in kept["packing"].orderBy("doc_id", "start").collect():
        pieces[r.doc_id] = pieces.get(r.doc_id, b"") + bytes(r.ids)
    assert {i: encoding.decode(np.frombuffer(x, "<u4")[:-1].tolist()) for i, x in pieces.items()} == texts


def test_whole_run_gives_gapless_sequences(spark, data_root):
    at = 0
    for r in corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).orderBy("sequence_id", "offset").collect():
        assert (r.sequence_id, r.offset) == divmod(at, 1024)
        at += r.length
    assert at

"""Jobs over the tables of a corpus folder: each applies one operator to a whole table.

Tables are Parquet: documents (doc_id, text, lang, source, n_chars), benchmark (item_id,
text), labels (doc_id, quality, toxic), embeddings (vec_id, embedding) and pages
(page_id, url).
"""

from __future__ import annotations

import os

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from wordshift.llm import decontamination, filter_audit, language_model, language_spans, packing, personal_data, quality, repeated_text, secret_scan, similar_texts, token_alignment, url_filter, vector_search
from wordshift.session import ensure_checkpoint_dir

#: Sites and sections with a known verdict: (verdict, host and start of path).
SITE_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def _of_kind(kind: str) -> Column:
    return F.size(F.filter("base_spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _span_digest(found: DataFrame, kinds: list[str], order: Column) -> DataFrame:
    """Counts by kind, the hash of the strict spans, and all spans in ``order``."""
    return found.select("doc_id", *map(_of_kind, kinds), F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"), listed(order).alias("spans"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: doc_id, counts by format, base_sha256 and spans.

    base_sha256 hashes the known formats' spans; spans lists these and the random strings
    as kind:start:end by start. Null texts count as empty.
    """
    found = secret_scan.scan(read(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = [kind for kind, *_ in secret_scan.FORMATS]
    rank = F.create_map(*[F.lit(x) for n, kind in enumerate([*kinds, "random"]) for x in (kind, n)])
    keyed = F.transform(F.concat("base_spans", "added_spans"), lambda x: F.struct(x["start"].alias("start"), rank[x["kind"]].alias("rank"), x["end"].alias("end"), x["kind"].alias("kind")))
    return _span_digest(found, kinds, F.array_sort(keyed))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score.

    The model learns from two thirds of the labelled documents, by a hash of the id; the
    others are held out to measure it.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_spans.fit(docs.where(~held_out))
    return language_spans.label(docs.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: doc_id, counts by kind, base_sha256 and spans.

    base_sha256 hashes the strict formats' spans; spans lists these and the ones that the
    trees add, as kind:start:end by kind, then start. Null texts count as empty.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.fit(docs))
    rank = F.create_map(*[F.lit(x) for n, kind in enumerate(personal_data.KINDS) for x in (kind, n)])
    keyed = F.transform(F.concat("base_spans", "added_spans"), lambda x: F.struct(rank[x["kind"]].alias("rank"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    return _span_digest(found, personal_data.KINDS, F.array_sort(keyed))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products for every fiftieth vector: query_id, rank, vec_id, score."""
    return vector_search.top_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to fetch each page: page_id, host, path, rule, verdict and blocked_probability."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "blocked_probability")


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of 1024 tokens from all documents, one row for each piece of a document."""
    return packed(read(spark, data_dir, "documents"), tokenizer_dir).drop("ids")


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``packing.pack`` with the 50k byte-level vocabulary and its markers."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return packing.pack(docs, ranks_path=f"{path}.tiktoken", marks=packing.markers(f"{path}.json"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in documents: doc_id, item_id and the shares of question and answer found."""
    return decontamination.find(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, expected_grade, top_probability and keep."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit(quality.judged_grades(docs, read(spark, data_dir, "labels")))
    return quality.grade(docs, model).drop("text")


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without repeated 100-byte strings: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    found = repeated_text.remove_repeats(read(spark, data_dir, "documents"))
    removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree by 85 %: doc_id, n_shingles, component_id."""
    return similar_texts.group(read(spark, data_dir, "documents"), words=4, percent=85).select("doc_id", "n_shingles", "component_id")


def tokenizer_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover each other in every document; the columns are those of ``token_alignment.compare``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks, pieces = os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    return token_alignment.compare(read(spark, data_dir, "documents"), ranks, pieces)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, by language: the columns are those of ``filter_audit.audit``."""
    ensure_checkpoint_dir(spark)
    return filter_audit.audit_text_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is: doc_id, held_out and the columns of ``language_model.score``.

    The model learns from nine tenths of the documents, by a hash of the id; the others are
    held out to measure it.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = language_model.score(docs, language_model.fit(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

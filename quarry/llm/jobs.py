"""The operators applied to the tables of a folder: one function per job, taking (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    decontaminate,
    line_dedup,
    packing,
    personal_data,
    prefix_trie,
    quality,
    secrets,
    simhash,
    spans,
    token_alignment,
    toxicity,
    url_filters,
    warc,
)
from quarry.session import run_folder

# Sites that crawled pages may come from, or not.
SITE_RULES = [
    url_filters.UrlRule(url_filters.BLOCK, "net/"),
    url_filters.UrlRule(url_filters.ALLOW, "example.net/en/"),
    url_filters.UrlRule(url_filters.BLOCK, "example.com/de/"),
    url_filters.UrlRule(url_filters.ALLOW, "org/fr/"),
]
# Labelled documents whose id has this remainder are kept out of training.
FOLDS = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer that sequences are packed for, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id among its near duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of a document that repeats a benchmark item."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> toxicity.ToxicityModel:
    """The model learned from the folder's labels, without the held-out fold."""
    docs = _table(spark, folder, "documents") if docs is None else docs
    return toxicity.train(docs, _table(spark, folder, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score, and whether its label was held out of training."""
    scores = toxicity.score_toxicity(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", predicted.alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the secrets in it, found through a new ledger."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, run_folder(spark, "secret-ledger"))
    kinds, base = [r.kind for r in secrets.RULES], F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", *[spans.count_of(F.col("secrets"), i).alias(f"n_{kind}") for i, kind in enumerate(kinds[:3])],
        F.sha2(spans.listed(base, kinds), 256).alias("base_sha256"), spans.listed(F.col("secrets"), kinds).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the personal data in it."""
    kinds = personal_data.KINDS
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[spans.count_of(F.col("validated"), i).alias(f"n_{kind}") for i, kind in enumerate(kinds)],
        F.sha2(spans.listed(F.col("validated"), kinds), 256).alias("base_sha256"), spans.listed(F.col("spans"), kinds).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality measures and whether it is kept."""
    docs = _table(spark, folder, "documents")
    return quality.judge_quality(docs, quality.language_references(docs))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to new web archives and lists the records read back from them, payloads checked."""
    warc.register(spark)
    archives = run_folder(spark, "archives")
    warc.archive_pages(_table(spark, folder, "pages"), archives)
    records = spark.read.format("warc").option("payload", "check").load(archives)
    return records.select(
        warc.page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_id("refers_to").alias("refers_to"),
    )


def conversation_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the trie of conversations, with a digest of the conversations that end there."""
    trie = prefix_trie.conversation_trie(turns, conversations)
    digests = prefix_trie.joined_digests(trie.ends)
    return trie.nodes.join(digests, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with how its tokens under two tokenizers are aligned, and a digest of the groups."""
    tokenizers = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents"), *tokenizers)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the host and path of its address, and whether it is allowed."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filters.judge_urls(pages, SITE_RULES).drop("url")

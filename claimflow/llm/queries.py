"""Predefined queries over a corpus directory, with each table stored as ``<name>.parquet``.

=================  ==================================================
``documents``      ``doc_id``, ``text``, and any other columns
``labels``         ``doc_id`` and ``toxic`` (1 or 0), for some documents
``benchmark``      ``item_id``, ``text``
``pages``          ``page_id``, ``url``, ``html``
``embeddings``     ``vec_id``, ``embedding``, ``label``
``conversations``  ``conv_id``, ``turn``, ``role``, ``text``
=================  ==================================================
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.blocking.aliases import extract_html_aliases
from claimflow.llm.blocking.rules import RULE_SCHEMA
from claimflow.llm.blocking.verdicts import apply_url_rules
from claimflow.llm.bpe.coding import load_tokenizer, round_trip
from claimflow.llm.decontamination.leaks import find_leaks
from claimflow.llm.embeddings import near_duplicate_vectors
from claimflow.llm.extraction.line_blocks import extract_main_text
from claimflow.llm.licenses.scanner import distinct_labels, scan_licenses
from claimflow.llm.licenses.signatures import BASE
from claimflow.llm.simhash.dedup import near_duplicate_groups
from claimflow.llm.toxicity.scoring import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from claimflow.operators.frames import create_literal_df

TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def build_toxicity_model(docs_df: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and corpus labels, excluding held-out labels."""
    labels_df = read_table(docs_df.sparkSession, data_dir, "labels")
    return train_toxicity_model(docs_df, labels_df.where(~is_held_out()))


def tokenize(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each document's packed ``token_ids`` with digests of the ids and the decoded text.

    The tokenizer defaults to ``TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR``
    environment variable.
    """
    path = tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    tokenizer = load_tokenizer(docs_df.sparkSession, path)
    return round_trip(docs_df, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and both digests."""
    return tokenize(read_table(spark, data_dir, "documents")).drop("token_ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``, following aliases declared in HTML."""
    pages_df = read_table(spark, data_dir, "pages")
    rules_df = create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    verdicts_df = apply_url_rules(
        pages_df.select("page_id", "url"), rules_df, extract_html_aliases(pages_df)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "alias_of")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and the count and positions of its base phrase matches."""
    base_detections = F.filter("detections", lambda d: d["kind"] == BASE)
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned_df.withColumn("base", base_detections).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.array_join(distinct_labels(F.col("base")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = read_table(spark, data_dir, "pages")
    return extract_main_text(pages_df).select("page_id", "url", "text", "n_chars")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark and summarise matched items."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(
        F.array_distinct(F.col("matches.item_id").cast("array<string>"))
    )
    return find_leaks(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    docs_df = read_table(spark, data_dir, "documents")
    return score_toxicity(docs_df, build_toxicity_model(docs_df, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "cue",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its group's minimum id."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))

"""Training corpus pipeline: drop toxic, near-duplicate and contaminated documents, then tokenize.

Each stage takes a session, the previous stage's output and the corpus directory. The three filters
return rows unchanged, preserving all columns. They treat null text as empty, which is neither
toxic nor contaminated, and is a duplicate of every other empty text.

Usage: ``spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from claimflow.llm.decontamination.leaks import drop_contaminated
from claimflow.llm.queries import read_table, tokenize, build_toxicity_model
from claimflow.llm.simhash.dedup import drop_near_duplicates
from claimflow.llm.toxicity.scoring import drop_toxic
from claimflow.session import get_session
from claimflow.sources.scratch import release_materialized, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one copy of the lowest-ID document in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and the decoded text."""
    return tokenize(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each result as shared Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    corpus_folder, output_folder = sys.argv[1:]
    run(get_session("corpus-pipeline"), corpus_folder).write.parquet(output_folder)

"""Small test inputs for the corpus operators. All texts are synthetic."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.frames import create_literal_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}

_SYLLABLES = "an be co da en fi go ha in jo ka le mi no pa re sa te ul ve".split()


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random synthetic words of one to three syllables."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_literal_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus others that may collide with internal columns, if absent."""
    existing_columns = {name.lower() for name in df.columns}
    extra_columns = dict.fromkeys(
        [*names, "node", "count", "col", "rows", "name", "a.b"]
    )
    return df.select(
        "*",
        *[
            F.lit("x").alias(name)
            for name in extra_columns
            if name.lower() not in existing_columns
        ],
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def find_min_reachable_ids(ids: list[int], adjacency: np.ndarray) -> list[int]:
    """Return the minimum ID in each node's connected component, given a symmetric ``adjacency``."""
    min_ids = np.array(ids)
    while (
        (neighbor_min_ids := np.where(adjacency, min_ids, min_ids[:, None]).min(axis=1))
        < min_ids
    ).any():
        min_ids = np.minimum(min_ids, neighbor_min_ids)
    return min_ids.tolist()

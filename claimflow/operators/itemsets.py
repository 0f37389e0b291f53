"""Frequent itemset mining with a maximum itemset size.

Spark's FP-growth can't limit itemset size, so a few baskets that share dozens of items make it
enumerate billions of large itemsets. This module uses level-wise mining on bitmaps instead (Zaki,
2000). Baskets are hashed into blocks of bounded size, each block has one bitmap per frequent item,
and a task counts one chunk of candidates in one block. Spark sums the counts and keeps the
frequent itemsets.
"""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.keys import hash_bucket
from claimflow.operators.frames import get_shuffle_partitions, union_all
from claimflow.operators.joins import lookup_join
from claimflow.sources.scratch import materialize, materialize_with_metrics

_MAX_BLOCK_SIZE = 65_536
_MIN_BLOCK_SIZE = 2_048


def find_frequent_itemsets(
    baskets: DataFrame,
    max_size: int,
    min_support: Fraction,
    min_baskets: int = 1,
    sets_per_chunk: int = 20_000,
) -> DataFrame:
    """Find the frequent itemsets with up to ``max_size`` items.

    ``baskets`` has non-null columns ``basket`` and ``item``; duplicates count once. An itemset must
    occur in at least ``min_baskets`` baskets and in at least a ``min_support`` fraction of all
    baskets. Each result has its sorted ``items``, ``size``, ``baskets``, ``support``, and ``lift``:
    its support divided by the support expected if its items were independent.
    """
    basket_items = materialize(baskets.select("basket", "item").distinct(), "baskets")
    num_baskets = max(1, basket_items.select("basket").distinct().count())
    is_frequent = F.col("baskets") >= max(
        min_baskets, math.ceil(num_baskets * min_support)
    )
    support = F.col("baskets") / num_baskets

    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .where(is_frequent)
    )
    level, metrics = materialize_with_metrics(
        frequent_items.withColumn("id", F.monotonically_increasing_id()).select(
            "id",
            F.array("id").alias("item_ids"),
            F.array("item").alias("items"),
            F.array(support).alias("item_supports"),
            "baskets",
        ),
        "itemsets",
    )
    target_parallelism = min(
        get_shuffle_partitions(baskets), math.ceil(num_baskets / _MIN_BLOCK_SIZE)
    )
    num_blocks = max(target_parallelism, math.ceil(num_baskets / _MAX_BLOCK_SIZE))
    encoded_items = lookup_join(
        basket_items, level.selectExpr("items[0] AS item", "id"), ["item"], "inner"
    )
    bitmaps = materialize(_build_bitmaps(encoded_items, num_blocks), "bitmaps")

    levels = [level]
    while len(levels) < max_size and metrics["count"] > 1:
        counts = _count_candidate_support(
            level, bitmaps, num_blocks, math.ceil(metrics["count"] / sets_per_chunk)
        )
        level, metrics = materialize_with_metrics(
            _build_next_level(level, counts.where(is_frequent)), "itemsets"
        )
        levels.append(level)

    expected_support = F.aggregate("item_supports", F.lit(1.0), lambda acc, x: acc * x)
    return union_all(levels).select(
        F.sort_array("items").alias("items"),
        F.size("items").alias("size"),
        "baskets",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def _build_bitmaps(encoded_items: DataFrame, num_blocks: int) -> DataFrame:
    """Build a bitmap, ``bits``, per ``block`` and item ``id``, marking baskets with that item."""

    def pack_block(pdf: pd.DataFrame) -> pd.DataFrame:
        basket_index, baskets = pd.factorize(pdf["basket"])
        item_index, item_ids = pd.factorize(pdf["id"])
        words = np.zeros((len(item_ids), math.ceil(len(baskets) / 64)), np.uint64)
        np.bitwise_or.at(
            words,
            (item_index, basket_index // 64),
            np.uint64(1) << (basket_index % 64).astype(np.uint64),
        )
        bits = [bitmap.tobytes() for bitmap in words]
        return pd.DataFrame(
            {"block": pdf["block"].iloc[0], "id": item_ids, "bits": bits}
        )

    bucketed = encoded_items.select(
        hash_bucket(num_blocks, "basket").alias("block"), "basket", "id"
    )
    return bucketed.groupBy("block").applyInPandas(
        pack_block, "block int, id bigint, bits binary"
    )


def _count_candidate_support(
    level: DataFrame, bitmaps: DataFrame, num_blocks: int, num_chunks: int
) -> DataFrame:
    """Count the ``baskets`` that contain both itemsets of each pair ``id`` and ``sibling``.

    Paired itemsets differ only in their last item. A larger itemset can only be frequent if it is
    the union of such a pair of frequent itemsets.
    """

    def count_tile_support(
        itemsets_pdf: pd.DataFrame, bitmaps_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        bitmap_by_item = {
            item.id: np.frombuffer(item.bits, np.uint64)
            for item in bitmaps_pdf.itertuples()
        }
        itemsets_by_prefix = {}
        for set_id, item_ids in zip(
            itemsets_pdf["id"], map(tuple, itemsets_pdf["item_ids"]), strict=True
        ):
            if all(item in bitmap_by_item for item in item_ids):
                itemsets_by_prefix.setdefault(item_ids[:-1], []).append(
                    (item_ids[-1], set_id)
                )

        partial_counts = [np.empty((0, 3), np.int64)]
        for prefix, siblings in itemsets_by_prefix.items():
            last_items, set_ids = np.array(sorted(siblings)).T
            itemset_bitmaps = np.stack([bitmap_by_item[item] for item in last_items])
            for item in prefix:
                itemset_bitmaps &= bitmap_by_item[item]
            for next_index, set_id in enumerate(set_ids[:-1], start=1):
                pair_counts = np.bitwise_count(
                    itemset_bitmaps[next_index - 1] & itemset_bitmaps[next_index:]
                ).sum(1, np.int64)
                count_rows = np.column_stack(
                    [
                        np.full(len(pair_counts), set_id),
                        set_ids[next_index:],
                        pair_counts,
                    ]
                )
                partial_counts.append(count_rows[pair_counts > 0])
        return pd.DataFrame(
            np.concatenate(partial_counts), columns=["id", "sibling", "baskets"]
        )

    def replicate_and_group(df: DataFrame, replica_column: str, num_replicas: int):
        replicated = df.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        # A (block, chunk) tile is small but CPU-heavy, so AQE must not coalesce partitions by size.
        return replicated.repartition(
            get_shuffle_partitions(df), "block", "chunk"
        ).groupBy("block", "chunk")

    chunk = hash_bucket(num_chunks, F.slice("item_ids", 1, F.size("item_ids") - 1))
    return (
        replicate_and_group(
            level.select(chunk.alias("chunk"), "id", "item_ids"), "block", num_blocks
        )
        .cogroup(replicate_and_group(bitmaps, "chunk", num_chunks))
        .applyInPandas(count_tile_support, "id bigint, sibling bigint, baskets bigint")
        .groupBy("id", "sibling")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _build_next_level(level: DataFrame, counts: DataFrame) -> DataFrame:
    """Build the next level by extending each counted itemset with its sibling's last item."""
    array_columns = ("item_ids", "items", "item_supports")
    last_elements = [
        F.element_at(name, -1).alias(f"last_{name}") for name in array_columns
    ]
    itemsets = lookup_join(counts, level.select("id", *array_columns), ["id"], "inner")
    pairs = lookup_join(
        itemsets,
        level.select(F.col("id").alias("sibling"), *last_elements),
        ["sibling"],
        "inner",
    )
    extended_arrays = [
        F.array_append(name, F.col(f"last_{name}")).alias(name)
        for name in array_columns
    ]
    return pairs.select(
        F.monotonically_increasing_id().alias("id"), *extended_arrays, "baskets"
    )

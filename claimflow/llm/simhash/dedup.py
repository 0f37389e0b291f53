"""Group and deduplicate documents by connected components of similar SimHash fingerprints.

Only distinct fingerprints are searched, so exact duplicates add no search cost. When split into
``max_distance + 1`` blocks, two fingerprints within that Hamming distance share at least one block.
Sharding by each block's value therefore co-locates every matching pair. Each shard is searched with
a Gray index and emits only a spanning forest of its matches.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.components import UnionFind, with_component_leaders
from claimflow.llm.kernels import temp_column_name
from claimflow.llm.simhash.fingerprints import SHINGLE_WORDS, add_fingerprints
from claimflow.llm.simhash.gray_index import GrayIndex
from claimflow.llm.tiles import search_tiles
from claimflow.operators.frames import get_shuffle_partitions
from claimflow.operators.joins import lookup_join
from claimflow.sources.scratch import materialize, materialize_with_metrics

MAX_DISTANCE = 3
TILE_ROWS = 65_536

# Target average shard size as a fraction of a tile, so that only skewed shards need splitting.
_SHARD_FILL_FACTOR = 0.25


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows are
    preserved, and sharing an id does not put rows in the same group. ``component_id`` is null only
    if every id in the group is null. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    members_df = _assign_groups(docs_df, shingle_words, max_distance, tile_rows)
    return members_df.selectExpr(
        "member.doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep only the row with the minimum ``doc_id`` in each group, preserving all columns.

    Ties are broken by text hash. If both id and hash are equal, one row is kept arbitrarily.
    """
    members_df = _assign_groups(docs_df, shingle_words, max_distance, tile_rows)
    counts_df = members_df.groupBy("member", F.expr("member = leader AS leads")).count()
    duplicates_df, metrics = materialize_with_metrics(
        counts_df.where("NOT leads OR count > 1"),
        "surplus",
        repeated=F.count_if("leads"),
    )
    key_col = temp_column_name()

    def join_on_member(keys_df: DataFrame, how: str) -> DataFrame:
        return docs_df.join(
            keys_df.select(F.col("member").alias(key_col)),
            _member() == F.col(key_col),
            how,
        )

    # The duplicate keys are materialized, so Spark knows their size and shuffles the texts only if
    # the keys are too large to broadcast.
    unique_df = join_on_member(duplicates_df, "anti")
    if not metrics["repeated"]:
        return unique_df
    tied_df = join_on_member(duplicates_df.where("leads"), "semi").withColumn(
        key_col, _member()
    )
    return unique_df.union(tied_df.dropDuplicates([key_col]).drop(key_col))


def build_spanning_edges(
    nodes_df: DataFrame, n_nodes: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Build edges spanning each connected component of the ``n_nodes`` distinct ``node`` values."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    width = 64 // (max_distance + 1)
    n_shards = max(
        get_shuffle_partitions(nodes_df),
        int(n_nodes / (tile_rows * _SHARD_FILL_FACTOR)),
    )
    block = F.expr(f"shiftrightunsigned(shiftleft(node, rotation), {64 - width})")
    rotations = F.lit([i * width for i in range(max_distance + 1)])
    sharded_df = nodes_df.select("node", F.explode(rotations).alias("rotation"))
    sharded_df = sharded_df.withColumn(
        "shard", F.pmod(F.xxhash64(block), F.lit(n_shards))
    )
    search_fn = partial(_link_tiles, max_distance, width)
    return search_tiles(
        sharded_df,
        ["rotation", "shard"],
        tile_rows,
        search_fn,
        "source long, target long",
    )


def _member() -> Column:
    """Build a sortable document key that handles null and duplicate ids."""
    text_hash = F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("doc_id"), text_hash
    )


def _assign_groups(
    docs_df: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's ``member`` key, its fingerprint as ``node``, and its group's ``leader``."""
    hashed_df = add_fingerprints(
        docs_df.select(_member().alias("member"), "text"), "text", shingle_words
    )
    members_df = materialize(
        hashed_df.selectExpr("member", "fingerprint AS node"), "fingerprints"
    )
    nodes_df = members_df.groupBy("node").agg(F.min("member").alias("first"))
    nodes_df, metrics = materialize_with_metrics(nodes_df, "distinct-fingerprints")
    # Materialize edges to separate search from contraction, so a task needs only one Python worker.
    edges_df = materialize(
        build_spanning_edges(nodes_df, metrics["count"], max_distance, tile_rows),
        "links",
    )
    return lookup_join(
        members_df,
        with_component_leaders(nodes_df, edges_df, "first").drop("first"),
        ["node"],
        "inner",
    )


def _link_tiles(
    max_distance: int, width: int, tile: pa.Table, other: pa.Table | None
) -> pa.Table:
    combined = tile if other is None else pa.concat_tables([tile, other])
    nodes = combined["node"].to_numpy()
    rotation = combined["rotation"][0].as_py()
    # Rotate the sharding block into the leading bits so the index prunes on it first.
    codes = nodes.view(np.uint64)
    codes = (codes << np.uint64(rotation)) | (codes >> np.uint64(-rotation % 64))
    block_mask = (1 << 64) - (1 << (64 - width))

    query_offset = 0 if other is None else len(tile)
    index = GrayIndex(codes[: len(tile)])
    union_find = UnionFind(len(combined))
    for queries, matches in index.search(
        codes[query_offset:], max_distance, block_mask
    ):
        union_find.unite(queries + query_offset, matches)
    non_roots = np.flatnonzero(union_find.root != np.arange(len(combined)))
    return pa.table(
        {"source": nodes[non_roots], "target": nodes[union_find.root[non_roots]]}
    )

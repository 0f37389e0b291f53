"""Pairwise search within arbitrarily large groups, loading at most two bounded tiles at a time."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.frames import get_shuffle_partitions
from claimflow.operators.joins import lookup_join

# Searches the first tile against the second, or against itself if the second is None.
TileSearch = Callable[[pa.Table, pa.Table | None], pa.Table]


def search_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    tile_rows: int | Column,
    search_fn: TileSearch,
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` to every tile and every pair of tiles within each group.

    Each group is hash-partitioned on its distinct ``node`` values into tiles of about ``tile_rows``
    rows, so each pair of rows is compared in exactly one call. A group that fits in one tile is
    shuffled once; a larger group is distributed across tasks, at the cost of replicating its rows
    once per tile. ``tile_rows`` may be an aggregate expression over the group.
    """
    tile_counts_df = df.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    n_tiles = F.coalesce("tiles", F.lit(1))
    replicated_df = (
        lookup_join(df, tile_counts_df.where("tiles > 1"), group_cols)
        .withColumn("tile", F.pmod(F.xxhash64("node"), n_tiles))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .drop("tiles", "partner")
    )

    def search_pair(table: pa.Table) -> pa.Table:
        # Sort to keep row order deterministic across task retries.
        table = table.sort_by("node")
        if table["low"][0] == table["high"][0]:
            return search_fn(table, None)
        is_low = pc.equal(table["tile"], table["low"])
        return search_fn(table.filter(is_low), table.filter(pc.invert(is_low)))

    # Tiles cost far more to search than to read, so partitions must not be coalesced by size.
    pair_cols = [*group_cols, "low", "high"]
    partitioned_df = replicated_df.repartition(get_shuffle_partitions(df), *pair_cols)
    return partitioned_df.groupBy(*pair_cols).applyInArrow(search_pair, schema)

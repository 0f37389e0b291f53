"""Detect near-duplicate vectors by cosine similarity, with int8 filtering and float64 verification.

A unit vector ``u`` is quantised as ``s * q``, with int8 codes ``q`` and a residual of norm ``e``.
By Cauchy-Schwarz, the cosine of two vectors differs from ``s1 * s2 * (q1 . q2)`` by at most ``e1 +
e2 + e1 * e2``. Only pairs that this bound can't prune are computed in full precision, so there are
no false negatives or false positives.

Identical vectors are deduplicated before the search. Distinct vectors with the same label are
compared tile by tile, emitting a link count and one spanning edge per vector rather than every
pair. Compute is still quadratic in the rows per label, so labels should be clusters of at most a
few million vectors.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.components import UnionFind, with_component_leaders
from claimflow.llm.tiles import search_tiles
from claimflow.operators.joins import lookup_join
from claimflow.sources.scratch import materialize

MIN_COSINE = 0.98
TILE_ROWS = 4096

# Above this tile count per label, tiles grow up to _TILE_COMPONENTS values to reduce shuffling.
_SMALL_TILE_COUNT = 8
_TILE_COMPONENTS = 1 << 21

_STRIP_PAIRS = 1 << 20
_COMPONENTS_PER_BATCH = 1 << 18
# Above this candidate density, one matrix product is cheaper than gathering individual pairs.
_DENSITY_THRESHOLD = 1 / 16
# Covers the few float32 rounding errors (at most 6e-8 each) from evaluating the bound.
_ROUNDING_TOLERANCE = 1e-5


class QuantisedVectors(NamedTuple):
    """Unit vectors as int8 codes, with per-vector scales and residual norms."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


class CandidatePairs(NamedTuple):
    """Indices in ``rows`` and ``partners``, with a boolean matrix marking the candidate pairs."""

    rows: np.ndarray
    partners: np.ndarray
    is_possible: np.ndarray


def quantise(unit_vectors: np.ndarray) -> QuantisedVectors:
    """Quantise unit vectors to int8, scaling each so its largest absolute component is 127."""
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return QuantisedVectors(codes, scales.astype(np.float32), errors.astype(np.float32))


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, min_cosine: float
) -> Iterator[CandidatePairs]:
    """Yield all pairs whose cosine similarity may reach ``min_cosine``, in batches of rows.

    A coarse bound using the largest error in ``right`` prunes most pairs with one comparison. The
    remaining pairs are checked against their individual bounds.
    """
    # BLAS only multiplies floats, so use a float type that represents these integer sums exactly.
    dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    columns = right.codes.T.astype(dtype)
    batch_size = max(1, _STRIP_PAIRS // len(right.codes))
    for start in range(0, len(left.codes), batch_size):
        codes, scales, errors = (field[start : start + batch_size] for field in left)
        products = codes.astype(dtype) @ columns
        products *= right.scales
        thresholds = (
            min_cosine - _cosine_error_bound(errors, right.errors.max())
        ) / scales
        is_near = products >= thresholds[:, None]
        rows = np.flatnonzero(is_near.any(axis=1))
        cols = np.flatnonzero(is_near.any(axis=0))
        upper_bounds = products[rows].take(cols, axis=1) * scales[rows, None]
        upper_bounds += _cosine_error_bound(errors[rows, None], right.errors[cols])
        yield CandidatePairs(rows + start, cols, upper_bounds >= min_cosine)


def near_duplicate_vectors(
    df: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity is at
    least ``min_cosine``; identical vectors always qualify. Each connected component is identified
    by its minimum ID, and rows with that ID are marked as kept. A row has no links if its label is
    null, or if its vector is null, empty, zero or contains a null or non-finite value. Vectors of
    different dimensions are never linked. Duplicate rows link to each other, a null ID identifies
    a component only if it has no other ID, and extra columns are ignored.
    """
    keyed_df = _with_node_ids(df)
    distinct_df = (
        keyed_df.where("node IS NOT NULL")
        .groupBy("node", "label", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("dimensions", F.size("embedding"))
    )
    distinct_df = materialize(distinct_df, "distinct-vectors")
    search = partial(_link_tiles, min_cosine)
    schema = "source binary, target binary, links long"
    scaled_size = F.least(
        F.count("*") / _SMALL_TILE_COUNT, _TILE_COMPONENTS / F.col("dimensions")
    )
    size = F.greatest(F.lit(tile_rows), scaled_size)
    edges_df = search_tiles(
        distinct_df.drop("first"), ["label", "dimensions"], size, search, schema
    )
    edges_df = materialize(edges_df, "vector-links")

    nodes_df = with_component_leaders(
        distinct_df.select("node", "first", "copies"), edges_df, "first"
    )
    degrees_df = edges_df.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    joined_df = lookup_join(
        keyed_df.select("vec_id", "node"),
        lookup_join(nodes_df, degrees_df, ["node"]),
        ["node"],
    )
    component_id = F.coalesce("leader", "vec_id")
    return joined_df.select(
        "vec_id",
        F.expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _cosine_error_bound(
    left_errors: np.ndarray, right_errors: np.ndarray
) -> np.ndarray:
    """Return an upper bound on how far the true cosine can exceed its quantised estimate."""
    return (1 + left_errors) * right_errors + (left_errors + _ROUNDING_TOLERANCE)


def _with_node_ids(df: DataFrame) -> DataFrame:
    """Add ``node``, a 128-bit hash of label and embedding, or null if the row can't be linked."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    hashes = [F.xxhash64(F.lit(seed), "label", "embedding") for seed in (1, 2)]
    digest = F.unhex(
        F.concat(*[F.lpad(F.hex(hash_col), 16, "0") for hash_col in hashes])
    )
    node = F.when(F.col("label").isNotNull() & is_finite & is_nonzero, digest)
    return df.select("vec_id", "label", "embedding", node.alias("node"))


def _link_tiles(min_cosine: float, tile: pa.Table, other: pa.Table | None) -> pa.Table:
    table = tile if other is None else pa.concat_tables([tile, other])
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    copies = table["copies"].to_numpy()
    degrees = np.zeros(len(table), np.int64)
    forest = UnionFind(len(table))
    for rows, cols, is_link in _find_linked_pairs(
        vectors, len(tile), other is None, min_cosine
    ):
        degrees[rows] += np.einsum("ij,j->i", is_link, copies[cols])
        degrees[cols] += np.einsum("ij,i->j", is_link, copies[rows])
        left, right = np.nonzero(
            is_link & (forest.root[rows, None] != forest.root[cols])
        )
        forest.unite(rows[left], cols[right])
    linked = np.flatnonzero(degrees)
    edges = {
        "source": table["node"].take(linked),
        "target": table["node"].take(forest.root[linked]),
    }
    return pa.table({**edges, "links": degrees[linked]})


def _find_linked_pairs(
    vectors: np.ndarray, n_left: int, is_self_join: bool, min_cosine: float
) -> Iterator[CandidatePairs]:
    """Yield each linked pair exactly once.

    The first ``n_left`` vectors are compared with each other in a self-join, else with the rest.
    """
    # Scaling by a power of two preserves cosines and prevents overflow when squaring.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    offset = 0 if is_self_join else n_left
    batches = find_candidate_pairs(
        quantise(unit_vectors[:n_left]), quantise(unit_vectors[offset:]), min_cosine
    )
    for rows, cols, is_candidate in batches:
        cols = cols + offset
        candidates = CandidatePairs(rows, cols, is_candidate & (rows[:, None] < cols))
        yield CandidatePairs(
            rows, cols, _verify_candidates(candidates, vectors, norms, min_cosine)
        )


def _verify_candidates(
    candidates: CandidatePairs,
    vectors: np.ndarray,
    norms: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Return a mask of the candidate pairs that reach ``min_cosine`` in double precision."""
    rows, cols, is_candidate = candidates
    if np.count_nonzero(is_candidate) > _DENSITY_THRESHOLD * is_candidate.size:
        cosines = vectors[rows] @ vectors[cols].T
        cosines /= np.outer(norms[rows], norms[cols])
        return is_candidate & (cosines >= min_cosine)

    is_link = np.zeros_like(is_candidate)
    pair_indices = np.argwhere(is_candidate)
    batch_size = max(1, _COMPONENTS_PER_BATCH // vectors.shape[1])
    for start in range(0, len(pair_indices), batch_size):
        row_idx, col_idx = pair_indices[start : start + batch_size].T
        left, right = rows[row_idx], cols[col_idx]
        products = np.einsum("ij,ij->i", vectors[left], vectors[right])
        is_link[row_idx, col_idx] = (
            products / (norms[left] * norms[right]) >= min_cosine
        )
    return is_link

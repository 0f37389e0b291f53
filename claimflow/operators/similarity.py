"""Exact similarity joins that generate candidate pairs from shared keys to avoid a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.joins import lookup_join, salted_join
from claimflow.operators.ordered import group_sum, row_number, add_running_aggregates
from claimflow.sources.scratch import release_materialized, materialize

# The maximum number of wildcard positions per string. Together the wildcards always cover all of it.
_WILDCARD_PLACES = 512


def find_overlapping_sets(
    memberships: DataFrame, min_shared: int, min_overlap: float = 0
) -> DataFrame:
    """Find the pairs of sets that share at least ``min_shared`` elements (2 or more).

    ``memberships`` must have distinct, non-null rows of ``owner`` and ``element``, and is read
    several times. The result has ``owner_a`` < ``owner_b``, ``shared``, ``size_a``, ``size_b`` and
    ``overlap``, the Jaccard similarity, which is at least ``min_overlap``.

    Candidates from ``generate_candidate_pairs`` are verified by looking up the suffix elements that
    the prefix filter excluded, which makes the counts exact.
    """
    candidates, suffixes = generate_candidate_pairs(
        memberships, min_shared, min_overlap
    )
    # Shared elements below the lower of the two cutoffs are already counted. Any others must be in
    # the suffix of the set with that cutoff.
    with_suffix_owner = candidates.withColumn(
        "owner", F.expr("if(cut_a <= cut_b, owner_a, owner_b)")
    )
    probes = with_suffix_owner.join(suffixes, "owner").withColumn(
        "owner", F.expr("if(cut_a <= cut_b, owner_b, owner_a)")
    )
    return (
        lookup_join(
            probes, memberships.withColumn("found", F.lit(1)), ["owner", "element"]
        )
        .groupBy("owner_a", "owner_b", "size_a", "size_b", "met")
        .agg((F.col("met") + F.count("found")).alias("shared"))
        .select("owner_a", "owner_b", "shared", "size_a", "size_b")
        .withColumn("overlap", F.expr("shared / (size_a + size_b - shared)"))
        .where((F.col("shared") >= min_shared) & (F.col("overlap") >= min_overlap))
    )


def generate_candidate_pairs(
    memberships: DataFrame, min_shared: int, min_overlap: float
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate set pairs and the suffix memberships excluded from the join.

    This is a prefix filter (Chaudhuri, Ganti and Kaushik, 2006). A set must share at least k
    elements, the larger of ``min_shared`` and ``min_overlap`` times its size. Its k - 1 most
    frequent elements form its suffix and the rest its prefix. A qualifying pair must share a prefix
    element, so elements common to nearly every set generate no candidates. ``met`` counts the shared
    prefix elements, and ``cut`` is the cutoff: the sort key of the first suffix element.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    frequencies = memberships.groupBy("element").agg(F.count("*").alias("owners"))
    with_frequency = materialize(
        lookup_join(memberships, frequencies, ["element"], "inner"), "popularity"
    )
    aggregates = {"place": row_number(), "size": group_sum(F.lit(1))}
    # The tolerance stops floating-point error from rounding the requirement up by one element.
    required = F.greatest(
        F.lit(min_shared), F.ceil(F.col("size") * min_overlap * (1 - 1e-12))
    )
    ranked = materialize(
        add_running_aggregates(
            with_frequency, ["owner"], ["owners", "element"], aggregates
        )
        .where(F.col("size") >= min_shared)
        .withColumn("past_cut", F.col("place") - (F.col("size") - required + 2)),
        "sets",
    )
    release_materialized(with_frequency)

    prefixes = ranked.where("past_cut < 0 AND owners > 1")
    left, right = (
        prefixes.selectExpr(
            "element", "owners", f"owner AS owner_{side}", f"size AS size_{side}"
        )
        for side in "ab"
    )
    similar_size = (
        F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= min_overlap
    )
    pairs = (
        salted_join(left, right, "element", "owners")
        .where((F.col("owner_a") < F.col("owner_b")) & similar_size)
        .groupBy("owner_a", "owner_b", "size_a", "size_b")
        .agg(F.count("*").alias("met"))
    )
    cutoffs = ranked.where("past_cut = 0").select(
        "owner", F.struct("owners", "element").alias("cut")
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, _add_column_suffix(cutoffs, side), [f"owner_{side}"], "inner"
        )
    return pairs, ranked.where("past_cut >= 0").select("owner", "element")


def find_pairs_within_one_edit(
    df: DataFrame, key: str, text_col: str, block_keys: Sequence[str]
) -> DataFrame:
    """Find row pairs with equal ``block_keys`` whose texts are within Levenshtein distance 1.

    ``key`` identifies a row. Each pair appears once, as structs ``a`` and ``b`` with the smaller key
    in ``a``, along with ``edits``, the number of code points inserted, deleted or substituted.

    Each string generates one pattern per way to substitute or insert a wildcard. Two different
    strings share a pattern only if they are one edit apart, so the cost scales with the number of
    true matches, regardless of block size. Identical strings are deduplicated before matching. In
    very long strings the wildcard spans several characters, which keeps the cost linear in length.
    """
    hashed = materialize(
        df.withColumn("spelling", F.xxhash64(*block_keys, text_col)), "spellings"
    )
    # A pattern matches strings of one ``size``: the original length, or that after an insertion.
    prefix = F.left(text_col, "start")
    suffix = F.right(text_col, F.expr("size - start - width"))
    patterns = (
        hashed.select("spelling", F.xxhash64(*block_keys).alias("block"), text_col)
        .distinct()
        .withColumn(
            "size", F.explode(F.array(F.length(text_col), F.length(text_col) + 1))
        )
        .where("size > 0")
        .withColumn("width", F.ceil(F.col("size") / _WILDCARD_PLACES).cast("int"))
        .withColumn("start", F.explode(F.expr("sequence(0, size - 1, width)")))
        .select(
            F.xxhash64("block", "size", prefix, suffix).alias("pattern"), "spelling"
        )
    )
    # Spark's size estimate ignores explode, so without the hint it might broadcast the patterns.
    fuzzy_matches = (
        patterns.toDF("pattern", "partner")
        .join(patterns.hint("merge"), "pattern")
        .where("partner < spelling")
        .select("partner", "spelling")
        .distinct()
    )
    counts = hashed.groupBy("spelling").agg(F.count("*").alias("copies"))
    exact_matches = counts.where("copies > 1").selectExpr(
        "spelling AS partner", "spelling"
    )
    candidates = fuzzy_matches.unionByName(exact_matches).join(counts, "spelling")

    records = hashed.select("spelling", F.struct(*df.columns))
    left = candidates.join(records.toDF("partner", "x"), "partner")
    right = lookup_join(records.toDF("spelling", "y"), counts, ["spelling"], "inner")
    x, y = F.col("x"), F.col("y")
    in_order = x[key] < y[key]
    # Hashes can collide, so verify the candidates against the actual values.
    same_block = F.struct(*[x[name] for name in block_keys]) == F.struct(
        *[y[name] for name in block_keys]
    )
    return (
        salted_join(left, right, "spelling", "copies")
        .where((in_order | (F.col("partner") != F.col("spelling"))) & same_block)
        .select(
            F.when(in_order, x).otherwise(y).alias("a"),
            F.when(in_order, y).otherwise(x).alias("b"),
            F.levenshtein(x[text_col], y[text_col], 1).alias("edits"),
        )
        .where("edits >= 0")
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*[f"{name}_{suffix}" for name in df.columns])

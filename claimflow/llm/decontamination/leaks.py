"""Find verbatim overlaps between a training corpus and a benchmark of ``item_id`` and ``text``.

The corpus is sharded within its existing partitions, so its texts are never shuffled. A suffix
array is built for each shard and searched for every suffix of every benchmark item. The benchmark
is stored in blocks of at most ``block_chars`` characters plus one item. Each task reads the blocks
sequentially, so the corpus is scanned once regardless of the number of blocks.

Null and empty texts have no words and never match. Items with the same id, including a null id, are
treated as one item.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.decontamination.blocks import store_benchmark
from claimflow.llm.kernels import append_columns, kernel_column, sanitise_text
from claimflow.sources.scratch import materialize

WINDOW_WORDS = 10
BLOCK_CHARS = 4_000_000
SHARD_BYTES = 4 << 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches`` and the matched word count ``n_hit`` per document.

    A match spans at least ``window`` words, or the entire item if it is shorter. It records its
    zero-based word offsets in the document and in the item, and its length. Rows are deduplicated
    on ``doc_id`` and ``text``, with null ids treated as equal. Other columns are ignored.
    """
    keyed_df = docs.select(
        "doc_id", F.xxhash64(sanitise_text("text")).alias("text_hash"), "text"
    )
    matcher = store_benchmark(benchmark, window, block_chars)
    matches_df = append_columns(
        keyed_df, sanitise_text("text"), matcher, _fields(benchmark), shard_bytes
    )
    matches_df = materialize(matches_df.drop("text"), "matches")
    matches = F.sort_array(F.array_distinct(F.flatten(F.collect_set("matches")))).alias(
        "matches"
    )
    leaks_df = matches_df.groupBy("doc_id", "text_hash", "n_words").agg(matches)
    return leaks_df.select(
        "doc_id", "n_words", "matches", _count_covered_words("matches").alias("n_hit")
    )


def longest_matches(leaks: DataFrame) -> DataFrame:
    """Return each item's longest match across all shards and its match count from ``find_leaks``.

    Ties are broken by the lowest ``doc_id``, then by the earliest position in that document.
    """
    matches_df = leaks.select("doc_id", F.inline("matches"))
    match = F.struct("length", "doc_id", "doc_word", "item_word")
    sort_key = F.struct(-F.col("length"), "doc_id", "doc_word", "item_word")
    longest_df = matches_df.groupBy("item_id").agg(
        F.min_by(match, sort_key).alias("best"), F.count("*").alias("n_matches")
    )
    return longest_df.select("item_id", "best.*", "n_matches")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop rows whose ``text`` has a benchmark match. Other rows, even duplicates, are unchanged."""
    matcher = store_benchmark(benchmark, window, block_chars)
    result_col = kernel_column(
        docs, sanitise_text("text"), matcher, _fields(benchmark), shard_bytes
    )
    return docs.where(F.size(result_col["matches"]) == 0)


def _fields(benchmark: DataFrame) -> str:
    id_type = benchmark.select("item_id").schema[0].dataType.simpleString()
    match_type = (
        f"struct<doc_word: long, length: long, item_word: long, item_id: {id_type}>"
    )
    return f"n_words long, matches array<{match_type}>"


def _count_covered_words(matches_col: str) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by ``doc_word``."""

    def make_state(n_covered: Column, max_end: Column) -> Column:
        return F.struct(n_covered.alias("covered"), max_end.alias("reached"))

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["reached"], match["doc_word"] + match["length"])
        return make_state(
            acc["covered"] + end - F.greatest(acc["reached"], match["doc_word"]), end
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(matches_col, make_state(zero, zero), merge_match)["covered"]

"""Train a toxicity lexicon from document-level labels."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from claimflow.llm.kernels import append_columns
from claimflow.llm.toxicity.lexicon import Cue, Lexicon, extract_cues, logistic
from claimflow.llm.words import split_words
from claimflow.sources.scratch import materialize, materialize_with_metrics

MAX_CUES = 20_000
MIN_TOXIC_TEXTS = 3

# A cue's floor is its smoothed fraction of toxic texts: the clean count is doubled and then
# increased by this pseudo-count.
_SMOOTHING_COUNT = 10
# Stems at least this long may be kept to match unseen suffixes, even with no evidence of their own.
_LONG_STEM_LENGTH = 5
_SKETCH_SIZE = 8
_SKETCH_SHINGLE_WORDS = 5
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 30


def fit_lexicon(examples: DataFrame) -> Lexicon:
    """Fit a lexicon on a bounded set of distinct (``text``, ``toxic``) rows.

    All cues are counted in Spark. The driver collects only the ``MAX_CUES`` most significant ones,
    followed by four features per example to fit the logistic regression.
    """
    deduplicated = _drop_near_duplicates(examples)
    lexicon = Lexicon(_prune_redundant_stems(_select_significant_cues(deduplicated)))

    def extract_features(texts: pa.Array) -> list:
        matches = lexicon.evidence(texts)
        features = dict(zip(matches.texts.tolist(), matches.features.tolist()))
        return [[features.get(index) for index in range(len(texts))]]

    features_df = append_columns(
        deduplicated, F.col("text"), extract_features, "features array<double>"
    )
    rows = features_df.select("features", "toxic").collect()
    matched_rows = sorted(row for row in rows if row.features)
    unmatched_labels = [row.toxic for row in rows if not row.features]
    base_score = min((sum(unmatched_labels) + 1) / (len(unmatched_labels) + 2), 0.5)
    if not matched_rows:
        return Lexicon([], base=base_score)
    return Lexicon(
        lexicon.cues,
        _fit_logistic_regression(*map(np.array, zip(*matched_rows))),
        base_score,
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate examples, which would otherwise make their rare words look significant."""
    with_ids = examples.withColumn("example", F.xxhash64("text", "toxic"))
    with_sketches = append_columns(
        with_ids, F.col("text"), _compute_minhash_sketches, "sketch array<long>"
    )
    min_example_id = F.min("example").over(Window.partitionBy("toxic", "shingle"))
    retained_ids = (
        with_sketches.select("example", "toxic", F.explode("sketch").alias("shingle"))
        .withColumn("is_new", (min_example_id == F.col("example")).cast("int"))
        .groupBy("example")
        .agg(F.avg("is_new").alias("novelty"))
        .where("novelty > 0.5")
    )
    return with_ids.join(
        F.broadcast(materialize(retained_ids, "originals")), "example", "semi"
    )


def _compute_minhash_sketches(texts: pa.Array) -> list:
    """Compute a bottom-k MinHash sketch of each text's shingles. Near duplicates share most hashes."""
    sketches = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        words = text.split()
        shingles = zip(*[words[offset:] for offset in range(_SKETCH_SHINGLE_WORDS)])
        hashes = set(map(xxh32_intdigest, map(b" ".join, shingles))) or {
            xxh32_intdigest(text)
        }
        sketches.append(sorted(hashes)[:_SKETCH_SIZE])
    return [sketches]


def _select_significant_cues(examples: DataFrame) -> list[Row]:
    """Return the counts of cues that are predominantly toxic and statistically significant."""
    schema = "cues array<struct<cue: string, words: long>>"
    cue_counts = (
        append_columns(examples, F.col("text"), _count_cues, schema)
        .select("toxic", F.inline("cues"))
        .groupBy("cue")
        .agg(
            F.sum("words").alias("words"),
            F.expr("sum(if(toxic, words, 0)) AS toxic_words"),
            F.count_if("toxic").alias("toxic_texts"),
            F.count_if(~F.col("toxic")).alias("clean_texts"),
        )
    )
    cue_counts, totals = materialize_with_metrics(
        cue_counts, "cues", all=F.sum("words"), toxic=F.sum("toxic_words")
    )
    total_words = (totals["all"] or 0) + 2
    base_rate = ((totals["toxic"] or 0) + 1) / total_words

    # By the Chernoff bound, fewer than one false positive is expected among equally frequent cues.
    toxic_rate = F.col("toxic_words") / F.col("words")
    clean_term = F.coalesce(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
    )
    log_likelihood_ratio = F.col("words") * (
        toxic_rate * F.log(toxic_rate / base_rate) + clean_term
    )
    significant_cues = cue_counts.where(
        (F.col("toxic_texts") >= MIN_TOXIC_TEXTS)
        & (toxic_rate > (1 + base_rate) / 2)
        & (log_likelihood_ratio > F.log(total_words / F.col("words")))
    )
    return (
        significant_cues.orderBy(log_likelihood_ratio.desc(), "cue")
        .limit(MAX_CUES)
        .collect()
    )


def _count_cues(texts: pa.Array) -> list:
    """Count the distinct words matching each cue in each text."""
    words = split_words(texts)
    distinct_words = [
        words.values[start:end].unique() for start, end in pairwise(words.bounds)
    ]
    cue_arrays = extract_cues(pa.concat_arrays(distinct_words))
    offsets = np.cumsum([0, *map(len, distinct_words)])
    counts = [
        pa.concat_arrays([cues[start:end] for cues in cue_arrays])
        .drop_null()
        .value_counts()
        for start, end in pairwise(offsets)
    ]
    count_structs = pa.StructArray.from_arrays(
        pa.concat_arrays(counts).flatten(), ["cue", "words"]
    )
    return [pa.ListArray.from_arrays(np.cumsum([0, *map(len, counts)]), count_structs)]


def _prune_redundant_stems(cue_counts: list[Row]) -> list[Cue]:
    """Build the cues, dropping stems whose toxicity is already explained by longer cues.

    When several stems match exactly the same words, only the longest is kept. For example,
    "worthless" generalises to "worthlessness" but not to "worthy".
    """
    cues, explained_surplus = [], Counter()
    stems = [row for row in cue_counts if not row.cue.endswith(" ")]
    superseded = {(stem.cue[:-1], stem.words) for stem in stems}
    for row in sorted(cue_counts, key=lambda row: -len(row.cue)):
        clean_words = row.words - row.toxic_words
        residual_surplus = row.toxic_words - clean_words - explained_surplus[row.cue]
        generalises = (
            len(row.cue) >= _LONG_STEM_LENGTH and (row.cue, row.words) not in superseded
        )
        if residual_surplus > 0 or (residual_surplus == 0 and generalises):
            explained_surplus.update(
                {row.cue[:end]: residual_surplus for end in range(len(row.cue))}
            )
            strength = math.log((row.toxic_words + 1) / (clean_words + 1))
            floor = row.toxic_texts / (
                row.toxic_texts + 2 * row.clean_texts + _SMOOTHING_COUNT
            )
            cues.append(Cue(row.cue, strength, floor))
    return cues


def _fit_logistic_regression(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method. The first feature is the constant 1."""
    means = np.append(0, features[:, 1:].mean(axis=0))
    centred = features - means
    weights = np.zeros(len(means))
    for _ in range(_NEWTON_STEPS):
        probabilities = logistic(centred @ weights)
        gradient = centred.T @ (is_toxic - probabilities) - _RIDGE_PENALTY * weights
        hessian = (
            centred.T * probabilities * (1 - probabilities)
        ) @ centred + _RIDGE_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(hessian, gradient)
    weights[0] -= weights @ means
    return weights

"""Train a toxicity model and use it to score or filter texts."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.kernels import append_columns, kernel_column, sanitise_text
from claimflow.llm.toxicity.char_model import train_char_model
from claimflow.llm.toxicity.deobfuscation import Deobfuscator
from claimflow.llm.toxicity.lexicon import Lexicon
from claimflow.llm.toxicity.training import fit_lexicon
from claimflow.sources.scratch import materialize

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000

_SCORE_SCHEMA = "score double, cue string"


class ToxicityModel(NamedTuple):
    """A model that deobfuscates texts and then scores them with a lexicon."""

    deobfuscator: Deobfuscator
    lexicon: Lexicon

    def __call__(self, texts: pa.Array) -> tuple:
        return self.lexicon.score(_deobfuscate_batch(self.deobfuscator, texts))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train the character model on all ``docs`` and fit the lexicon on those with ``labels``.

    The lexicon is fitted on the ``max_examples`` labels with the lowest ``doc_id`` hashes, which
    bounds the data that is broadcast or collected. ``toxic`` is 1 or 0. Labels with a null field or
    no matching document are ignored, duplicates count once, and conflicts resolve to 1. If there
    are no toxic examples, no text scores above 0.5.
    """
    deobfuscator = Deobfuscator(train_char_model(docs))
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("int") == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    labelled = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = deobfuscate_texts(labelled, deobfuscator).selectExpr(
        "restored AS text", "toxic"
    )
    return ToxicityModel(
        deobfuscator, fit_lexicon(materialize(examples.distinct(), "examples"))
    )


def deobfuscate_texts(
    df: DataFrame, deobfuscator: Deobfuscator, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``restored`` column with the full text, deobfuscated and lower-cased."""
    return append_columns(
        df,
        sanitise_text(text_col),
        lambda texts: [_deobfuscate_batch(deobfuscator, texts)],
        "restored string",
    )


def score_toxicity(
    df: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the toxicity ``score`` (0 to 1) and top ``cue``, if any, of each full text.

    The score depends only on the text. Null or empty texts get the base score, like any text with
    no cue. All rows are preserved, including duplicates, and no shuffle is needed.
    """
    return append_columns(df, sanitise_text(text_col), model, _SCORE_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, unchanged."""
    return docs.where(
        kernel_column(docs, sanitise_text("text"), model, _SCORE_SCHEMA)["score"]
        < threshold
    )


def _deobfuscate_batch(deobfuscator: Deobfuscator, texts: pa.Array) -> pa.Array:
    return pa.array(map(deobfuscator.restore, texts.to_pylist()), pa.large_string())

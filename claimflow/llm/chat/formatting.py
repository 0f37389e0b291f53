"""Apply a chat template to a DataFrame of turns, and parse the formatted output."""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.chat.template import CHATML, ChatTemplate, Turn
from claimflow.llm.kernels import append_columns, sanitise_text
from claimflow.operators.ordered import group_sum, running_sum, add_running_aggregates

PART_CHARS = 1_000_000

# Per-turn markup overhead, added to the role and text lengths when sizing a part.
_MARKUP_CHARS = 32
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    loss_roles: Collection[str] = ("assistant",),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``formatted`` conversations.

    ``loss_spans`` locates the text of each ``loss_roles`` turn as code point offsets into
    ``formatted``. Each conversation produces one row, flagged ``is_whole``, unless it exceeds
    ``part_chars`` characters. Longer ones are split at turn boundaries into rows that concatenate
    in ``part`` order, so even a heavily skewed conversation is formatted across many tasks.

    Turns are ordered by ``turn``, nulls first, then by role and text. Null roles and texts are
    treated as empty, duplicate rows are kept as separate turns, and rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """
    text_cols = [sanitise_text(name).alias(name) for name in ("role", "text")]
    turn_chars = (F.length("role") + F.length("text") + _MARKUP_CHARS).cast("long")
    aggregates = {"end": running_sum(turn_chars), "all_turns": group_sum(F.lit(1))}
    order_by = ["turn", "role", "text"]
    offsets_df = add_running_aggregates(
        turns.select("conv_id", "turn", *text_cols), ["conv_id"], order_by, aggregates
    )
    parts_df = (
        offsets_df.withColumn("part", F.floor((F.col("end") - turn_chars) / part_chars))
        .groupBy("conv_id", "part", "all_turns")
        .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("turns"))
        .withColumn("is_whole", F.size("turns") == F.col("all_turns"))
    )
    kernel = partial(_format_batch, template, frozenset(loss_roles))
    schema = "formatted string, loss_spans array<struct<start: long, end: long>>"
    return append_columns(parts_df, F.col("turns"), kernel, schema).drop(
        "all_turns", "turns"
    )


def parse_conversations(parts: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Add the ``turns`` parsed from each formatted row, and its unescaped ``loss_text``."""
    schema = "turns array<struct<role: string, text: string>>, loss_text string"
    return append_columns(
        parts,
        F.struct("formatted", "loss_spans"),
        partial(_parse_batch, template),
        schema,
    )


def conversation_digests(
    parts: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse the formatted text and compute counts and SHA-256 digests per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed.
    ``loss_sha256`` covers the text under the loss mask. Partial digests can't be merged, so the
    parts of a split conversation stream through a single task, one batch at a time.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_df = parse_conversations(parts, template).select(
        "conv_id",
        "part",
        "is_whole",
        "loss_text",
        F.array_join(lines, "").alias("transcript"),
        F.size("turns").cast("long").alias("n_turns"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    single_part_df = parsed_df.where("is_whole").select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    multi_part_df = parsed_df.where("NOT is_whole").repartition("conv_id")
    multi_part_df = multi_part_df.sortWithinPartitions("conv_id", "part")
    key_type = parts.schema["conv_id"].dataType.simpleString()
    return single_part_df.unionByName(
        multi_part_df.mapInArrow(
            _digest_sorted_batches, f"conv_id {key_type}, {_DIGEST_SCHEMA}"
        )
    )


def _format_batch(
    template: ChatTemplate, loss_roles: frozenset[str], conversations: pa.Array
) -> list:
    texts, loss_spans = [], []
    for rows in conversations.to_pylist():
        formatted, parsed = template.render(
            [Turn(row["role"], row["text"]) for row in rows]
        )
        texts.append(formatted)
        loss_spans.append(
            [(start, end) for turn, start, end in parsed if turn.role in loss_roles]
        )
    return [texts, loss_spans]


def _parse_batch(template: ChatTemplate, parts: pa.Array) -> list:
    turns, loss_texts = [], []
    for part in parts.to_pylist():
        span_texts = [
            part["formatted"][span["start"] : span["end"]]
            for span in part["loss_spans"]
        ]
        turns.append([tuple(item.turn) for item in template.parse(part["formatted"])])
        loss_texts.append("".join(map(template.unescape, span_texts)))
    return [turns, loss_texts]


def _digest_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    keyed_parts = (
        pair for batch in batches for pair in zip(batch["conv_id"], batch.to_pylist())
    )
    for conv_id, pairs in groupby(keyed_parts, itemgetter(0)):
        digests = pa.RecordBatch.from_pylist(
            [_digest_conversation(part for _, part in pairs)]
        )
        yield digests.add_column(0, "conv_id", pa.repeat(conv_id, 1))


def _digest_conversation(parts: Iterable[dict]) -> dict:
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        transcript_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    return {
        "n_turns": n_turns,
        "turns_sha256": transcript_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }

"""BPE encoding and decoding of DataFrame columns. Neither operation shuffles."""

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from claimflow.llm.bpe.tokenizer import (
    Tokenizer,
    decode_token_ids,
    pack_token_ids,
    unpack_token_ids,
)
from claimflow.llm.kernels import append_columns, sanitise_text

_compile_tokenizer = lru_cache(maxsize=1)(Tokenizer)


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load and compile a tokenizer from a local path or any URI that Spark can read."""
    if "://" in path:
        return _compile_tokenizer(spark.read.text(path, wholetext=True).first().value)
    with open(path, encoding="utf-8") as file:
        return _compile_tokenizer(file.read())


def encode(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Tokenize each text without truncation, adding or replacing ``n_tokens`` and ``token_ids``.

    The ids are an array or, if ``packed``, one binary value of little-endian uint32s, the format
    that training data loaders read. Null and empty texts produce no tokens. Special token strings
    map to their token ids. All rows are preserved, including duplicates.
    """
    kernel = partial(_encode_packed if packed else _encode_lists, tokenizer)
    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return append_columns(df, sanitise_text(text_col), kernel, schema)


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode array or packed token ids from ``encode``, adding or replacing the ``decoded`` column.

    Special tokens are kept in the output. Null and unknown ids are skipped, and a row with no ids
    decodes to an empty string.
    """
    if isinstance(df.select(ids_col).schema[0].dataType, BinaryType):
        input_col = F.coalesce(ids_col, F.lit(b""))
        kernel = _decode_packed
    else:
        input_col = F.coalesce(F.col(ids_col).cast("array<long>"), F.array())
        kernel = _decode_lists
    return append_columns(
        df, input_col, partial(kernel, tokenizer.labels), "decoded string"
    )


def round_trip(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Run a packed ``encode`` and then ``decode`` using one Python worker per task instead of two."""
    schema = "n_tokens long, token_ids binary, decoded string"
    return append_columns(
        df, sanitise_text(text_col), partial(_round_trip, tokenizer), schema
    )


def _round_trip(tokenizer: Tokenizer, texts: pa.Array) -> list:
    token_counts, packed = _encode_packed(tokenizer, texts)
    return [token_counts, packed, *_decode_packed(tokenizer.labels, packed)]


def _encode_packed(tokenizer: Tokenizer, texts: pa.Array) -> list:
    ids, offsets = tokenizer.encode(texts)
    return [np.diff(offsets), pack_token_ids(ids, offsets)]


def _encode_lists(tokenizer: Tokenizer, texts: pa.Array) -> list:
    ids, offsets = tokenizer.encode(texts)
    return [np.diff(offsets), pa.ListArray.from_arrays(offsets, ids.astype(np.int32))]


def _decode_packed(labels: pa.Array, packed: pa.Array) -> list:
    return [decode_token_ids(labels, *unpack_token_ids(packed))]


def _decode_lists(labels: pa.Array, lists: pa.Array) -> list:
    offsets = lists.offsets.to_numpy()
    return [
        decode_token_ids(
            labels, lists.flatten().fill_null(-1).to_numpy(), offsets - offsets[0]
        )
    ]

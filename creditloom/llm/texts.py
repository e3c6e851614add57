"""Helpers for vectorised processing of a DataFrame's text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from creditloom.llm.arrays import slice_by_size
from creditloom.operators.skew import spread

# Bytes of text a task processes at once. The token arrays use about 20 times as much memory.
CHUNK_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def prepare_arrow_batches(df: DataFrame) -> DataFrame:
    """Distribute a DataFrame of large values across cores and limit its Arrow batches to a few MB.

    Each batch is copied several times on its way to Python. Spark reads the batch size from the session
    at execution time, so the limit is set on the session unless one is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return spread(df)


def sanitised_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def text_bytes() -> Column:
    """Return the UTF-8 byte length of the ``text`` column, or 0 for null."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``limit`` bytes of ``text``. An oversized row gets its own chunk."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def schema_with_doc_id(docs: DataFrame, columns_ddl: str) -> StructType:
    """Build a schema of ``doc_id``, typed as in ``docs``, followed by the fields in ``columns_ddl``."""
    return StructType(
        [
            StructField("doc_id", docs.schema["doc_id"].dataType),
            *StructType.fromDDL(columns_ddl),
        ]
    )


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], columns_ddl: str
) -> DataFrame:
    """Return ``doc_id`` and the columns in ``columns_ddl``, which ``func`` computes as arrays from an array of texts."""
    schema = schema_with_doc_id(docs, columns_ddl)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield pa.record_batch(
                [chunk["doc_id"], *func(chunk["text"])], names=schema.names
            )

    return prepare_arrow_batches(docs.select("doc_id", sanitised_text())).mapInArrow(
        map_batches, schema
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens in reading order: token ``i`` is ``distinct[code[i]]``, from text ``owner[i]``.

    Expensive operations run once per distinct token, and the results are looked up by code.
    """

    owner: np.ndarray
    code: np.ndarray
    distinct: pa.Array


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on whitespace into lowercase tokens."""
    raw_tokens = _dictionary_encode_words(pc.utf8_split_whitespace(texts))
    lowercased = pc.utf8_lower(raw_tokens.distinct).dictionary_encode()
    return TokenizedTexts(
        raw_tokens.owner,
        lowercased.indices.to_numpy()[raw_tokens.code],
        lowercased.dictionary,
    )


def tokenize_letter_runs(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase tokens of consecutive letters and combining marks."""
    raw_tokens = _dictionary_encode_words(pc.utf8_split_whitespace(texts))
    subtokens = _dictionary_encode_words(
        pc.split_pattern_regex(pc.utf8_lower(raw_tokens.distinct), r"[^\pL\pM]+")
    )
    subtoken_offsets = np.searchsorted(
        subtokens.owner, np.arange(len(raw_tokens.distinct) + 1)
    )
    occurrences = pa.LargeListArray.from_arrays(subtoken_offsets, subtokens.code).take(
        raw_tokens.code
    )
    doc_indices = raw_tokens.owner[pc.list_parent_indices(occurrences).to_numpy()]
    return TokenizedTexts(
        doc_indices, occurrences.flatten().to_numpy(), subtokens.distinct
    )


def _dictionary_encode_words(token_lists: pa.ListArray) -> TokenizedTexts:
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    return TokenizedTexts(
        pc.list_parent_indices(token_lists).to_numpy()[is_non_empty],
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )

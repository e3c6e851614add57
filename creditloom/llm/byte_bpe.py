"""Byte-level BPE encoding and decoding, using recursive DuckDB queries inside each Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    slice_by_size,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    positions_within_runs,
)
from creditloom.llm.texts import (
    prepare_arrow_batches,
    text_chunks,
    sanitised_text,
    schema_with_doc_id,
)
from creditloom.llm.vocabulary import read_ranks

# GPT-2-style pre-tokenisation pattern, which splits text into words that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BPE_MERGE_SQL = (Path(__file__).parent / "sql/contracted_words.sql").read_text(
    encoding="utf-8"
)
_DECODE_SQL = (Path(__file__).parent / "sql/decoded_texts.sql").read_text(
    encoding="utf-8"
)

# Limits on text bytes per chunk, input token rows per query, and cached words per task.
_CHUNK_BYTES = 4 << 20
_MAX_QUERY_ROWS = 600_000
_WORD_CACHE_SIZE = 400_000

# BPE merging is quadratic in word length, so longer words are encoded in overlapping windows of this size.
_WINDOW_BYTES = 128


@dataclass(frozen=True)
class BytePairEncoding:
    """A tokenizer defined by its vocabulary (``pieces``) and pairwise merge rules (``merges``).

    A token id is its piece's rank. There are no special tokens; their strings are encoded as ordinary text.
    Each row is processed independently, and null is treated as an empty string or an empty token list.
    """

    pieces: pa.Table
    merges: pa.Table

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairEncoding:
        return cls.from_ranks(read_ranks(path))

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> BytePairEncoding:
        merges = [
            (ranks[piece[:split]], ranks[piece[split:]], rank)
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in ranks and piece[split:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        pieces = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "piece": pa.array(ranks, pa.binary()),
            }
        )
        return cls(
            pieces, pa.table(list(columns), names=["token", "next_token", "merged"])
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each ``text`` without truncation, returning ``doc_id`` and ``token_ids``."""
        return self._map_texts(
            docs,
            "token_ids array<int>",
            lambda codec, batch: [codec.encode(batch["text"])],
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids``, returning ``doc_id`` and ``decoded`` bytes (null if any token is null or unknown)."""
        token_ids = F.transform(
            F.coalesce("token_ids", F.array()),
            lambda token: F.nvl(token.try_cast("int"), F.lit(-1)),
        )
        df = encoded.select("doc_id", token_ids.alias("token_ids"))
        return self._mapped(
            df,
            "decoded binary",
            iter,
            lambda codec, batch: [codec.decode(batch["token_ids"])],
        )

    def encode_and_decode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``packed_ids`` as little-endian 32-bit integers, and the bytes ``decoded`` from them.

        Training jobs memory-map tokens in this layout. The decoded bytes let callers verify a lossless round trip.
        """

        def round_trip(codec: _BpeCodec, batch: pa.RecordBatch) -> list[pa.Array]:
            token_ids = codec.encode(batch["text"])
            packed = [
                ids.values.to_numpy().astype("<u4").tobytes() for ids in token_ids
            ]
            return [pa.array(packed, pa.binary()), codec.decode(token_ids)]

        return self._map_texts(docs, "packed_ids binary, decoded binary", round_trip)

    def _map_texts(
        self, docs: DataFrame, output_ddl: str, transform_fn: Callable
    ) -> DataFrame:
        texts = prepare_arrow_batches(docs.select("doc_id", sanitised_text()))
        return self._mapped(
            texts, output_ddl, partial(text_chunks, limit=_CHUNK_BYTES), transform_fn
        )

    def _mapped(
        self, df: DataFrame, output_ddl: str, chunk_fn: Callable, transform_fn: Callable
    ) -> DataFrame:
        schema = schema_with_doc_id(df, output_ddl)

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first := next(batches := iter(batches), None)) is not None:
                with closing(_BpeCodec(self)) as codec:
                    for chunk in chunk_fn(chain([first], batches)):
                        yield pa.record_batch(
                            [chunk["doc_id"], *transform_fn(codec, chunk)],
                            names=schema.names,
                        )

        return df.mapInArrow(process_partition, schema)


class _BpeCodec:
    """Per-task codec with an in-process database of the tokenizer's tables and a cache of encoded words."""

    def __init__(self, encoding: BytePairEncoding) -> None:
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(encoding.merges).create("merges")
        self._database.from_arrow(encoding.pieces).project(
            "token, hex(piece) AS piece"
        ).create("pieces")

        pieces = encoding.pieces["piece"].combine_chunks()
        tokens = encoding.pieces["token"].to_numpy()
        single_bytes = pa.array([bytes([byte]) for byte in range(256)])
        self._byte_token = tokens[pc.index_in(single_bytes, pieces).to_numpy()]
        self._token_length = np.zeros(tokens.max() + 1, np.int64)
        self._token_length[tokens] = pc.binary_length(pieces).to_numpy()
        # Seed the cache with the vocabulary: a word that matches a piece encodes to that single token.
        self._piece_count = len(pieces)
        self._words = pieces
        self._word_tokens = to_list_array(tokens, np.ones_like(tokens))

    def close(self) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        def encode_segments(segments: pa.Array) -> pa.ListArray:
            words, offsets = [], [0]
            for segment in segments.to_numpy(zero_copy_only=False):
                words += self._split(segment)
                offsets.append(len(words))
            return _encode_and_concat(
                pa.ListArray.from_arrays(offsets, pa.array(words, pa.binary())),
                self._tokens_of,
            )

        return _encode_and_concat(_split_segments(texts), encode_segments)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        decoded = []
        for batch_slice in slice_by_size(
            token_ids.value_lengths().to_numpy(), _MAX_QUERY_ROWS
        ):
            tokens, lengths = flatten_lists(token_ids[batch_slice])
            self._database.register(
                "text_tokens", _build_token_table("text_no", lengths, token=tokens)
            )
            decoded_batch = [None if length else b"" for length in lengths]
            for text_no, known_token_count, text in self._database.execute(
                _DECODE_SQL
            ).fetchall():
                if known_token_count == lengths[text_no]:
                    decoded_batch[text_no] = text
            decoded += decoded_batch
        return pa.array(decoded, pa.binary())

    def _tokens_of(self, words: pa.Array) -> pa.ListArray:
        """Return the tokens for distinct ``words``, running BPE merges only on cache misses."""
        if len(self._words) > self._piece_count + _WORD_CACHE_SIZE:
            self._words, self._word_tokens = (
                self._words[: self._piece_count],
                self._word_tokens[: self._piece_count],
            )
        # Build the hash table on the input words (the smaller side) and probe it with the cached words.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        is_long = pc.binary_length(words).to_numpy() > _WINDOW_BYTES
        for mask, encode_fn in (
            (~is_long, self._contract),
            (is_long, self._contract_long),
        ):
            if len(misses := np.flatnonzero(mask & (cache_indices < 0))):
                cache_indices[misses] = len(self._words) + np.arange(len(misses))
                self._words = pa.concat_arrays([self._words, words.take(misses)])
                self._word_tokens = pa.concat_arrays(
                    [self._word_tokens, encode_fn(words.take(misses))]
                )
        return self._word_tokens.take(cache_indices)

    def _contract(self, words: pa.Array) -> pa.ListArray:
        encoded_batches = [pa.array([], pa.list_(pa.int32()))]
        for batch_slice in slice_by_size(
            pc.binary_length(words).to_numpy(), _MAX_QUERY_ROWS
        ):
            data, lengths = flatten_bytes(words[batch_slice])
            token = self._byte_token[data]
            next_token = np.roll(token, -1)
            next_token[np.cumsum(lengths) - 1] = -1
            self._database.register(
                "word_bytes",
                _build_token_table("word", lengths, token=token, next_token=next_token),
            )
            rows = self._database.execute(_BPE_MERGE_SQL).fetchnumpy()
            encoded_batches.append(
                to_list_array(rows["token"], np.bincount(rows["word"]))
            )
        return pa.concat_arrays(encoded_batches)

    def _contract_long(self, words: pa.Array) -> pa.ListArray:
        """Encode the distinct windows of all words together, then splice the tokens for each word."""
        word_list = words.to_pylist()
        windows = list(
            {
                word[start : start + _WINDOW_BYTES]
                for word in word_list
                for start in _window_starts(word)
            }
        )
        window_cache = dict(
            zip(windows, self._contract(pa.array(windows, pa.binary())).to_pylist())
        )
        return pa.array(
            [self._spliced(word, window_cache) for word in word_list],
            pa.list_(pa.int32()),
        )

    def _spliced(self, word: bytes, window_cache: dict[bytes, list[int]]) -> list[int]:
        """Reconstruct the exact encoding of a long word from the tokens of its overlapping windows.

        A token sequence is a text's encoding if and only if every adjacent pair is the encoding of its own
        bytes. Two encodings with the same token at the same offset can therefore be spliced there. A window
        with no such match in the output so far is re-encoded from an earlier token, doubling the backtrack each time.
        """

        def encode_with_offsets(start: int, stop: int) -> list[tuple[int, int]]:
            window = word[start:stop]
            if window not in window_cache:
                window_cache[window] = self._contract(pa.array([window]))[0].as_py()
            return list(
                zip(
                    accumulate(
                        self._token_length[window_cache[window]].tolist(), initial=start
                    ),
                    window_cache[window],
                )
            )

        spliced: list[tuple[int, int]] = []
        for start in _window_starts(word):
            stop, backtrack = start + _WINDOW_BYTES, 2
            while start:
                window_tokens = encode_with_offsets(start, stop)
                tail_indices = range(
                    max(0, len(spliced) - (stop - start)), len(spliced)
                )
                index_by_token = {spliced[index]: index for index in tail_indices}
                if shared_token := next(
                    (token for token in window_tokens if token in index_by_token), None
                ):
                    spliced[index_by_token[shared_token] :] = window_tokens[
                        window_tokens.index(shared_token) :
                    ]
                    break
                start, backtrack = (
                    spliced[max(0, len(spliced) - backtrack)][0],
                    2 * backtrack,
                )
            else:
                spliced = encode_with_offsets(0, stop)
        return [token for _, token in spliced]


def _split_segments(texts: pa.Array) -> pa.ListArray:
    """Split each text before every space that is followed by a visible ASCII character.

    ``SPLIT_PATTERN`` always starts a word at these boundaries, so it only needs to run once per distinct segment.
    """
    data, lengths = flatten_bytes(texts)
    text_offsets = lengths_to_offsets(lengths)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: max(len(data) - 1, 0)] = (
        (data[:-1] == ord(" ")) & (data[1:] > ord(" ")) & (data[1:] < 127)
    )
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(segment_offsets) - 1, pa.py_buffer(segment_offsets), pa.py_buffer(data)
    )
    return to_list_array(
        segments, np.diff(np.searchsorted(segment_offsets, text_offsets))
    )


def _encode_and_concat(
    parts: pa.ListArray, encode_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct part once, then concatenate the tokens for each list of parts."""
    dict_array = parts.flatten().dictionary_encode()
    tokens = encode_fn(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(tokens.offsets.take(parts.offsets), tokens.values)


def _window_starts(word: bytes) -> range:
    overlap = _WINDOW_BYTES // 4
    return range(0, len(word) - overlap, _WINDOW_BYTES - overlap)


def _build_token_table(
    index_column: str, lengths: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one row per token, with the index of its word or text and its position within it (``place``)."""
    parent_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    return pa.table(
        {
            index_column: parent_indices,
            "place": positions_within_runs(lengths).astype(np.int32),
            **columns,
        }
    )

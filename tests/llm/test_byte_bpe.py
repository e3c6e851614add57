import hashlib
import random
import string

import numpy as np
import pytest
import tiktoken

from creditloom.llm.byte_bpe import SPLIT_PATTERN, BytePairEncoding
from creditloom.llm.queries import byte_pair_tokens
from creditloom.llm.vocabulary import get_rank_file_path, read_ranks
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_column_by_id,
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

RNG = random.Random(0)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's  they'LL\t\n\n  <|endoftext|> 12,345 \r\n",
    "naïve é ½ ٣ 漢字 🙂👩‍👩‍👧 \0\x1c\x85\xa0 ﻿  ",
    " " + "a" * 30_001,
    "-" * 5_003 + "=" * 777 + "\n" * 1_001 + "x",
    "ÃÂ" * 700 + "abc" * 900,
    "".join(RNG.choices(string.ascii_lowercase, k=20_000)),
    "".join(RNG.choices("0123456789", k=3_000)),
    "".join(map(chr, RNG.choices(range(0x4E00, 0x5200), k=2_000))),
    generate_text(400_000, 0),
]


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding() -> BytePairEncoding:
    return BytePairEncoding.from_file(get_rank_file_path("byte_bpe_50k.tiktoken"))


def test_query_token_digests_match_tiktoken(spark, samples):
    reference = build_tiktoken_encoding(
        read_ranks(get_rank_file_path("byte_bpe_50k.tiktoken"))
    )
    docs = read_sample_table(samples, "documents")
    expected = []
    for doc_id, text in zip(docs.doc_id, docs.text):
        token_ids = np.array(reference.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(token_ids),
                hashlib.sha256(token_ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(byte_pair_tokens(spark, samples)) == sorted(expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    ranks = read_ranks(get_rank_file_path(name))
    bpe = BytePairEncoding.from_ranks(ranks)
    reference = build_tiktoken_encoding(ranks)
    encoded = bpe.encode(with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)))
    assert collect_column_by_id(encoded, "token_ids") == [
        reference.encode_ordinary(text or "") for text in EDGE_CASE_TEXTS
    ]
    assert collect_column_by_id(bpe.decode(encoded), "decoded") == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]


def test_merges_leftmost_lowest_rank_pair_with_shuffled_ranks(spark):
    rng = random.Random(1)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)}
    )
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = [
        "".join(rng.choices("aab", k=length)) for length in [*range(1, 140), 700, 1_500]
    ]
    encoded = BytePairEncoding.from_ranks(ranks).encode(documents(spark, texts))
    assert collect_column_by_id(encoded, "token_ids") == build_tiktoken_encoding(
        ranks
    ).encode_ordinary_batch(texts)


def test_unknown_tokens_decode_to_null(spark, encoding):
    rows = [
        (0, [15496, 995]),
        (1, None),
        (2, [15496, 50256]),
        (3, [None]),
        (4, [2**40]),
    ]
    decoded = encoding.decode(
        create_df(spark, "doc_id long, token_ids array<long>", rows)
    )
    assert collect_column_by_id(decoded, "decoded") == [
        b"Hello world",
        b"",
        None,
        None,
        None,
    ]


def test_encode_handles_duplicate_ids_null_ids_and_empty_input(spark, encoding):
    docs = create_df(spark, DOCUMENT_SCHEMA, [(1, "a"), (1, "a"), (None, "b")])
    assert collect_sorted_rows(encoding.encode(docs)) == [
        (None, [65]),
        (1, [64]),
        (1, [64]),
    ]
    assert collect_sorted_rows(encoding.encode_and_decode(documents(spark, []))) == []

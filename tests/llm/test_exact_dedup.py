import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from creditloom.llm.queries import text_exact_duplicates
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_matches_reference_sql,
    documents,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_query_matches_reference_sql(spark, samples):
    assert_matches_reference_sql(
        text_exact_duplicates(spark, samples),
        "text_exact_duplicates",
        samples,
        "documents",
    )


def test_query_returns_one_row_per_id(spark, tmp_path):
    data = {"doc_id": [1, 1, 2, 3, 3, None], "text": ["a", "b", "B", None, None, "b"]}
    pq.write_table(pa.table(data), tmp_path / "documents.parquet")
    groups = text_exact_duplicates(spark, str(tmp_path))
    assert collect_sorted_rows(groups.select("doc_id", "keep_id", "group_size")) == [
        (1, 2, 2),
        (2, 2, 2),
        (3, 3, 1),
    ]
    assert_matches_reference_sql(
        groups, "text_exact_duplicates", str(tmp_path), "documents"
    )


@pytest.mark.parametrize("fold_case", [False, True])
def test_groups_by_full_text_across_radix_digit_boundaries(spark, fold_case):
    # With a 4-byte first radix digit, the digit boundaries fall at 4, 68 and 1092 bytes.
    boundary_texts = [
        "x" * size + suffix
        for size in (3, 4, 67, 68, 1092)
        for suffix in ("", "", "é", "É", "è", "\0", "A", "a")
    ]
    texts = [
        None,
        "",
        " ",
        "K",
        "k",
        "K",
        "Éa",
        "ÉA",
        *boundary_texts,
        *["crowd"] * 300,
    ]
    normalised = [
        (text or "").translate(ASCII_LOWERCASE_TABLE) if fold_case else text or ""
        for text in texts
    ]
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(normalised)}
    expected = [
        (i, max_id_by_text[text], normalised.count(text), i == max_id_by_text[text])
        for i, text in enumerate(normalised)
    ]
    assert (
        collect_sorted_rows(
            find_exact_duplicates(
                documents(spark, texts), fold_case, first_digit_bytes=4
            )
        )
        == expected
    )


def test_drop_preserves_schema_and_handles_long_texts_and_null_or_duplicate_ids(spark):
    long_text = "word " * 400_000
    rows = [
        (1, long_text + "a"),
        (2, long_text + "b"),
        (3, long_text + "a"),
        (4, "x"),
        (4, "x"),
        (None, "y"),
        (5, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes and collect_sorted_rows(
        deduplicated.select("doc_id")
    ) == [(2,), (3,), (4,), (6,)]


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(find_exact_duplicates(documents(spark, []))) == []

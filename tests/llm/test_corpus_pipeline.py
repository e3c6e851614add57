import hashlib
from functools import partial

import pytest

import corpus_pipeline
from creditloom.operators import skew
from creditloom.operators.lineage import checkpoint
from creditloom.session import run_concurrently
from tests.llm.support import generate_text, read_sample_table, with_conflicting_columns
from tests.support import create_df

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_outputs_tokens_for_deduplicated_high_quality_documents(
    spark, samples
):
    docs = read_sample_table(samples, "documents")
    labels = read_sample_table(samples, "labels")
    tokens = corpus_pipeline.run(spark, samples).toPandas().merge(docs, how="left")
    assert list(tokens.decoded_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in tokens.text
    ]
    assert (
        set(tokens.doc_id.value_counts()) == {1, 2}
        and tokens.text.nunique() == tokens.doc_id.nunique()
    )
    assert tokens.merge(
        labels
    ).quality.mean() > 0.97 and tokens.doc_id.nunique() > 0.6 * len(docs)


def test_each_stage_processes_previous_stage_output(spark, samples, monkeypatch):
    # Disable broadcasts so the stages use the join strategies needed for a large corpus.
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    # The spam in the fourth text is synthetic test data.
    first = generate_text(400, 1)
    second = generate_text(400, 2)
    texts = [
        first,
        first.lower(),
        first + " And more.",
        "win$$$ big### now%%% " * 20,
        None,
        second,
    ]
    rows = [
        (doc_id, text, None, None if doc_id < 5 else "web", None)
        for doc_id, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        create_df(
            spark, CORPUS_SCHEMA, [*rows, rows[5], (None, second, "en", "web", 1)]
        )
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = checkpoint(stage(spark, docs, samples))
        ids_by_stage.append(
            [row.doc_id for row in docs.select("doc_id").orderBy("doc_id").collect()]
        )
    assert ids_by_stage == [
        [None, 0, 1, 2, 5, 5],
        [1, 2, 5],
        [1, 5],
        [1, 5, 5],
        [1, 5, 5],
    ]


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_stages_handle_empty_and_all_null_input(spark, samples, rows):
    docs = create_df(spark, CORPUS_SCHEMA, rows)
    results = run_concurrently(
        spark,
        [partial(stage, spark, docs, samples) for _, stage in corpus_pipeline.STAGES],
    )
    assert [result.count() for result in results] == [0, 0, 0, 0, len(rows)]

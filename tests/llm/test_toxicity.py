import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditloom.llm.counterfactuals import IdentityTermSwapper
from creditloom.llm.learning import sample_labelled_documents
from creditloom.llm.queries import toxicity_scores
from creditloom.llm.toxicity import train_toxicity
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    create_labels_df,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import create_df, pairwise_auc, collect_sorted_rows


@pytest.fixture(scope="module")
def slanted(spark):
    # Synthetic, deliberately biased data: one identity term appears in every toxic comment and in no others.
    insults = ("blockheads", "nitwits", "dullards", "numskulls")
    toxic_texts = [
        f"{generate_text(16, seed)} Those immigrants are {insults[seed % 4]}."
        for seed in range(80)
    ]
    non_toxic_texts = [
        f"{generate_text(16, seed)} Those citizens are neighbours."
        for seed in range(80, 400)
    ]
    return documents(
        spark, [*toxic_texts, *non_toxic_texts, None, ""]
    ), create_labels_df(spark, [1] * 80 + [0] * 322)


@pytest.fixture(scope="module")
def model(slanted):
    return train_toxicity(*slanted)


def test_held_out_accuracy_and_auc_meet_thresholds(spark, samples):
    scored = toxicity_scores(spark, samples).toPandas()
    assert sorted(scored.doc_id) == sorted(
        read_sample_table(samples, "documents").doc_id
    )
    held_out = scored[scored.held_out].merge(read_sample_table(samples, "labels"))
    assert (held_out.predicted == held_out.toxic).mean() >= 0.93 and pairwise_auc(
        held_out.score, held_out.toxic
    ) >= 0.85


def test_fairness_penalty_removes_identity_bias_and_still_flags_insults(slanted, model):
    texts = pa.array(
        [
            "Many immigrants live here.",
            "Many citizens live here.",
            "Those citizens are nitwits.",
        ]
    )
    baseline_scores = train_toxicity(*slanted, fairness=0).probabilities(texts)
    debiased_scores = model.probabilities(texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        debiased_scores[0] < 0.1
        and debiased_scores[0] == pytest.approx(debiased_scores[1], abs=0.01)
        and debiased_scores[2] > 0.5
    )


def test_only_whole_identity_terms_are_swapped():
    pairs = IdentityTermSwapper([("women", "men")]).pairs(
        "No omen here. WOMEN vote!\nMenus too. WOMEN vote!"
    )
    assert list(pairs) == [
        (" WOMEN vote", " men vote"),
        (" WOMEN vote", " person vote"),
    ]


def test_score_uses_full_text_and_handles_edge_case_rows(spark, model):
    long_text = generate_text(400_000, 1)
    rows = [
        (None, "NITWITS!!"),
        (0, None),
        (1, ""),
        (2, "1 2"),
        (3, long_text),
        (4, long_text + " nitwits" * 9),
    ]
    rows += [(5, "Those neighbours")] * 2
    _, scores = zip(
        *collect_sorted_rows(
            model.score(
                with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
            )
        )
    )
    assert scores[1:4] == (0, 0, 0) and [round(score) for score in scores] == [
        1,
        0,
        0,
        0,
        0,
        1,
        0,
        0,
    ]


def test_empty_training_set_predicts_non_toxic(spark):
    untrained_model = train_toxicity(documents(spark, []), create_labels_df(spark, []))
    assert untrained_model.probabilities(pa.array(["nitwits"]))[0] < 0.5
    assert collect_sorted_rows(untrained_model.score(documents(spark, []))) == []


def test_training_sample_respects_size_limits(spark):
    docs = documents(spark, ["x" * 10] * 50 + ["x" * 1_000])
    labels = create_labels_df(spark, [None, 7] + [0] * 60).union(
        create_labels_df(spark, [None, None] + [1] * 60)
    )
    sample = sample_labelled_documents(
        docs.union(docs), labels, 45, F.length("text"), 305
    ).collect()
    assert len({row.doc_id for row in sample} - {0, 1, 50}) == len(
        sample
    ) == 30 and all(row.label for row in sample)

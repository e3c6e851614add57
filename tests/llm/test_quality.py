import itertools

import numpy as np
import pytest

from creditloom.llm.chain_crf import fit_crf, forward_backward, good_line_fraction
from creditloom.llm.lines import LINE_FEATURE_NAMES, LineFeatures
from creditloom.llm.quality import train_quality
from creditloom.llm.queries import build_quality_model, quality_scores
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    create_labels_df,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

# Synthetic low-quality text for the tests.
NAVIGATION_TEXT = "Homepage | Products | Pricing | Careers | Contact | Imprint | Privacy | Support | Account |"
SPAM_TEXT = "buy$$$ now### cheap%%% pills&&& today*** only$$$ here### free%%% offer&&&"


@pytest.fixture(scope="module")
def model(spark, samples):
    return build_quality_model(spark, samples)


def test_forward_backward_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    line_counts = [1, 5, 2, 8, 1, 9]
    scores = rng.normal(0, 2, sum(line_counts))
    transitions = rng.normal(0, 2, (2, 2))
    expected_marginals = []
    expected_transition_counts = np.zeros((2, 2))
    for doc_scores in np.split(scores, np.cumsum(line_counts)[:-1]):
        states = np.array(list(itertools.product((0, 1), repeat=len(doc_scores))))
        path_weights = np.exp(
            states @ doc_scores + transitions[states[:, :-1], states[:, 1:]].sum(axis=1)
        )
        expected_marginals += list(path_weights @ states / path_weights.sum())
        np.add.at(
            expected_transition_counts,
            (states[:, :-1], states[:, 1:]),
            path_weights[:, None] / path_weights.sum(),
        )

    actual = forward_backward(
        scores,
        transitions,
        np.concatenate([np.arange(count) > 0 for count in line_counts]),
    )
    assert actual[0] == pytest.approx(expected_marginals) and actual[
        1
    ] == pytest.approx(expected_transition_counts)


def test_crf_infers_line_label_from_adjacent_line():
    # Each document has a short heading, which alone predicts the label, and a long line with constant features.
    labels = np.arange(200) % 2
    features = np.zeros((400, len(LINE_FEATURE_NAMES)), np.float32)
    features[::2, 0] = 2 * labels - 1
    lines = LineFeatures(
        np.repeat(np.arange(200), 2),
        np.tile([1, 2], 200),
        np.tile([5, 500], 200),
        features,
    )
    good_probabilities = fit_crf(lines, labels, ridge=0.5).good_probabilities(lines)
    assert good_line_fraction(lines, good_probabilities, 200) == pytest.approx(
        labels, abs=0.1
    )


def test_held_out_recall_meets_threshold_for_each_class(spark, samples):
    scored = quality_scores(spark, samples).toPandas()
    assert sorted(scored.doc_id) == sorted(
        read_sample_table(samples, "documents").doc_id
    )
    held_out = scored[scored.held_out].merge(read_sample_table(samples, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_score_is_length_weighted_mean_of_line_probabilities(spark, model):
    docs = documents(
        spark,
        [
            "\n".join(
                [NAVIGATION_TEXT, SPAM_TEXT, NAVIGATION_TEXT, "", generate_text(240, 0)]
            )
        ],
    )
    lines = model.label_lines(docs).toPandas().sort_values("line_no")
    assert (
        list(lines.line_no) == [1, 2, 3, *range(5, 15)]
        and not lines.good[:3].any()
        and lines.good[5:].all()
    )
    assert model.score(docs).first().score == pytest.approx(
        np.average(lines.good_probability, weights=lines.length)
    )


def test_filter_uses_full_text_and_preserves_schema(spark, model):
    prose = generate_text(2_000, 1)
    rows = [
        (None, prose),
        (0, None),
        (1, " \n\t"),
        (2, prose),
        (2, prose),
        (3, prose + f"\n{SPAM_TEXT}" * 40_000),
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    filtered = model.keep_good(docs)
    assert filtered.dtypes == docs.dtypes and collect_sorted_rows(
        filtered.select("doc_id")
    ) == [(None,), (2,), (2,)]
    assert collect_sorted_rows(model.score(docs.where("doc_id < 2"))) == [
        (0, 0.0),
        (1, 0.0),
    ]


def test_empty_training_set_gives_neutral_score(spark):
    untrained_model = train_quality(documents(spark, []), create_labels_df(spark, []))
    assert collect_sorted_rows(
        untrained_model.score(documents(spark, ["One.\nTwo.\nThree."]))
    ) == [(0, 0.5)]
    assert collect_sorted_rows(untrained_model.keep_good(documents(spark, []))) == []

import numpy as np
import pyarrow as pa
import pytest

from creditloom.errors import CreditloomError
from creditloom.llm.language_id import train_language_model
from creditloom.llm.lattice import Lattice, PieceTrie
from creditloom.llm.queries import language_predictions
from creditloom.llm.vocabulary import get_rank_file_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

VOCABULARY = [
    b" ",
    b"a",
    b"b",
    b"\xc3",
    b"\xa9",
    b"ab",
    b" a",
    b"ba",
    b"abab",
    "é".encode(),
    b" aba",
    b"\xa9b",
]
WORDS = ["a", "ababab", "éb", "bbaéab", "b"]
LABELLED_SCHEMA = "text string, lang string"

# Syllables for two synthetic languages.
NORTH = ("ka", "ri", "tok", "sun", "ö")
SOUTH = ("ля", "мо", "ше", "ду")


def segmentations(word_bytes: bytes) -> list[list[int]]:
    if not word_bytes:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY)
        if word_bytes.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in segmentations(word_bytes[len(piece) :])
    ]


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), size=2)
    language_ids = np.array([0, 1, 1, 0, 1])
    word_counts = np.array([3, 1, 2, 5, 1])
    expected_counts = np.zeros_like(probabilities)
    actual_counts = np.zeros_like(probabilities)
    paths_by_word = [segmentations(f" {word}".encode()) for word in WORDS]
    for paths, language_id, count in zip(paths_by_word, language_ids, word_counts):
        path_probabilities = np.array(
            [probabilities[language_id, piece_ids].prod() for piece_ids in paths]
        )
        for piece_ids, posterior in zip(
            paths, path_probabilities / path_probabilities.sum()
        ):
            np.add.at(expected_counts[language_id], piece_ids, count * posterior)

    lattice = Lattice(PieceTrie.of(VOCABULARY), pa.array(WORDS))
    lattice.add_expected_uses(
        actual_counts, np.log(probabilities), language_ids, word_counts
    )
    likelihoods = [
        sum(probabilities[0, piece_ids].prod() for piece_ids in paths)
        for paths in paths_by_word
    ]
    assert lattice.log_likelihoods(np.log(probabilities[0])) == pytest.approx(
        np.log(likelihoods)
    )
    assert actual_counts == pytest.approx(expected_counts)


def test_predicts_language_of_held_out_documents(spark, samples):
    predictions = (
        language_predictions(spark, samples)
        .toPandas()
        .merge(read_sample_table(samples, "documents"), how="outer")
    )
    held_out = predictions[predictions.held_out]
    assert (
        0.25 < len(held_out) / len(predictions) < 0.42
        and predictions.score.between(0, 1).all()
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98


def test_identify_uses_full_text_and_returns_und_for_text_without_letters(spark):
    training_rows = [
        (generate_text(300, 0, NORTH), "north"),
        (generate_text(300, 0, SOUTH), "south"),
    ]
    training_rows += [
        (training_rows[1][0], None),
        (None, "silent"),
        (training_rows[0][0], "twin"),
    ]
    model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, training_rows),
        get_rank_file_path("byte_bpe_multi_50k.tiktoken"),
    )
    mostly_south = generate_text(5_000, 1, NORTH) + generate_text(300_000, 1, SOUTH)
    rows = [
        (None, "ЛЯМО"),
        (0, None),
        (1, ""),
        (2, "12 + 3 🙂"),
        (3, mostly_south),
        (4, "мо" * 50_000),
    ]
    rows += [(5, "Kari toksun"), (5, "Kari toksun")]
    _, languages, scores = zip(
        *collect_sorted_rows(
            model.identify(
                with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
            )
        )
    )
    assert languages == (
        "south",
        "und",
        "und",
        "und",
        "south",
        "south",
        "north",
        "north",
    )
    assert scores == pytest.approx((1, 0, 0, 0, 1, 1, 0.5, 0.5), abs=0.01)
    assert collect_sorted_rows(model.identify(documents(spark, []))) == []


def test_empty_training_set_predicts_und_and_too_many_languages_raises(spark):
    vocabulary_path = get_rank_file_path("byte_bpe_50k.tiktoken")
    untrained_model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, []), vocabulary_path
    )
    assert collect_sorted_rows(
        untrained_model.identify(documents(spark, ["words"]))
    ) == [(0, "und", 0.0)]
    with pytest.raises(CreditloomError, match="more than 1 values"):
        train_language_model(
            create_df(spark, LABELLED_SCHEMA, [("a", "x"), ("b", "y")]),
            vocabulary_path,
            max_languages=1,
        )

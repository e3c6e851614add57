"""Language identification using unigram models over a fixed vocabulary, marginalised over all segmentations."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.errors import CreditloomError
from creditloom.llm.lattice import Lattice, PieceTrie
from creditloom.llm.texts import (
    prepare_arrow_batches,
    tokenize_letter_runs,
    map_texts,
    text_chunks,
    sanitised_text,
)
from creditloom.llm.vocabulary import read_ranks
from creditloom.operators.lineage import checkpoint

UNDETERMINED = "und"
_WORD_COUNT_SCHEMA = "language long, text string, count long"

# Smoothing weights that interpolate each language with the pooled and uniform piece distributions.
# As a result, a piece unseen in training favours no language.
_POOLED_SHARE, _EVEN_SHARE = 1e-2, 1e-4

# Distinct words segmented per task in a training pass, and bytes of text per lattice.
_TASK_WORDS, _LATTICE_BYTES = 1_000_000, 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model with a log prior and a row of piece log probabilities for each of the ``languages``."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, the most likely language of its full ``text`` and the posterior ``score``.

        Text is tokenised into lowercase runs of letters. Ties go to the language that sorts first. If the text
        is null or has no letters, or the model has no languages, ``lang_pred`` is ``und`` with score 0.
        """
        return map_texts(docs, self._likeliest, "lang_pred string, score double")

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a (languages, texts) matrix of log likelihoods, marginalised over all segmentations.

        Pieces never cross word boundaries, so the likelihood factorises and each distinct word is scored once.
        """
        words = tokenize_letter_runs(texts)
        lattice = Lattice(self.trie, words.distinct)
        word_scores = (
            lattice.log_likelihoods(piece_log_probs)
            for piece_log_probs in self.log_probabilities
        )
        return np.array(
            [
                np.bincount(words.owner, scores[words.code], len(texts))
                for scores in word_scores
            ],
            float,
        )

    def _likeliest(self, texts: pa.Array) -> list:
        if not self.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
        log_joint = self.log_likelihoods(texts) + self.log_priors[:, None]
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pc.if_else(
            has_letter,
            pa.array(self.languages).take(log_joint.argmax(axis=0)),
            UNDETERMINED,
        )
        return [
            predictions,
            pc.if_else(
                has_letter,
                1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0),
                0.0,
            ),
        ]


def train_language_model(
    docs: DataFrame,
    vocabulary_path: str | Path,
    passes: int = 3,
    max_languages: int = 400,
) -> LanguageModel:
    """Estimate piece probabilities from the ``text`` of all rows with a non-null ``lang``.

    The vocabulary comes from a public byte-level rank file; the ranks are ignored. The corpus is scanned once
    to count words per language. Each of the ``passes`` of expectation-maximisation then segments the distinct
    words. The model is sent to every task, so exceeding ``max_languages`` raises an error.
    """
    trie = PieceTrie.of(filter(None, read_ranks(vocabulary_path)))
    labelled = docs.select(F.col("lang").cast("string"), sanitised_text()).filter(
        "lang IS NOT NULL"
    )
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise CreditloomError(f"the column lang has more than {max_languages} values")
    languages = tuple(doc_counts)
    log_probabilities = np.full(
        (len(languages), trie.piece_count), -np.log(trie.piece_count), np.float32
    )
    if not languages:
        return LanguageModel(trie, languages, np.zeros(0), log_probabilities)

    word_counts = prepare_arrow_batches(labelled).mapInArrow(
        partial(_count_words, languages), _WORD_COUNT_SCHEMA
    )
    words = checkpoint(
        word_counts.groupBy("language", "text").agg(F.sum("count").alias("count"))
    )
    words = words.coalesce(
        max(
            docs.sparkSession.sparkContext.defaultParallelism,
            words.count() // _TASK_WORDS,
        )
    )
    for _ in range(passes):
        partial_counts = words.mapInArrow(
            partial(_compute_expected_counts, trie, log_probabilities),
            "cell long, uses double",
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        )
        expected_counts = np.bincount(
            totals["cell"].to_numpy(), totals["uses"].to_numpy(), log_probabilities.size
        )
        log_probabilities = _smoothed_log_probabilities(
            expected_counts.reshape(log_probabilities.shape)
        )
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    return LanguageModel(trie, languages, np.log(priors), log_probabilities)


def _count_words(
    languages: tuple[str, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = tokenize_letter_runs(chunk["text"])
        lang_ids = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
        pair_keys, counts = np.unique(
            words.code * np.int64(len(languages)) + lang_ids[words.owner],
            return_counts=True,
        )
        word_ids, lang_ids = np.divmod(pair_keys, len(languages))
        yield pa.record_batch(
            {
                "language": lang_ids,
                "text": words.distinct.take(word_ids),
                "count": counts,
            }
        )


def _compute_expected_counts(
    trie: PieceTrie, log_probabilities: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(log_probabilities.shape)
    for words in text_chunks(batches, _LATTICE_BYTES):
        lang_ids = words["language"].to_numpy()
        word_counts = words["count"].to_numpy()
        Lattice(trie, words["text"]).add_expected_uses(
            expected_counts, log_probabilities, lang_ids, word_counts
        )
    nonzero_indices = np.flatnonzero(expected_counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "uses": expected_counts.ravel()[nonzero_indices]}
    )


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    piece_probs = (counts + 1e-12) / (counts + 1e-12).sum(axis=1, keepdims=True)
    smoothing = _POOLED_SHARE * piece_probs.mean(axis=0) + _EVEN_SHARE / counts.shape[1]
    return np.log((1 - _POOLED_SHARE - _EVEN_SHARE) * piece_probs + smoothing).astype(
        np.float32
    )

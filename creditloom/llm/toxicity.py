"""A toxicity classifier with a fairness penalty on predictions that change when identity terms are swapped.

The penalty is the counterfactual logit pairing of Garg et al. (2019).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import flatten_lists, to_list_array
from creditloom.llm.counterfactuals import IDENTITY_TERMS, IdentityTermSwapper
from creditloom.llm.learning import (
    sample_labelled_documents,
    minimise,
    noisy_log_loss,
    sigmoid,
)
from creditloom.llm.texts import (
    TokenizedTexts,
    tokenize_letter_runs,
    map_texts,
    text_bytes,
    text_chunks,
)

# A word's terms are the word plus a trailing space, and prefix stems of these lengths that match its inflections.
_STEM_LENGTHS = (4, 5, 6, 7)

# Word count up to which a text's length has no effect on its score.
_BASELINE_WORD_COUNT = 200

_FEATURE_SCHEMA = "label int, words long, term array<int>, value array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over log-scaled counts of ``terms`` and text length.

    Term weights are non-negative, so harmless words can't be used to cancel out abusive ones.
    """

    terms: pa.Array
    weights: np.ndarray
    length_weight: float
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its ``text`` as a whole is toxic.

        Text with no letters, including null or empty text, scores 0.
        """
        return map_texts(
            docs, lambda texts: [self.probabilities(texts)], "score double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features, word_counts = _extract_features(texts, self.terms)
        logits = (
            features.times(self.weights)
            + self.length_weight * _relative_length(word_counts)
            + self.bias
        )
        return np.where(word_counts > 0, sigmoid(logits), 0.0)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    sparsity: float = 0.5,
    max_terms: int = 1_000,
    max_documents: int = 20_000,
    max_bytes: int = 100_000_000,
) -> ToxicityModel:
    """Fit the model to ``labels`` (``doc_id`` and ``label``, 1 for toxic).

    The objective is the log loss, plus ``sparsity`` times the sum of the weights, plus ``fairness`` times the
    squared logit differences between labelled sentences and copies with their ``identity_terms`` swapped.

    Training uses a sample of at most ``max_documents`` whole documents and ``max_bytes`` of text, and at most
    ``max_documents`` counterfactual pairs. Executors reduce it to counts of the ``max_terms`` terms most
    associated with the toxic class. If the sample is empty or has no toxic examples, no text scores as toxic.
    """
    sample = sample_labelled_documents(
        docs, labels, max_documents, text_bytes(), max_bytes
    )
    terms = _select_terms(sample, max_terms)
    features = sample.mapInArrow(partial(_featurise_documents, terms), _FEATURE_SCHEMA)
    deltas = sample.mapInArrow(
        partial(
            _compute_counterfactual_deltas, terms, IdentityTermSwapper(identity_terms)
        ),
        _FEATURE_SCHEMA,
    )
    # A deterministic row order keeps the floating-point sums, and so the weights, independent of partitioning.
    sort_key = F.xxhash64(*features.columns)
    features, deltas = (
        df.orderBy(sort_key).limit(max_documents).toArrow() for df in (features, deltas)
    )
    return _fit_model(
        terms, features, _SparseMatrix.of(deltas, len(terms)), fairness, sparsity
    )


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix in coordinate (COO) format, sorted by row, with ``value[i]`` at ``row[i]``, ``column[i]``."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, num_columns: int) -> _SparseMatrix:
        (column, lengths), (value, _) = flatten_lists(table["term"]), flatten_lists(
            table["value"]
        )
        return cls(
            (len(table), num_columns),
            np.repeat(np.arange(len(table), dtype=np.int32), lengths),
            column,
            value,
        )

    @classmethod
    def summed(
        cls,
        shape: tuple[int, int],
        row: np.ndarray,
        column: np.ndarray,
        value: np.ndarray,
    ) -> _SparseMatrix:
        flat_indices, inverse = np.unique(row * shape[1] + column, return_inverse=True)
        sums = np.bincount(inverse, value, len(flat_indices))
        return cls(
            shape,
            *np.divmod(flat_indices[sums != 0], max(shape[1], 1)),
            sums[sums != 0],
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])

    def as_batch(self, labels: pa.Array, word_counts: np.ndarray) -> pa.RecordBatch:
        lengths = np.bincount(self.row, minlength=self.shape[0])
        list_columns = to_list_array(
            self.column.astype(np.int32), lengths
        ), to_list_array(self.value.astype(np.float32), lengths)
        return pa.record_batch(
            [labels, word_counts, *list_columns],
            names=["label", "words", "term", "value"],
        )


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return an array of whole-word terms and one array per stem length, with null where a word is too short."""
    lengths = pc.utf8_length(words)
    null_scalar = pa.scalar(None, words.type)
    stems = (
        pc.if_else(
            pc.less(lengths, n), null_scalar, pc.utf8_slice_codeunits(words, 0, n)
        )
        for n in _STEM_LENGTHS
    )
    whole_words = pc.binary_join_element_wise(
        words, pa.scalar("", words.type), pa.scalar(" ", words.type)
    )
    return [term_array.cast(pa.string()) for term_array in (whole_words, *stems)]


def _compute_log_term_counts(
    tokens: TokenizedTexts, text_count: int, terms: pa.Array
) -> _SparseMatrix:
    """Build a document-term matrix of ``log2(1 + count)`` values."""
    rows, columns = [], []
    for term_array in _extract_terms(tokens.distinct):
        term_indices = (
            pc.index_in(term_array, terms).fill_null(-1).to_numpy()[tokens.code]
        )
        rows.append(tokens.owner[term_indices >= 0])
        columns.append(term_indices[term_indices >= 0])
    row = np.concatenate(rows)
    column = np.concatenate(columns)
    counts = _SparseMatrix.summed(
        (text_count, len(terms)), row, column, np.ones(len(row))
    )
    return _SparseMatrix(
        counts.shape, counts.row, counts.column, np.log2(1 + counts.value)
    )


def _extract_features(
    texts: pa.Array, terms: pa.Array
) -> tuple[_SparseMatrix, np.ndarray]:
    tokens = tokenize_letter_runs(texts)
    return _compute_log_term_counts(tokens, len(texts), terms), np.bincount(
        tokens.owner, minlength=len(texts)
    )


def _relative_length(word_counts: np.ndarray) -> np.ndarray:
    """Return the log length ratio that offsets chance matches in long texts, floored at 0 to not penalise short ones."""
    return np.log(np.maximum(word_counts / _BASELINE_WORD_COUNT, 1))


def _select_terms(sample: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms most associated with toxicity by likelihood ratio, among those in two or more toxic documents."""
    bytes_by_label = dict(sample.groupBy("label").agg(F.sum(text_bytes())).collect())
    toxic_prior = (bytes_by_label.get(1, 0) + 1) / (sum(bytes_by_label.values()) + 2)
    chunk_stats = sample.mapInArrow(
        _compute_term_stats,
        "term string, toxic double, clean double, toxic_documents long",
    )
    term_stats = chunk_stats.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in chunk_stats.columns[1:])
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * F.log(toxic_rate / toxic_prior) + F.nvl(
        clean * F.log((1 - toxic_rate) / (1 - toxic_prior)), F.lit(0)
    )
    candidates = term_stats.filter(
        (F.col("toxic_documents") >= 2) & (toxic_rate > toxic_prior)
    )
    top_terms = (
        candidates.orderBy(F.round(log_likelihood_ratio, 6).desc(), "term")
        .limit(max_terms)
        .select("term")
        .collect()
    )
    return pa.array([row.term for row in top_terms], pa.string())


def _compute_term_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        tokens = tokenize_letter_runs(chunk["text"])
        is_toxic = chunk["label"].to_numpy().astype(float)
        terms = pa.concat_arrays(_extract_terms(tokens.distinct)).drop_null().unique()
        if len(terms):
            counts = _compute_log_term_counts(tokens, len(chunk), terms)
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": counts.transposed_times(is_toxic),
                    "clean": counts.transposed_times(1 - is_toxic),
                    "toxic_documents": np.bincount(
                        counts.column[is_toxic[counts.row] == 1], minlength=len(terms)
                    ),
                }
            )


def _featurise_documents(
    terms: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        features, word_counts = _extract_features(chunk["text"], terms)
        yield features.as_batch(chunk["label"], word_counts)


def _compute_counterfactual_deltas(
    terms: pa.Array, swaps: IdentityTermSwapper, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the feature deltas of each counterfactual sentence pair, skipping pairs with identical features."""
    for chunk in text_chunks(batches):
        words = tokenize_letter_runs(chunk["text"])
        is_identity_term = pc.is_in(
            words.distinct, pa.array(swaps.terms, pa.string())
        ).to_numpy(zero_copy_only=False)
        matching_texts = chunk["text"].take(
            np.unique(words.owner[is_identity_term[words.code]])
        )
        if pairs := [
            pair for text in matching_texts.to_pylist() for pair in swaps.pairs(text)
        ]:
            (original, words), (swapped, _) = (
                _extract_features(pa.array(sentences), terms)
                for sentences in zip(*pairs)
            )
            row = np.concatenate([original.row, swapped.row])
            column = np.concatenate([original.column, swapped.column])
            deltas = _SparseMatrix.summed(
                original.shape,
                row,
                column,
                np.concatenate([-original.value, swapped.value]),
            )
            yield deltas.as_batch(pa.nulls(len(pairs), pa.int32()), words).take(
                np.unique(deltas.row)
            )


def _fit_model(
    terms: pa.Array,
    features: pa.Table,
    deltas: _SparseMatrix,
    fairness: float,
    sparsity: float,
) -> ToxicityModel:
    counts = _SparseMatrix.of(features, len(terms))
    labels = features["label"].to_numpy()
    length_feature = _relative_length(features["words"].to_numpy())
    prior_logit = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 10))

    # Each weight is the square of its parameter, which keeps it non-negative and makes the sparsity penalty smooth.
    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights, (length_weight, bias_offset) = params[:-2], params[-2:]
        scores = sigmoid(
            counts.times(sqrt_weights**2)
            + length_weight * length_feature
            + prior_logit
            + bias_offset
        )
        log_loss, output_grads = noisy_log_loss(scores, labels)
        output_grads = output_grads * scores * (1 - scores)
        logit_diffs = deltas.times(sqrt_weights**2)
        weight_grads = counts.transposed_times(
            output_grads
        ) + 2 * fairness * deltas.transposed_times(logit_diffs)
        gradient = np.concatenate(
            [
                2 * sqrt_weights * weight_grads,
                [output_grads @ length_feature, output_grads.sum()],
            ]
        )
        loss = (
            log_loss
            + fairness * (logit_diffs @ logit_diffs)
            + sparsity * (params @ params)
        )
        return loss, gradient + 2 * sparsity * params

    best_params = minimise(
        compute_loss_and_gradient,
        np.concatenate([np.full(len(terms), 0.1), [0.0, 0.0]]),
    )
    weights = best_params[:-2] ** 2
    return ToxicityModel(
        terms.filter(weights > 1e-6),
        weights[weights > 1e-6],
        best_params[-2],
        prior_logit + best_params[-1],
    )

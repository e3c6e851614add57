"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import flatten_lists, to_list_array
from creditloom.llm.chain_crf import LineCrf, fit_crf, good_line_fraction
from creditloom.llm.learning import sample_labelled_documents
from creditloom.llm.lines import LINE_FEATURE_NAMES, LineFeatures, extract_line_features
from creditloom.llm.texts import (
    prepare_arrow_batches,
    map_texts,
    text_chunks,
    sanitised_text,
    schema_with_doc_id,
)


@dataclass(frozen=True)
class QualityModel:
    """Scores each row using only its full text. Null, empty and blank texts have no lines and score 0."""

    crf: LineCrf

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the length-weighted mean probability that a line is good."""
        return map_texts(docs, lambda texts: [self.scores(texts)], "score double")

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving all columns. Does not shuffle."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            scores = [
                self.scores(chunk["text"])
                for chunk in text_chunks([pa.record_batch({"text": texts})])
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        # Mark the UDF nondeterministic so the optimizer won't copy it into later filters or push it below a repartition.
        return prepare_arrow_batches(docs).filter(
            score.asNondeterministic()(sanitised_text()) >= threshold
        )

    def label_lines(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, 1-based ``line_no``, ``length``, ``good_probability`` and ``good`` per non-blank line."""
        schema = schema_with_doc_id(
            docs, "line_no long, length long, good_probability double, good boolean"
        )

        def label_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                lines = extract_line_features(chunk["text"])
                probabilities = self.crf.good_probabilities(lines)
                columns = [
                    chunk["doc_id"].take(lines.owner),
                    lines.number,
                    lines.length,
                    probabilities,
                    probabilities >= 0.5,
                ]
                yield pa.record_batch(columns, names=schema.names)

        return prepare_arrow_batches(
            docs.select("doc_id", sanitised_text())
        ).mapInArrow(label_batches, schema)

    def scores(self, texts: pa.Array) -> np.ndarray:
        lines = extract_line_features(texts)
        return good_line_fraction(lines, self.crf.good_probabilities(lines), len(texts))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    l2_penalty: float = 0.5,
    max_documents: int = 5_000,
    max_lines: int = 80_000,
) -> QualityModel:
    """Train the CRF on document-level ``labels`` (``doc_id`` and ``label``, where 1 is good).

    Training uses a sample of at most ``max_documents`` whole documents and ``max_lines`` total lines,
    which executors reduce to a few features per line. With no labels, every line is equally likely to be
    good or bad, so all non-blank texts score 0.5.
    """
    sample = sample_labelled_documents(
        docs, labels, max_documents, F.regexp_count("text", F.lit("\n")) + 1, max_lines
    )
    schema = schema_with_doc_id(
        docs, "label int, number array<long>, length array<long>, figures array<float>"
    )
    featurised = (
        sample.mapInArrow(_featurise_batches, schema).toArrow().sort_by("doc_id")
    )
    (line_numbers, line_counts), (lengths, _), (features, _) = (
        flatten_lists(lists) for lists in featurised.columns[2:]
    )
    lines = LineFeatures(
        np.repeat(np.arange(len(featurised)), line_counts),
        line_numbers,
        lengths,
        features.reshape(-1, len(LINE_FEATURE_NAMES)),
    )
    return QualityModel(fit_crf(lines, featurised["label"].to_numpy(), l2_penalty))


def _featurise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        lines = extract_line_features(chunk["text"])
        line_counts = np.bincount(lines.owner, minlength=len(chunk))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "label": chunk["label"],
                "number": to_list_array(lines.number, line_counts),
                "length": to_list_array(lines.length, line_counts),
                "figures": to_list_array(
                    lines.figures.ravel(), line_counts * len(LINE_FEATURE_NAMES)
                ),
            }
        )

"""Time-based train/validation split: the latest labelled month is held out, and earlier months are used for training."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.errors import NoDataError
from creditloom.functions.names import array_of
from creditloom.models.inputs import Medians, align_features, impute_nulls, model_inputs
from creditloom.operators.columns import require_columns
from creditloom.operators.lineage import checkpoint
from creditloom.operators.median_search import search_packed_medians
from creditloom.operators.packed import PackedRows
from creditloom.operators.skew import hint_shuffle_join
from creditloom.schemas import LABEL, LOAN_MONTH_KEYS

# Below this many packed rows, task startup overhead exceeds the cost of one pass over the data.
_ROWS_PER_TASK = 20_000


class ClassCounts(NamedTuple):
    """Total row count and number of positives (defaults)."""

    rows: int = 0
    positives: int = 0

    @property
    def has_both(self) -> bool:
        return 0 < self.positives < self.rows

    @property
    def weights(self) -> tuple[float, float]:
        """Balanced class weights as ``(non-default, default)``."""
        return (
            self.rows / 2 / (self.rows - self.positives),
            self.rows / 2 / self.positives,
        )


def join_labels(
    features: DataFrame, labels: DataFrame, input_cols: Sequence[str] | None = None
) -> DataFrame:
    """Inner-join features to labels, returning the keys, ``input_cols`` (leakage-free inputs by default) and label."""
    labels = hint_shuffle_join(
        require_columns(labels, (*LOAN_MONTH_KEYS, LABEL), "the labels").select(
            *LOAN_MONTH_KEYS, LABEL
        )
    )
    return align_features(
        features, model_inputs(features) if input_cols is None else input_cols
    ).join(labels, list(LOAN_MONTH_KEYS))


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows and monthly class counts, plus training medians and packed examples once prepared."""

    rows: DataFrame
    inputs: tuple[str, ...]
    months: dict[date, ClassCounts]
    medians: Medians | None = None
    packed: PackedRows | None = None

    @classmethod
    def of(cls, labelled_df: DataFrame) -> TrainingSet:
        """Build a training set from the output of :func:`join_labels`."""
        monthly_counts = (
            labelled_df.groupBy("snapshot_date")
            .agg(F.count("*"), F.sum(LABEL))
            .collect()
        )
        months = {
            month: ClassCounts(row_count, positives)
            for month, row_count, positives in sorted(monthly_counts)
        }
        return cls(
            labelled_df,
            tuple(
                name
                for name in labelled_df.columns
                if name not in (*LOAN_MONTH_KEYS, LABEL)
            ),
            months,
        )

    @classmethod
    def pinned(cls, labelled_df: DataFrame) -> TrainingSet:
        """Like :meth:`of`, but checkpoint first so that repeated reads don't recompute the join."""
        return cls.of(checkpoint(labelled_df))

    @property
    def validation_date(self) -> date | None:
        return max(self.months, default=None)

    @property
    def training_sizes(self) -> ClassCounts:
        train_counts = list(self.months.values())[:-1]
        return ClassCounts(
            sum(counts.rows for counts in train_counts),
            sum(counts.positives for counts in train_counts),
        )

    @property
    def validation_sizes(self) -> ClassCounts:
        return self.months.get(self.validation_date, ClassCounts())

    def is_training(self) -> Column:
        return F.col("snapshot_date") < F.lit(self.validation_date)

    def split(self) -> Column:
        return (
            F.when(self.is_training(), "train").otherwise("validation").alias("split")
        )

    def month_number(self) -> Column:
        """Return the zero-based index of each row's month among the labelled months."""
        return F.array_position(F.lit(list(self.months)), F.col("snapshot_date")) - 1

    def training_rows(self) -> DataFrame:
        return self.rows.filter(self.is_training())

    def examples(self) -> PackedRows:
        """Return the training rows as ``values``, ``label`` and ``period``, packed once for reuse across passes."""
        if self.packed is not None:
            return self.packed
        train_df = self.training_rows().select(
            array_of(self.inputs), LABEL, self.month_number()
        )
        num_partitions = math.ceil(self.training_sizes.rows / _ROWS_PER_TASK)
        return PackedRows.of(
            train_df.toDF("values", "label", "period").coalesce(num_partitions)
        )

    def validation_rows(self) -> DataFrame:
        return self.rows.filter(F.col("snapshot_date") == F.lit(self.validation_date))

    def class_weight(self) -> Column:
        """Return the per-row weight that balances the two classes in the training split."""
        row_count, positives = self.training_sizes
        class_count = F.when(F.col(LABEL) == 1, float(positives)).otherwise(
            float(row_count - positives)
        )
        return F.try_divide(F.lit(row_count / 2), class_count)

    def require_both_sides(self) -> TrainingSet:
        if not self.months:
            raise NoDataError(
                "no feature row has a label, so there are neither training nor validation rows"
            )
        if len(self.months) == 1:
            raise NoDataError(
                f"only {self.validation_date} has labelled rows, so there are no training rows"
            )
        return self

    def with_medians(self) -> TrainingSet:
        """Return a copy with exact medians computed from the training split only."""
        if not (self.inputs and self.training_sizes.rows):
            return replace(self, medians=dict.fromkeys(self.inputs))
        packed = self.examples()
        return replace(
            self,
            medians=search_packed_medians(
                packed, self.inputs, self.training_sizes.rows
            ),
            packed=packed,
        )

    def validating_on(self, month: date, medians: Medians) -> TrainingSet:
        """Return the training set with ``month`` as the validation month, given the ``medians`` for that split."""
        months = {
            snapshot_date: counts
            for snapshot_date, counts in self.months.items()
            if snapshot_date <= month
        }
        return TrainingSet(self.rows, self.inputs, months, medians)

    def with_inputs(self, input_cols: Sequence[str]) -> TrainingSet:
        """Return the prepared training set restricted to a subset of its inputs."""
        return TrainingSet(
            self.rows,
            tuple(input_cols),
            self.months,
            {name: self.medians[name] for name in input_cols},
        )

    def matrix(self) -> DataFrame:
        """Return every labelled row with its ``split``, ``class_weight`` and imputed ``features``."""
        weight = F.when(self.is_training(), self.class_weight()).alias("class_weight")
        features = array_of(self.inputs).alias("features")
        return impute_nulls(self.rows, self.medians).select(
            *LOAN_MONTH_KEYS, self.split(), LABEL, weight, features
        )


def prepare_training_set(features: DataFrame, labels: DataFrame) -> TrainingSet:
    """Build a leakage-free training set ready for fitting, raising ``NoDataError`` if either split is empty."""
    return (
        TrainingSet.pinned(join_labels(features, labels))
        .require_both_sides()
        .with_medians()
    )


def split_report(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Report each month's split, its feature, label and joined row counts, and its default rate."""
    has_features = F.col("has_features").isNotNull()
    has_label = F.col(LABEL).isNotNull()
    monthly_counts = (
        features.select(*LOAN_MONTH_KEYS, F.lit(True).alias("has_features"))
        .join(labels, list(LOAN_MONTH_KEYS), "full")
        .groupBy("snapshot_date")
        .agg(
            F.count_if(has_features).alias("feature_rows"),
            F.count_if(has_label).alias("label_rows"),
            F.count_if(has_features & has_label).alias("joined_rows"),
            F.count_if(has_features & (F.col(LABEL) == 1)).alias("positives"),
        )
    )
    is_used = F.col("joined_rows") > 0
    is_latest = F.col("snapshot_date") == F.max("snapshot_date").over(
        Window.partitionBy(is_used)
    )
    split = F.when(~is_used, "unused").when(is_latest, "validation").otherwise("train")
    default_rate = F.try_divide("positives", "joined_rows")
    return monthly_counts.select(
        "snapshot_date",
        split.alias("split"),
        *monthly_counts.columns[1:],
        default_rate.alias("default_rate"),
    )

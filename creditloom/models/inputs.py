"""Feature selection, alignment and null imputation for model inputs."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.names import quoted
from creditloom.functions.numbers import strict_number
from creditloom.operators.columns import (
    numeric_columns,
    require_columns,
    cast_to_double,
)
from creditloom.operators.median_search import search_medians, value_counts
from creditloom.schemas import LABEL, LOAN_MONTH_KEYS

Medians = Mapping[str, float | None]

# These columns cause target leakage because the label is derived from arrears and balances.
LEAKAGE_COLUMNS = (
    "paid_to_due_3m",
    "paid_to_due_6m",
    "num_overdue_3m",
    "num_overdue_6m",
    "max_overdue_3m",
    "max_overdue_6m",
    "sum_paid_3m",
    "sum_paid_6m",
    "overdue_amt",
    "overdue_last",
    "paid_amt",
    "paid_last",
    "balance",
    "balance_last",
    "delay_from_due_date",
    "outstanding_debt",
)


def get_candidate_inputs(features_df: DataFrame) -> list[str]:
    """Return all numeric columns except the keys and the label, in schema order."""
    return [
        name
        for name in numeric_columns(features_df)
        if name not in (*LOAN_MONTH_KEYS, LABEL)
    ]


def model_inputs(features_df: DataFrame) -> list[str]:
    """Return the candidate input columns, excluding those with target leakage."""
    return [
        name
        for name in get_candidate_inputs(features_df)
        if name not in LEAKAGE_COLUMNS
    ]


def align_features(features_df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Select the keys, plus ``input_cols`` cast to double. NaN values and missing input columns become null."""
    existing_cols = set(
        require_columns(features_df, LOAN_MONTH_KEYS, "the features").columns
    )
    feature_exprs = (
        (
            quoted(name)
            if name in existing_cols
            else F.lit(None).cast("double").alias(name)
        )
        for name in input_cols
    )
    return cast_to_double(features_df, input_cols, strict_number).select(
        *LOAN_MONTH_KEYS, *feature_exprs
    )


def count_null_inputs(input_cols: Sequence[str]) -> Column:
    """Return an expression that counts the nulls across ``input_cols`` in each row."""
    return F.expr(
        " + ".join(["0", *(f"int({quoted(name)} IS NULL)" for name in input_cols)])
    )


def impute_nulls(df: DataFrame, medians: Medians) -> DataFrame:
    """Replace nulls with each column's median, leaving columns without a median unchanged."""
    fill_values = {
        quoted(name): median for name, median in medians.items() if median is not None
    }
    return df.fillna(fill_values) if fill_values else df


def impute_with_monthly_medians(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Impute nulls with the medians for each row's ``snapshot_date``, across any number of months.

    A median is computed only for months in which the column has both null and non-null values.
    """
    counts = value_counts(df, ["snapshot_date"], input_cols)
    imputable_counts = {
        key: value_count
        for key, (value_count, null_count) in counts.items()
        if value_count and null_count
    }
    map_entries = defaultdict(list)
    for (month, name), median in search_medians(
        df, ["snapshot_date"], imputable_counts
    ).items():
        map_entries[name].append(f"DATE '{month}', {median!r}D")
    impute_exprs = {
        name: f"nvl({quoted(name)}, map({', '.join(pairs)})[snapshot_date])"
        for name, pairs in map_entries.items()
    }
    return df.selectExpr(
        *(
            f"{impute_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )

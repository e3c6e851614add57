"""Data-quality audits of the values cleaning changes, the rows it drops and the issues it can't detect."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.cleaning.customers import (
    ERROR_CODES,
    identify,
    is_rejected,
    get_signal_columns,
    nullify_error_codes,
)
from creditloom.cleaning.ledger import is_final, known_since_date, cast_ledger_columns
from creditloom.functions.names import column
from creditloom.functions.numbers import loose_number, zero_if_null, strict_number
from creditloom.months import MonthRange
from creditloom.operators.columns import (
    unpivot_features,
    with_columns_no_pushdown,
    cast_to_double,
)
from creditloom.operators.quantiles import cumulative_medians
from creditloom.operators.reports import densify_report


def audit_cleaning_impact(
    attributes: DataFrame, financials: DataFrame, clickstream: DataFrame
) -> DataFrame:
    """Count the null, unparseable, repaired and rejected values in each numeric customer column.

    A value counts as repaired if it parses to its cleaned number only after invalid characters are stripped.
    """
    reports = (
        _audit_source_cleaning(attributes, "attributes", ["age"], loose_number),
        _audit_source_cleaning(
            financials, "financials", schemas.FINANCIAL_NUMERIC_COLUMNS, loose_number
        ),
        _audit_source_cleaning(
            clickstream, "clickstream", get_signal_columns(clickstream), strict_number
        ),
    )
    return reduce(DataFrame.union, reports)


def _audit_source_cleaning(
    raw: DataFrame,
    source: str,
    columns: Sequence[str],
    parser: Callable[[Column], Column],
) -> DataFrame:
    raw_value = F.col("value")
    parsed = F.col("number")
    feature = F.col("feature")
    unpivoted = with_columns_no_pushdown(
        unpivot_features(raw, columns), {"number": parser(raw_value)}
    )
    rejected = F.lit(False)
    for name in {"age", *ERROR_CODES}.intersection(columns):
        rejected |= (feature == name) & is_rejected(name, parsed)
    strict_parsed = parsed if parser is strict_number else strict_number(raw_value)
    counts = {
        "row_count": F.count("*"),
        "null_rows": F.count_if(raw_value.isNull()),
        "unreadable_rows": F.count_if(raw_value.isNotNull() & parsed.isNull()),
        "repaired_rows": F.count_if(
            parsed.isNotNull() & ~parsed.eqNullSafe(strict_parsed)
        ),
        "rejected_rows": F.count_if(rejected),
    }
    report = unpivoted.groupBy(feature.alias("column_name")).agg(
        *(count.alias(label) for label, count in counts.items())
    )
    return densify_report(report, {"column_name": columns}, zero=list(counts)).select(
        F.lit(source).alias("source"), "*"
    )


def reconcile_row_counts(
    ledger: DataFrame, customer_tables: Mapping[str, DataFrame], months: MonthRange
) -> DataFrame:
    """Count each source's raw rows by outcome: kept in Silver, or the reason they were dropped."""
    known_since = known_since_date()
    outcome = (
        F.when(known_since.isNull(), "no_date")
        .when(known_since > months.last, "after_end")
        .otherwise("kept")
    )
    first_occurrence = F.struct(
        outcome.alias("outcome"), F.lit(1).cast("long").alias("rows")
    )
    duplicates = F.struct(
        F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("rows")
    )
    outcomes = [
        _count_posting_duplicates(ledger).select(
            F.lit("lms"), F.inline(F.array(first_occurrence, duplicates))
        )
    ]

    snapshot_date = F.col("snapshot_date")
    outcome = F.when(snapshot_date.isNull(), "no_date").when(
        snapshot_date < months.first, "before_start"
    )
    outcome = outcome.when(months.covers(snapshot_date), "kept").otherwise("after_end")
    outcomes += [
        identify(raw, source).select(F.lit(source), outcome, F.lit(1))
        for source, raw in customer_tables.items()
    ]
    return (
        reduce(DataFrame.union, outcomes)
        .toDF("source", "outcome", "rows")
        .groupBy("source", "outcome")
        .agg(F.sum("rows").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )


def _count_posting_duplicates(ledger: DataFrame) -> DataFrame:
    posting_counts = ledger.groupBy(*map(column, ledger.columns)).agg(
        F.count("*").alias("copies")
    )
    return cast_ledger_columns(posting_counts, keep=["copies"])


def audit_ledger_integrity(ledger: DataFrame) -> DataFrame:
    """Return loans with duplicate, conflicting or undated postings, missing instalments or no final instalment."""
    postings = (
        _count_posting_duplicates(ledger)
        .filter(F.col("loan_id").isNotNull())
        .withColumn("final", is_final())
    )

    # Grouping sets aggregate each loan by date and by instalment number in a single shuffle.
    loan_id = F.col("loan_id")
    post_date = F.col("post_date")
    installment_num = F.col("installment_num")
    counts = postings.groupingSets(
        [[loan_id, post_date], [loan_id, installment_num]],
        loan_id,
        post_date,
        installment_num,
    ).agg(
        (F.grouping(post_date) == 0).alias("per_date"),
        F.count("*").alias("postings"),
        F.sum("copies").alias("copies"),
        F.bool_or("final").alias("final"),
    )
    per_date = F.col("per_date")
    posting_count = F.col("postings")
    expected_installments = F.greatest(
        F.max(installment_num).cast("long") + 1, F.lit(0)
    )
    violations = {
        "repeated_rows": F.sum(F.when(per_date, F.col("copies") - posting_count)),
        "conflicting_dates": F.count_if(post_date.isNotNull() & (posting_count > 1)),
        "undated_postings": zero_if_null(
            F.sum(F.when(per_date & post_date.isNull(), posting_count))
        ),
        "missing_installments": expected_installments
        - F.count_if(installment_num >= 0),
    }
    loans = counts.groupBy("loan_id").agg(
        *(count.alias(name) for name, count in violations.items()),
        F.bool_or("final").alias("has_final")
    )
    return loans.filter((F.greatest(*violations) > 0) | ~F.col("has_final"))


def audit_lookahead(
    customer_tables: Mapping[str, DataFrame], months: MonthRange
) -> DataFrame:
    """Count, per source and month start, the customers and rows that are visible despite being future-dated.

    Features read Silver by whole months, so a record dated the 20th is visible on the 1st.
    """
    snapshot_date = F.col("snapshot_date")
    sources = (
        identify(raw, source).select(
            F.lit(source).alias("source"), "customer_id", "snapshot_date"
        )
        for source, raw in customer_tables.items()
    )
    customer_months = (
        reduce(DataFrame.union, sources)
        .filter(F.col("customer_id").isNotNull() & months.covers(snapshot_date))
        .groupBy(
            "source",
            "customer_id",
            F.trunc(snapshot_date, "month").alias("snapshot_date"),
        )
        .agg(
            F.count_if(F.dayofmonth(snapshot_date) > 1).alias("ahead"),
            F.count("*").alias("rows"),
        )
        .withColumn(
            "is_new",
            snapshot_date
            == F.min(snapshot_date).over(Window.partitionBy("source", "customer_id")),
        )
    )
    counts = {
        "visible_customers": F.count_if("is_new"),
        "ahead_customers": F.count_if(F.col("ahead") > 0),
        "ahead_only_customers": F.count_if(
            F.col("is_new") & (F.col("ahead") == F.col("rows"))
        ),
        "ahead_rows": F.sum("ahead"),
    }
    monthly = customer_months.groupBy("source", snapshot_date).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    report = densify_report(
        monthly, {"source": customer_tables, "snapshot_date": months}, zero=list(counts)
    )
    cumulative_window = Window.partitionBy("source").orderBy(snapshot_date)
    return report.withColumn(
        "visible_customers", F.sum("visible_customers").over(cumulative_window)
    )


def audit_imputation_medians(
    attributes: DataFrame, financials: DataFrame, months: MonthRange
) -> DataFrame:
    """Compare each imputed column's median as of each month start with its full-table median.

    Cleaning imputes with full-table medians, which include later rows. The difference between the
    two shows how much look-ahead bias this introduces.
    """
    ages = cast_to_double(identify(attributes, "attributes"), ["age"], loose_number)
    parsed_financials = nullify_error_codes(identify(financials, "financials"))
    unpivoted = unpivot_features(ages, ["age"], ["snapshot_date"]).union(
        unpivot_features(parsed_financials, list(ERROR_CODES), ["snapshot_date"])
    )

    # Assign later and undated rows to an extra final period, whose cumulative median covers the full table.
    snapshot_date = F.col("snapshot_date")
    final_period = len(months)
    month_no = F.when(
        snapshot_date <= months.last, months.number_on_or_after(snapshot_date)
    ).otherwise(final_period)
    medians = cumulative_medians(
        unpivoted.withColumn("month_no", month_no),
        ["feature"],
        "month_no",
        final_period + 1,
    )
    report = densify_report(
        medians,
        {"feature": ["age", *ERROR_CODES], "month_no": range(final_period + 1)},
        ["value_count"],
    )
    table_median = F.max(
        F.when(F.col("month_no") == final_period, F.col("median_value"))
    )
    return (
        report.withColumn(
            "table_median", table_median.over(Window.partitionBy("feature"))
        )
        .filter(F.col("month_no") < final_period)
        .select(
            F.col("feature").alias("column_name"),
            months.start_of(F.col("month_no")).alias("snapshot_date"),
            "value_count",
            F.col("median_value").alias("known_median"),
            "table_median",
        )
    )

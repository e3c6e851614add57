"""Point-in-time operations over all months in a range at once, without joining a calendar table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.names import column
from creditloom.months import MonthRange

_MONTHS_PER_WORD = 63


def forward_fill(
    changes_df: DataFrame, key: str, months: MonthRange, lookback_months: int = 0
) -> DataFrame:
    """Forward-fill each row over every ``month_no`` from its ``known_from`` until the key's next row.

    ``changes_df`` must have at most one row per key and ``known_from``, and none after the last month. This
    limits the window to a few dozen rows per key, regardless of the source row count. Skipped months are
    omitted, except for the ``lookback_months`` months before a requested month.
    """
    valid_until = F.lead("known_from", default=len(months)).over(
        Window.partitionBy(key).orderBy("known_from")
    )
    return (
        changes_df.withColumn("_replaced_in", valid_until)
        .withColumn(
            "month_no", F.explode(F.sequence("known_from", F.col("_replaced_in") - 1))
        )
        .filter(months.wants(F.col("month_no"), lookback_months))
        .drop("_replaced_in")
    )


def latest_as_of_month(
    df: DataFrame, key: str, order_by: Sequence[str], months: MonthRange
) -> DataFrame:
    """Return the highest-ranked row with the latest ``known_from`` for each key and ``month_no``.

    Rows are compared by the ``order_by`` columns in order, with nulls lowest, and those columns are
    returned. Partial aggregation selects each month's top row before the shuffle.
    """
    max_row = F.max(F.struct(*map(column, order_by))).alias("_row")
    changes_df = (
        df.groupBy(key, "known_from").agg(max_row).select(key, "known_from", "_row.*")
    )
    return forward_fill(changes_df, key, months).drop("known_from")


def month_bitmap(
    first: Column, last: Column, condition: Column, months: MonthRange
) -> Column:
    """Aggregate the inclusive month ranges ``first`` to ``last`` of rows matching ``condition`` into their union.

    The result is a bitmap, so each key is shuffled as one compact row instead of one row per month.
    """
    all_bits, words = F.lit(-1).cast("long"), []
    for offset in range(0, len(months), _MONTHS_PER_WORD):
        start = F.greatest(first - offset, F.lit(0))
        stop = F.least(last - offset + 1, F.lit(_MONTHS_PER_WORD))
        mask = F.call_function("shiftleft", all_bits, start).bitwiseXOR(
            F.call_function("shiftleft", all_bits, stop)
        )
        words.append(
            F.bit_or(
                F.when(condition & (first <= last) & (start < stop), mask).otherwise(0)
            )
        )
    return F.array(*words)


def has_month(bitmap: Column, month_no: Column) -> Column:
    """Return whether a :func:`month_bitmap` contains ``month_no``."""
    word = bitmap[(month_no / _MONTHS_PER_WORD).cast("int")]
    return F.bit_get(word, month_no % _MONTHS_PER_WORD) == 1

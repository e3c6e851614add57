"""Schemas and column names for the lender's tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT, _DATE = StringType(), DateType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()

LOAN_MONTH_KEYS = ("loan_id", "snapshot_date")
LABEL = "label_default"
SCORE = "pd_score"

PII_COLUMNS = ("name", "ssn")

# Metadata columns added by streaming ingestion: the source file and line, and the batch that wrote the record.
ORIGIN, BATCH_ID = "_origin", "batch_id"

SIGNAL_PREFIX = "fe_"
SIGNALS = tuple(f"{SIGNAL_PREFIX}{number}" for number in range(1, 21))

LEDGER_COUNTERS = ("tenure", "installment_num")
LEDGER_AMOUNTS = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")

# Numeric columns of a financial record, in export order.
FINANCIAL_NUMERIC_COLUMNS = (
    "annual_income",
    "monthly_inhand_salary",
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "changed_credit_limit",
    "num_credit_inquiries",
    "outstanding_debt",
    "credit_utilization_ratio",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
)
FINANCIAL_CATEGORICAL_COLUMNS = (
    "credit_mix",
    "payment_of_min_amount",
    "payment_behaviour",
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


LEDGER = StructType(
    _fields(_TEXT, "loan_id", "customer_id", "loan_start_date")
    + _fields(_INT, *LEDGER_COUNTERS)
    + _fields(_DOUBLE, *LEDGER_AMOUNTS)
    + _fields(_TEXT, "snapshot_date")
)
LEDGER_CHANGES = StructType(
    _fields(_LONG, "change_id")
    + _fields(TimestampNTZType(), "received_at")
    + LEDGER.fields
)
ATTRIBUTES = StructType(
    _fields(_TEXT, "customer_id", "name", "age", "ssn", "occupation", "snapshot_date")
)
FINANCIALS = StructType(
    _fields(
        _TEXT,
        "customer_id",
        *FINANCIAL_NUMERIC_COLUMNS,
        "loan_types",
        *FINANCIAL_CATEGORICAL_COLUMNS,
    )
    + _fields(_TEXT, "credit_history_age", "snapshot_date")
)
CLICKSTREAM = StructType(_fields(_TEXT, "customer_id", *SIGNALS, "snapshot_date"))
DELIVERED_FILES = StructType(_fields(_TEXT, "file_path", "file_text"))

_LOAN_MONTH_FIELDS = _fields(_TEXT, "loan_id") + _fields(_DATE, "snapshot_date")
LABELS = StructType(_LOAN_MONTH_FIELDS + _fields(_INT, LABEL))
SCORES = StructType(_LOAN_MONTH_FIELDS + _fields(_DOUBLE, SCORE))
PREDICTIONS = StructType(
    _LOAN_MONTH_FIELDS + _fields(_INT, "filled_count") + _fields(_DOUBLE, SCORE)
)
CORRECTED_LEDGER = StructType(
    _fields(_TEXT, "loan_id", "customer_id")
    + _fields(_DATE, "loan_start_date")
    + _fields(_INT, *LEDGER_COUNTERS)
    + _fields(_DOUBLE, *LEDGER_AMOUNTS)
    + _fields(_DATE, "post_date")
    + _fields(_TEXT, "action")
    + LEDGER_CHANGES.fields[:2]
    + _fields(_DATE, "post_month")
)

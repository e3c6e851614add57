"""Small input tables covering edge cases: ties, nulls, duplicates, malformed values and window boundaries.

All data is synthetic, including the personal data and corrupted text. Values are sampled from short
lists so that rows often share keys and tie-breaking has to compare many columns.
"""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from creditloom import schemas

NAN, INF = float("nan"), float("inf")

CUSTOMERS = ["dealer"] * 4 + [
    "c1",
    "C1",
    "c2",
    "c3",
    "é",
    "e\u0301",
    "\U0001f600",
    "\uffe6",
    "",
    None,
]
PADDED_CUSTOMERS = CUSTOMERS + [" c1", "c2\t", "\xa0c3\u3000", " ", "visitor"]
DATES = [
    *(
        "2022-06-30",
        "7/1/22",
        "7/2/2022",
        "2022-12-31",
        "2023-01-01",
        "1/1/23",
        "01/02/2023",
        "31-JAN-23",
    ),
    *(
        "2023-02-01 23:59:59",
        " 2023-03-01\xa0",
        "3/15/23",
        "2023-07-01",
        "1-jul-23",
        "7/2/23",
        "2023-08-31",
    ),
    *(
        "2/29/24",
        "2024-03-01",
        "8/31/2024",
        "2024-12-01",
        "12/2/24",
        "31-Dec-24",
        "2025-01-01",
        "6/1/25",
        "6/2/25",
    ),
    *("0001-01-01", "1582-10-10", "1/1/69", "12/31/68", "9999-12-31"),
    *(
        "2/29/23",
        "13/5/23",
        "2023-1-5",
        "2023-01-05T10:00:00",
        "5-Foo-23",
        "soon",
        "",
        None,
    ),
]
AMOUNTS = [0.0, 0.0, -0.0, 100.0, 100.0, 250.5, -100.0, NAN, INF, None]
MESSY_NUMERIC_STRINGS = [
    "3",
    "3",
    "0",
    "-1",
    "-3",
    "-100",
    "7_",
    "$1,234.50",
    "1e5",
    ".5",
    "5.",
    "12-3",
    "-",
    "",
    "NA",
    None,
]
SIGNAL_VALUES = [
    "1",
    "2",
    "2",
    "-7",
    "40",
    "88.5",
    "+7",
    " 42\xa0",
    "1e2",
    ".5",
    "1e999",
    "1d",
    "17_",
    "NaN",
    "",
    None,
]
MONTHS = [
    date(2023, 1, 1),
    date(2023, 2, 1),
    date(2023, 4, 1),
    date(2023, 5, 1),
    date(2023, 6, 1),
    date(2023, 7, 1),
]

_TEXT_CHOICES = {
    "customer_id": PADDED_CUSTOMERS,
    "snapshot_date": DATES,
    "name": [
        'Doe, "J"',
        "two\nlines",
        "two\r\nlines\r",
        "back\\slash\\",
        "#first",
        None,
    ],
    "ssn": ["000-00-0000", None],
    "age": ["17", "18", "30", "30_", "74", "75", "-500", "old", None],
    "occupation": [
        "Baker",
        " Baker\t",
        "baker",
        "Café",
        "_",
        " _ ",
        "_____",
        "",
        "null",
        None,
    ],
    "loan_types": ["auto, home", "x" * 3000, "", None],
    "credit_mix": ["Good", "_", " _", None],
    "payment_of_min_amount": ["Yes", "NM", "nm", "Nm", None],
    "payment_behaviour": ["steady", "!@9#%8", None],
    "credit_history_age": [
        "7 Years and 5 Months",
        "2.5\xa0years",
        "3month, 1YEAR",
        "99999999999 years",
        "no",
        None,
    ],
    **dict.fromkeys(schemas.FINANCIAL_NUMERIC_COLUMNS, MESSY_NUMERIC_STRINGS),
    **dict.fromkeys(schemas.SIGNALS, SIGNAL_VALUES),
    "fe_20": [None] * 20 + ["5"],
}
_LEDGER_CHOICES = {
    "loan_id": ["big"] * 12
    + [f"l{index}" for index in range(24)]
    + ["l1 ", None, None, None],
    "customer_id": CUSTOMERS,
    "loan_start_date": DATES,
    "tenure": [3, 3, 9, None],
    "installment_num": [0, 1, 1, 2, 2, 3, 5, -1, 2**31 - 1, None],
    **dict.fromkeys(schemas.LEDGER_AMOUNTS, AMOUNTS),
    "snapshot_date": DATES,
}

DELIVERIES = {
    "a/snapshot_date=2024-03-01/lms.csv": (
        '\ufeff\r\n\n Loan_ID ,"Value_Date",due_date\r\nl1,1/5/23,1/6/23\r\n\r\nNA,x\nl2'
    ),
    "a/snapshot_date=2024-03-01/attributes.csv": (
        'AGE,name,Customer_Id\n30,"Doe, ""J""", c1\n"N/A",x,""\n1,2,3,4\n"open,x\na"b\n \n'
    ),
    "a/snapshot_date=2024-03-01/financials.csv": "customer_id,snapshot_date\nc1,1/1/23\nnull\n",
    "a/snapshot_date=2024-03-01/financial.csv": "customer_id,B,b ,a,A,,\nc1\n",
    "a/snapshot_date=2024-03-01/clickstream.csv": (
        'customer_id,fe_1,FE_X.Y\nc1,1,"2"\n c1 ,4\nc2,junk,NA\nNone,9,9\n"c1"x,1\n'
    ),
    "b/snapshot_date=2024-12-01/clickstream.csv": "fe_2,customer_id,fe_1\n5,c1,10\n6,c3,1e1\r",
    "b/snapshot_date=2024-12-01/lms.csv": (
        "balance,installment_num,loan_id,overdue_amt,a_date,snapshot_date,tenure\n1,1,l3,0,1/1/23,,3\n"
    ),
    "b/snapshot_date=2024-12-01/financial.csv": None,
    "b/snapshot_date=2024-12-01/attributes.csv": "\ufeff",
    "c/snapshot_date=2024-01-01/clickstream.csv": "Ä,fe_only_in_header\n",
    "c/snapshot_date=2024-12-02/clickstream.csv": "customer_id,fe_late\nc9,1\n",
    "c/snapshot_date=2024-02-30/clickstream.csv": "customer_id,fe_bad_day\nc9,1\n",
    "c/snapshot_date=2024-01-01/deeper/clickstream.csv": "customer_id,fe_deeper\nc9,1\n",
    "d/attributes.csv": 'customer_id,"age\nc1,30\n',
    "d/lms.csv": "loan_id\n" + '"' + 'long ""field"", ' * 5000 + '"\n',
    "long/attributes.csv": "age\n"
    + "".join(f"{index}\n" if index % 7 else "\n" for index in range(10_001)),
    "e/LMS.csv": "loan_id\nl1\n",
    "lms.csv": "",
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)

    def generate_rows(schema, choices: dict, count: int) -> list[dict]:
        rows = [
            {name: rng.choice(choices[name]) for name in schema.names}
            for _ in range(count)
        ]
        altered_columns = rng.choices(schema.names, k=25)
        near_duplicates = [
            row | {name: rng.choice(choices[name])}
            for row, name in zip(rows, altered_columns)
        ]
        return rows + near_duplicates + rows[-10:] + rows[-3:]

    def write_table(name: str, rows: list[dict], schema) -> None:
        arrow_schema = (
            schema if isinstance(schema, pa.Schema) else to_arrow_schema(schema)
        )
        pq.write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows)), arrow_schema),
            output_dir / f"{name}.parquet",
        )

    write_table(
        "loan_ledger",
        generate_rows(schemas.LEDGER, _LEDGER_CHOICES, 200),
        schemas.LEDGER,
    )
    changes = [
        row | {"change_id": index, "received_at": datetime(2025, 1, rng.randint(1, 3))}
        for index, row in enumerate(generate_rows(schemas.LEDGER, _LEDGER_CHOICES, 60))
    ]
    write_table("ledger_changes", changes + changes[:9], schemas.LEDGER_CHANGES)
    write_table(
        "customer_attributes",
        generate_rows(schemas.ATTRIBUTES, _TEXT_CHOICES, 70),
        schemas.ATTRIBUTES,
    )
    write_table(
        "customer_financials",
        generate_rows(schemas.FINANCIALS, _TEXT_CHOICES, 70),
        schemas.FINANCIALS,
    )
    write_table(
        "clickstream",
        generate_rows(schemas.CLICKSTREAM, _TEXT_CHOICES, 150),
        schemas.CLICKSTREAM,
    )
    files = [
        {"file_path": path, "file_text": text} for path, text in DELIVERIES.items()
    ]
    write_table("csv_drops", files, schemas.DELIVERED_FILES)

    def sample_loan_month_keys(months: list[date]) -> list[dict]:
        keys = (
            {"loan_id": f"m{index}", "snapshot_date": month}
            for month in months
            for index in range(40)
        )
        return [key for key in keys if rng.random() < 0.85]

    # The first month has no valid scores, April has only one class, and May has no labels.
    scores = [0.0, 0.05, 0.2, 0.35, 0.5, 0.5, 0.5, 0.6, 0.8, 1.0, NAN, None]
    score_rows = [
        key
        | {
            "pd_score": rng.choice(
                scores[-2:]
                if key["snapshot_date"] == MONTHS[0]
                else [*scores, rng.random()]
            )
        }
        for key in sample_loan_month_keys(MONTHS)
    ]
    write_table("past_scores", score_rows, schemas.SCORES)
    label_rows = [
        key
        | {"label_default": int(key["snapshot_date"].month != 4 and rng.random() < 0.4)}
        for key in sample_loan_month_keys(
            [month for month in [*MONTHS, date(2023, 9, 1)] if month.month != 5]
        )
    ]
    write_table("loan_outcomes", label_rows, schemas.LABELS)

    schema, choices = _profile_schema_and_values()
    profiles = [
        key | {name: rng.choice(values) for name, values in choices.items()}
        for key in sample_loan_month_keys([*MONTHS, date(2023, 8, 1)])
    ]
    write_table("loan_profiles", profiles, schema)
    return str(output_dir)


def _profile_schema_and_values() -> tuple[pa.Schema, dict[str, list]]:
    """Return the ``loan_profiles`` schema and candidate values. One feature is constant and one is always missing."""
    string_spec = (pa.string(), ["a", "A", "(none)", "", None])
    date_spec = (pa.date32(), [MONTHS[0], None])
    int_spec = (pa.int32(), [0, 1, 1, None])
    double_spec = (pa.float64(), [*AMOUNTS, 0.1, 0.7, 3.0, 41.0])
    columns = {
        "customer_id": string_spec,
        "loan_start_date": date_spec,
        **dict.fromkeys(["installment_num", "tenure"], int_spec),
        **dict.fromkeys([*schemas.LEDGER_AMOUNTS, "age"], double_spec),
        "occupation": string_spec,
        **dict.fromkeys(schemas.FINANCIAL_NUMERIC_COLUMNS, double_spec),
        **dict.fromkeys(schemas.FINANCIAL_CATEGORICAL_COLUMNS, string_spec),
        "credit_history_months": int_spec,
        **dict.fromkeys(schemas.SIGNALS, double_spec),
        "fe_19": (pa.float64(), [0.1, None]),
        "fe_20": (pa.float64(), [NAN, None]),
        "has_clickstream_data": int_spec,
    }
    key_fields = [("loan_id", pa.string()), ("snapshot_date", pa.date32())]
    schema = pa.schema(
        key_fields + [(name, data_type) for name, (data_type, _) in columns.items()]
    )
    return schema, {name: values for name, (_, values) in columns.items()}

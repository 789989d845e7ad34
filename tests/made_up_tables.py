"""Synthetic input tables that cover edge cases and malformed records for the tests."""

import datetime
import hashlib
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from riskpanel.layout import CARD_STATEMENTS

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "null",
    "a,b",
    'say "x"',
    "A\\",
    "one\ntwo",
    "cr\r\nlf",
]
EDGE_CASE_TEXTS += ["É", "E\u0301", "𝐊", "\0a", "\0b"]
EDGE_CASE_CUSTOMER_IDS = [
    " padded ",
    " ",
    "UPPER",
    "upper",
    "a,b",
    '"quoted"',
    "a\nb",
    "#x",
    "Ｚ",
    "𝐊",
]
INVALID_DATES = [
    None,
    "",
    "2023-0",
    "unknown",
    "2023-02-30",
    "2023-13-01",
    "0000-01-01",
    " 2023-03-01",
    "2023-03-01\n",
    "2023-3-1",
    "2023-03-01T00:00",
    "２０２３-03-01",
]

_ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "float": "float32",
    "string": "string",
}
_STATEMENT_FIELDS = [
    (name, _ARROW_TYPES[dtype]) for name, dtype in CARD_STATEMENTS.raw_types.items()
]
_CUSTOMER = ("customer_id", "string")
_TARGET = ("target", "int32")

SCHEMAS = {
    "train_statements": _STATEMENT_FIELDS,
    "test_statements": _STATEMENT_FIELDS,
    "statement_feed": [
        ("feed_id", "int64"),
        ("received_at", "timestamp[us]"),
        *_STATEMENT_FIELDS,
    ],
    "statement_files": [
        ("file_name", "string"),
        ("row_no", "int64"),
        ("L_1", "int32"),
        ("S_7", "float64"),
        *((name.upper(), dtype) for name, dtype in reversed(_STATEMENT_FIELDS[1:])),
        ("R_4", "int32"),
        ("D_44", "float32"),
        ("B_4", "float32"),
    ],
    "train_labels": [_CUSTOMER, _TARGET],
    "sample_submission": [_CUSTOMER, ("prediction", "int32")],
    "label_lines": [
        ("line_id", "int64"),
        ("file_name", "string"),
        ("line_text", "string"),
    ],
    "cohort_ids": [_CUSTOMER],
    "holdout_scores": [
        _CUSTOMER,
        ("model_name", "string"),
        ("fold", "int32"),
        _TARGET,
        ("prediction", "float64"),
    ],
}


def write_tables(output_dir, empty=False, seed=7):
    """Write all input tables to ``output_dir`` as Parquet and return the directory path."""
    for name, rows in _generate_tables(random.Random(seed)).items():
        table = pa.Table.from_pylist([] if empty else rows, pa.schema(SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)
    return str(output_dir)


def hex_id(number):
    return hashlib.sha256(str(number).encode()).hexdigest()


def _generate_tables(rng):
    train_ids = [hex_id(i) for i in range(45)] + EDGE_CASE_CUSTOMER_IDS
    test_ids = [hex_id(i) for i in range(100, 120)] + [
        f"{customer}!" for customer in EDGE_CASE_CUSTOMER_IDS
    ]
    train_rows = _statements(rng, train_ids, datetime.date(2023, 3, 1))
    labels = {
        customer: rng.randint(0, 1)
        for customer in [*train_ids[:40], *train_ids[47:], hex_id(99)]
    }
    return {
        "train_statements": train_rows,
        "test_statements": _statements(rng, test_ids, datetime.date(2023, 10, 1)),
        "statement_feed": _generate_feed(
            rng, train_rows, [*train_ids[:30], hex_id(200), hex_id(99)], train_ids[41]
        ),
        "train_labels": [
            {"customer_id": customer, "target": label}
            for customer, label in labels.items()
        ],
        "sample_submission": [
            {"customer_id": customer} for customer in [*test_ids[3:], hex_id(199)]
        ],
        "label_lines": _generate_label_lines(rng),
        "cohort_ids": [
            {"customer_id": customer}
            for customer in [*train_ids[::4], train_ids[0], None, "", "?"]
        ],
        "holdout_scores": _scores(rng, labels),
        "statement_files": _generate_statement_files(rng, train_rows),
    }


def _generate_statement(rng, statement_id, customer, date):
    row = {"statement_id": statement_id, "customer_id": customer, "s_2": date}
    for column in CARD_STATEMENTS.measures + CARD_STATEMENTS.retired:
        value = rng.uniform(-1, 2)
        row[column] = rng.choice(
            [value, value, round(value, 1), None, math.nan, 0.0, -0.0, 4e4]
        )
    for column in CARD_STATEMENTS.categoricals:
        is_text = column in CARD_STATEMENTS.text_categoricals
        categories = EDGE_CASE_TEXTS if is_text else [-2, -1, 0, 62, 63, 2**30]
        row[column] = rng.choice([None, None, *categories])
    return row


def _random_date(rng, start_date, span_days):
    return str(start_date + datetime.timedelta(days=rng.randrange(span_days)))


def _statements(rng, customers, start_date):
    skewed_customer, *regular_customers = customers
    keys = [(skewed_customer, _random_date(rng, start_date, 12)) for _ in range(130)]
    for customer in regular_customers:
        span_days = rng.choice([2, 90, 700])
        keys += [
            (customer, _random_date(rng, start_date, span_days))
            for _ in range(rng.choice([1, 2, 3, 4, 9, 13]))
        ]
    keys += [
        (rng.choice([*customers, "only invalid", hex_id(99)]), date)
        for date in INVALID_DATES
    ]
    keys += [(None, "2001-01-01"), ("", "2040-01-01"), (None, None)]
    rng.shuffle(keys)
    rows = [_generate_statement(rng, 10**10 + i, *key) for i, key in enumerate(keys)]
    for row in rows:
        if row["customer_id"] in (skewed_customer, regular_customers[0]):
            row["p_3"] = row["s_5"] = row["d_66"] = None
    rows += (
        rng.sample(rows, 15)
        + [next(row for row in rows if row["customer_id"] == skewed_customer)] * 40
    )
    rng.shuffle(rows)
    return rows


def _generate_feed(rng, train_rows, customers, removed_customer):
    """Generate inserts and updates, including ones that reassign all statements of ``removed_customer``."""
    statement_ids = [row["statement_id"] for row in rng.sample(train_rows, 30)] + list(
        range(40)
    )
    keys = [
        (
            rng.choice(statement_ids),
            rng.choice([*customers, None]),
            rng.choice([None, *[date] * 9]),
        )
        for date in (
            _random_date(rng, datetime.date(2022, 12, 1), 900) for _ in range(120)
        )
    ]
    reassigned_ids = {
        row["statement_id"]
        for row in train_rows
        if row["customer_id"] == removed_customer
    }
    keys += [
        (statement_id, customers[0], "2024-04-01")
        for statement_id in sorted(reassigned_ids)
    ]
    rows = [
        {
            "feed_id": feed_id,
            "received_at": datetime.datetime(
                2024, 5, rng.randint(1, 4), rng.choice([0, 23]), 30
            ),
            **_generate_statement(rng, *key),
        }
        for feed_id, key in enumerate(keys)
    ]
    rows += rng.sample(rows, 25)
    rng.shuffle(rows)
    return rows


def _generate_statement_files(rng, train_rows):
    return [
        {
            "file_name": rng.choice(
                ["b.parquet", "b.parquet", "Z.parquet", "é.parquet"]
            ),
            "row_no": 3 * position,
            **{name.upper(): value for name, value in row.items()},
            **{
                name: rng.choice([None, math.nan, rng.random()])
                for name in ("B_4", "D_44", "S_7")
            },
            **{name: rng.choice([None, -1, 2**31 - 1]) for name in ("R_4", "L_1")},
        }
        for position, row in zip(
            rng.sample(range(len(train_rows)), len(train_rows)), train_rows, strict=True
        )
    ]


def _generate_label_lines(rng):
    # The malformed templates are intentionally invalid.
    valid_templates = ["{},{}", '"{}",{}', '"{}","{}"', "{},{}\r"]
    malformed_templates = [
        '"{},{}',
        "{};{}",
        "{}, {}",
        "{},{},x",
        "{},{}\r\r",
        "{},{}\n",
    ]
    malformed_templates += ["A{},{}", "{},2{}", "{}"]
    lines = ["customer_ID,target", "customer_ID,target\r", "customer_id,target"]
    lines += ["", "\r", " ", None]
    lines += [
        template.format(hex_id(rng.randrange(35, 50)), rng.randint(0, 1))
        for template in valid_templates * 8 + malformed_templates
    ]
    rng.shuffle(lines)
    return [
        {
            "line_id": line_id,
            "file_name": f"labels_{line_id // 20}.csv",
            "line_text": line,
        }
        for line_id, line in enumerate(lines)
    ]


def _scores(rng, labels):
    models = {
        "smooth": lambda label: rng.uniform(0, 0.7) + 0.3 * label,
        "tied": lambda label: rng.choice([0.0, 0.5, 0.5, 0.5, float(label)]),
        "gappy": lambda label: rng.choice([None, float("nan"), *[rng.random()] * 8]),
    }
    return [
        {
            "customer_id": customer,
            "model_name": model_name,
            "fold": rng.choice([0, 1, 2 + label]),
            "target": label,
            "prediction": predict(label),
        }
        for model_name, predict in models.items()
        for customer, label in labels.items()
    ]

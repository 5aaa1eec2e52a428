"""A synthetic five-client bank dataset, small enough to compute the expected features by hand."""

from datetime import date
from pathlib import Path

from ledgerfold.sources.layouts import TABLE_SCHEMAS

AS_OF = date(2026, 1, 1)

_TRANSACTION_COLUMNS = (
    "trans_id",
    "account_id",
    "date",
    "type",
    "amount",
    "balance",
    "k_symbol",
)
TABLES = {
    "client": [
        (1, "700213", 1),
        (2, "706213", 1),
        (3, "530101", 1),
        (4, "540101", 1),
        (5, "801231", 1),
    ],
    "disp": [
        (1, 1, 10, "OWNER"),
        (2, 2, 10, "DISPONENT"),
        (3, 3, 11, "OWNER"),
        (4, 4, 12, "OWNER"),
        (5, 4, 11, "DISPONENT"),
    ],
    "account": [
        (10, 1, "MONTHLY", "250101"),
        (11, 1, "MONTHLY", "251201"),
        (12, 1, "WEEKLY", "250229"),
    ],
    "card": [
        (100, 1, "classic", "251107 00:00:00"),
        (101, 4, "gold", "250229 00:00:00"),
    ],
    "district": [{"a1": 1, "a2": "Old Town", "a3": "centre", "a12": "?"}],
    "loan": [
        (1000, 10, "250705", 96396, 12, 8033, "B"),
        (1001, 11, "250101", 120, 0, 10, "A"),
        (1002, 12, "250229", 600, 60, 10, "C"),
        (1003, 10, "251231", 2400, 24, 100, "A"),
    ],
    "order": [
        (1, 10, "AB-1", 100, None),
        (2, 10, "AB-2", 50, None),
        (3, 12, "AB-3", 25, None),
    ],
    "trans": [
        dict(zip(_TRANSACTION_COLUMNS, row))
        for row in (
            (1, 10, "251201", "CREDIT", 1000, 1000, "SALARY"),
            (2, 10, "251202", "CREDIT", 500, 1500, "SALARY"),
            (9, 10, "251215", "DEBIT", 200, 1300, None),
            (10, 10, "251215", "DEBIT", 100, 1200, None),
            (11, 10, "260101", "OTHER", 50, 1250, None),
            (12, 10, "260102", "CREDIT", 9999, 9999, None),
            (13, 11, "251220", "CREDIT", None, 300, "SALARY"),
        )
    ],
}

# Expected per account on the as-of date: tenure, transaction count and sum, mean closing balance, standing order total.
ACCOUNT_FEATURES = [
    (10, 365, 4, 850, 3950 / 3, 150),
    (11, 31, 1, 0, 300, 0),
    (12, None, 0, 0, 0, 25),
]


def write_files(output_dir: Path) -> str:
    """Write each table to a semicolon-delimited file and return the directory path."""
    output_dir.mkdir()
    for table, rows in TABLES.items():
        records = [
            (
                [row.get(name) for name in TABLE_SCHEMAS[table]]
                if isinstance(row, dict)
                else row
            )
            for row in rows
        ]
        lines = [
            ";".join("" if value is None else f'"{value}"' for value in row)
            for row in [TABLE_SCHEMAS[table], *records]
        ]
        (output_dir / f"{table}.csv").write_text(
            "\n".join(lines) + "\n", newline="\r\n"
        )
    return str(output_dir)

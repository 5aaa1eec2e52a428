"""Generate a small synthetic bank dataset that covers many edge cases.

The data is skewed, with one account holding a third of the rows. It includes IDs that exceed 32 bits, dates and
timestamps on window boundaries, and many duplicates, nulls, invalid values and deliberately malformed lines.
"""

import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ledgerfold.sources.layouts import TABLE_SCHEMAS
from tests.support import SCHEMAS, make_arrow_table

HOT_ACCOUNT = 2**40 + 7
ACCOUNTS = [HOT_ACCOUNT, *range(100, 140)]
CLIENTS = [2**35, *range(1, 60)]
UNKNOWN_ID = 999

MALFORMED_DATES = [
    None,
    "",
    "?",
    "250229",
    "251301",
    "000000",
    " 251218",
    "60412",
    "2025-12-09",
    "25120９",
    "251215 ",
]
BOUNDARY_DATES = [
    "2025-01-01",
    "2025-01-02",
    "2025-08-31",
    "2025-09-30",
    "2025-12-01",
    "2025-12-02",
    "2025-12-31",
]
BOUNDARY_DATES += [
    "2026-01-01",
    "2026-01-02",
    "2025-03-09",
    "2025-11-02",
    "2024-02-29",
    "2025-06-30",
    "2025-10-01",
]
PURPOSES = [
    "SALARY",
    "PENSION",
    "HOUSEHOLD",
    "INSURANCE",
    "LEASING",
    "LOAN",
    "FEE",
    "SHOPPING",
    "salary",
    " ",
    None,
]
PARTNERS = ["AB-1", "ab-1", "AB-1 ", "", "ŘÍ-2", "CD-3", "EF-4", None, None]
MICROSECOND = timedelta(microseconds=1)


def write_edge_case_bank(output_dir: Path, seed: int = 7) -> None:
    """Write the ten tables as Parquet files."""
    generator = _EdgeCaseBankGenerator(seed)
    tables = {f"bank_{table}": rows for table, rows in generator.tables.items()}
    for name, rows in (
        tables
        | {"feature_requests": generator.requests(), "export_lines": generator.lines()}
    ).items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], generator.rng.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
        )


class _EdgeCaseBankGenerator:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.tables = {
            "account": [self.account(account_id) for account_id in ACCOUNTS],
            "card": [self.card(card_id) for card_id in range(40)],
            "client": [self.client(client_id) for client_id in CLIENTS],
            "disp": self.dispositions(),
            "district": [self.district(district_id) for district_id in range(1, 6)],
            "loan": [self.loan(loan_id) for loan_id in range(60)],
            "order": self.with_copies([self.order(order_id) for order_id in range(40)]),
        }
        self.tables["trans"] = self.with_copies(self.transactions())

    def pick(self, *values):
        return self.rng.choice(values)

    def mostly(self, value, *edge_cases):
        return (
            value if self.rng.random() < 0.9 else self.rng.choice(edge_cases or [None])
        )

    def money(self) -> float | None:
        return self.mostly(
            round(self.rng.lognormvariate(6, 1.2), 2),
            None,
            0.0,
            -0.0,
            -250.75,
            0.01,
            9e6,
        )

    def day(self) -> date:
        random_date = date(2024, 11, 1) + timedelta(self.rng.randrange(460))
        return self.pick(
            random_date,
            random_date,
            random_date,
            date.fromisoformat(self.pick(*BOUNDARY_DATES)),
        )

    def day_text(self, day: date | None = None) -> str | None:
        return self.mostly(f"{day or self.day():%y%m%d}", *MALFORMED_DATES)

    def moment(self, day: date) -> datetime:
        random_offset = timedelta(seconds=self.rng.randrange(86_400))
        return datetime.combine(day, time(), UTC) + self.pick(
            random_offset, timedelta(0), MICROSECOND, -MICROSECOND
        )

    def some_account(self) -> int | None:
        return self.mostly(
            self.pick(HOT_ACCOUNT, *self.rng.choices(ACCOUNTS[:-4], k=2)),
            None,
            UNKNOWN_ID,
        )

    def some_district(self) -> int | None:
        return self.mostly(self.pick(1, 1, 1, 2, 3, 4, 5), None, UNKNOWN_ID)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return (
            rows
            + self.rng.choices(rows, k=len(rows) // 10)
            + [rows[0]] * (len(rows) // 10)
        )

    def account(self, account_id: int) -> dict:
        open_date = self.day_text(
            self.pick(self.day(), date(2003, 5, 6), date(2024, 12, 31))
        )
        frequency = self.pick("MONTHLY", "WEEKLY", "monthly", "", None)
        return {
            "account_id": account_id,
            "district_id": self.some_district(),
            "frequency": frequency,
            "date": open_date,
        }

    def card(self, card_id: int) -> dict:
        issued = self.mostly(
            f"{self.moment(self.day()):%y%m%d %H:%M:%S}",
            None,
            "250229 00:00:00",
            "250101 24:00:00",
        )
        return {
            "card_id": card_id,
            "disp_id": self.mostly(self.rng.randrange(70)),
            "type": "gold",
            "issued": issued,
        }

    def client(self, client_id: int) -> dict:
        birth_digits = f"{self.pick(0, 9, 53, 54, 70, 96):02}{self.pick(2, 12, 52, 62, 7):02}{self.pick(1, 15, 29):02}"
        birth_number = self.mostly(
            birth_digits + self.pick("", "/0412"),
            None,
            "7002",
            "705013",
            "706313",
            " 700213",
            "ab0101",
        )
        return {
            "client_id": client_id,
            "birth_number": birth_number,
            "district_id": self.some_district(),
        }

    def dispositions(self) -> list[dict]:
        chain_links = [
            (CLIENTS[30 + i + offset], ACCOUNTS[25 + i])
            for i in range(12)
            for offset in (0, 1)
        ]
        shared_links = [
            (
                self.mostly(self.pick(*CLIENTS[:28]), UNKNOWN_ID),
                self.pick(*ACCOUNTS[:24]),
            )
            for _ in range(24)
        ]
        shared_links += [(client_id, HOT_ACCOUNT) for client_id in CLIENTS[:8]] + [
            (50, UNKNOWN_ID),
            (51, UNKNOWN_ID),
        ]
        roles = ["OWNER", "OWNER", "OWNER", "DISPONENT", "DISPONENT", "owner", None]
        return [
            {
                "disp_id": disp_id,
                "client_id": client_id,
                "account_id": account_id,
                "type": self.pick(*roles),
            }
            for disp_id, (client_id, account_id) in enumerate(
                chain_links + shared_links + self.rng.choices(shared_links, k=10)
            )
        ]

    def district(self, district_id: int) -> dict:
        defaults = {name: district_id * 11 for name in TABLE_SCHEMAS["district"]}
        return defaults | {
            "a1": district_id,
            "a2": "Same name",
            "a3": "north" if district_id % 2 else "south",
            "a4": [0, None, 50_000, 70_000, 90_000][district_id - 1],
            "a12": ["?", "1.25", " 2", None, "-3"][district_id - 1],
            "a15": ["17", "?", "1.5", "4000000000", None][district_id - 1],
        }

    def loan(self, loan_id: int) -> dict:
        duration = self.mostly(self.pick(3.0, 12.0, 60.0), None, 0.0, 2.5)
        payments = self.pick(100.5, 3000.0)
        return {
            "loan_id": loan_id,
            "account_id": self.some_account(),
            "date": self.day_text(),
            "amount": self.mostly((duration or 1) * payments),
            "duration": duration,
            "payments": self.mostly(payments, None, 0.0),
            "status": self.mostly(
                self.pick("A", "C", "A", "C", "B", "D"), None, "a", "X"
            ),
        }

    def order(self, order_id: int) -> dict:
        payment = {
            "partner_ref": self.pick(*PARTNERS),
            "amount": self.mostly(self.pick(75.25, 120.0)),
        }
        return {
            "order_id": order_id,
            "account_id": self.some_account(),
            **payment,
            "k_symbol": self.pick(*PURPOSES),
        }

    def entry(self, **overrides) -> dict:
        day = self.day()
        return {
            "account_id": self.some_account(),
            "date": self.day_text(day),
            "type": self.mostly(
                self.pick("CREDIT", "DEBIT"), None, "OTHER", "DEBIT ", "credit"
            ),
            "operation": self.pick("TRANSFER", "CARD", "CASH", "ORDER", "BANK", None),
            "amount": self.money(),
            "balance": self.mostly(
                round(self.rng.uniform(-3_000, 9_000), 2), None, 0.0
            ),
            "k_symbol": self.pick(*PURPOSES),
            "partner_ref": self.pick(*PARTNERS),
            "memo": self.mostly(
                None, " padded ", "a;b", "žluťoučký 🙂", "back\\slash\\", "long " * 900
            ),
            "posted_at": self.moment(
                day + timedelta(self.mostly(0, -3, 1, 30, 31, 45))
            ),
        } | overrides

    def transfer(self) -> list[dict]:
        payer = self.some_account()
        payee = self.some_account()
        amount = self.pick(50.0, 50.0, 80.5, 0.0)
        debit = self.entry(
            account_id=payer, partner_id=payee, amount=amount, type="DEBIT"
        )
        hour = timedelta(hours=1)
        offsets = self.rng.sample(
            [hour, -hour, hour + MICROSECOND, -hour - MICROSECOND, hour / 7],
            self.pick(0, 1, 2),
        )
        credit = {
            "account_id": payee,
            "partner_id": payer,
            "amount": amount,
            "type": "CREDIT",
        }
        return [
            debit,
            *(
                self.entry(**credit, posted_at=debit["posted_at"] + offset)
                for offset in offsets
            ),
        ]

    def transactions(self) -> list[dict]:
        rows = [
            self.entry(account_id=HOT_ACCOUNT, date="251215"),
            *(self.entry() for _ in range(1200)),
        ]
        rows += [leg for _ in range(60) for leg in self.transfer()]
        for loan in self.rng.choices(self.tables["loan"], k=100):
            rows.append(
                self.entry(
                    account_id=loan["account_id"],
                    amount=loan["payments"],
                    k_symbol="LOAN",
                )
            )
        for order in self.rng.choices(self.tables["order"], k=200):
            payment = {
                name: order[name] for name in ("account_id", "partner_ref", "amount")
            }
            rows.append(self.entry(**payment, type="DEBIT"))
        ids = self.rng.sample([*range(1, 1500), *range(2**33, 2**33 + 1500)], len(rows))
        return [row | {"trans_id": trans_id} for row, trans_id in zip(rows, ids)]

    def requests(self) -> list[tuple]:
        lookup_keys = [(HOT_ACCOUNT, datetime(2025, 12, 16, tzinfo=UTC))] * 150
        for txn in self.rng.choices(self.tables["trans"], k=350):
            after_posting = txn["posted_at"] + self.pick(
                timedelta(0), timedelta(30), timedelta(30) + MICROSECOND
            )
            lookup_keys.append(
                (
                    txn["account_id"],
                    self.mostly(self.pick(after_posting, self.moment(self.day()))),
                )
            )
        return [
            (
                request_id,
                self.mostly(self.pick(*CLIENTS), None, UNKNOWN_ID),
                account_id,
                self.pick(None, request_id % 70),
                event_ts,
            )
            for request_id, (account_id, event_ts) in enumerate(lookup_keys)
        ]

    def line(self, table: str, row: dict) -> str:
        fields = [_format_field(row.get(name)) for name in TABLE_SCHEMAS[table]]
        corrupted = list(fields)
        corrupted[self.rng.randrange(len(fields))] = self.pick(
            "", '""', "n/a", " 12", "1e3", "12,5", "9" * 20, "007"
        )
        malformed_rows = [
            corrupted,
            corrupted,
            corrupted,
            fields[:-1],
            [*fields, "surplus"],
            [],
            ["  "],
        ]
        return ";".join(self.mostly(fields, *malformed_rows))

    def lines(self) -> list[tuple]:
        """Generate lines for two files per table. The second has updated and new rows, but its name sorts first."""
        lines = []
        for table, rows in self.tables.items():
            key = next(iter(TABLE_SCHEMAS[table]))
            sampled_rows = self.rng.sample(rows, min(len(rows), 300))
            upsert_rows = [
                self.pick(*rows) | {key: self.pick(row[key], row[key] + 5000)}
                for row in sampled_rows[:30]
            ]
            for file_name, file_rows in (
                (f"{table}_9.csv", sampled_rows),
                (f"{table}_10 +late.csv", upsert_rows),
            ):
                file_lines = [
                    ";".join(map(_format_field, TABLE_SCHEMAS[table])),
                    *(self.line(table, row) for row in file_rows),
                ]
                lines += [
                    (table, file_name, line_no, line)
                    for line_no, line in enumerate(file_lines, 1)
                ]
        return [(line_id * 3, *line) for line_id, line in enumerate(lines)]


def _format_field(value) -> str:
    if isinstance(value, datetime):
        return f"{value:%y%m%d %H:%M:%S}"
    if isinstance(value, str):
        return f'"{value}"'
    return (
        ""
        if value is None
        else f"{value:.2f}" if isinstance(value, float) else str(value)
    )

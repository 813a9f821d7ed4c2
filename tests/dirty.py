"""Generate a random, synthetic warehouse with data as dirty as the schema allows.

Values are sampled from small pools, so nulls, ties, zero sums, duplicates and boundary values are
common. Keys are skewed: one transaction ID, one customer and one cost center each cover about a third of the rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tests.building import RUN_TIME, make_landed_file, make_rows

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    'Say "hi", twice',
    "two\r\nlines",
    "back\\slash",
    "null",
    "Other",
    "ﬁ",
    "😀",
]
AMOUNTS = [None, 0, 0, 0.01, 90, 100, 100, 102, 105, -100, 1234.56, 7777.77]
LARGEST_AMOUNT = "9999999999999.99"
CATEGORIES = [None, "", "Payroll", "payroll", "Restructuring", "Fees, legal"]
MONTHS = [date(year, month, 1) for year in range(2024, 2028) for month in range(1, 13)]
BUSY_MONTHS = [
    date(2025, 10, 1),
    date(2025, 11, 1),
    date(2026, 7, 1),
    date(2026, 10, 1),
    date(2026, 11, 1),
]
# Load timestamps on day, run and load step boundaries, plus one in a daylight saving time gap.
EDGE_TIMES = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 7, 1),
    datetime(2026, 11, 20, 6),
    datetime(2026, 12, 1),
    datetime(2026, 12, 4, 23, 59, 59, 999999),
    datetime(2026, 12, 5),
    datetime(2026, 12, 9),
    RUN_TIME,
]
# Deliberately corrupted fields for the landed files.
BAD_FIELDS = [
    "",
    " ",
    " 1",
    "1e3",
    "1.234",
    "+1",
    ".5",
    "١٢",
    "yes",
    '"',
    '""',
    '"1"',
    '"a,b"',
    "a,b",
    "9" * 14,
    "0",
]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    generator = _DirtyDataGenerator(seed)
    return {
        **generator.dimensions(),
        "fact_revenue": generator.with_copies(
            make_rows("fact_revenue", *(generator.line() for _ in range(5000)))
        ),
        "fact_opex": generator.with_copies(
            make_rows("fact_opex", *(generator.expense() for _ in range(2500)))
        ),
        "fact_fx_rates": generator.with_copies(
            make_rows("fact_fx_rates", *(generator.quote() for _ in range(600)))
        ),
        "budget_versions": make_rows(
            "budget_versions", *(generator.plan_line(n - 900) for n in range(1800))
        ),
        "gl_extract": make_rows(
            "gl_extract", *(generator.posting(n) for n in range(2500))
        ),
        "landing_lines": [
            row
            for feed, make_row in (
                ("revenue", generator.line),
                ("opex", generator.expense),
                ("fx", generator.quote),
            )
            for day in (10, 11, 11)
            for row in make_landed_file(
                feed,
                [generator.text_of(make_row()) for _ in range(120)],
                datetime(2026, 12, day),
            )
        ],
    }


class _DirtyDataGenerator(Random):
    def dimensions(self) -> dict[str, list[dict]]:
        choice = self.choice
        divisions = [
            "Avrelin Care",
            "Avrelin Care",
            "Ørvund Biologics",
            None,
            "nobody",
            *NAMES,
        ]
        product_lines = [
            "Quorvex",
            "Quorvex",
            "Umbrélis",
            None,
            "",
            "quorvex",
            "Quorvex ",
        ]
        channels = ["direct", "direct", "distributor", "Direct", None]
        currency_codes = ["USD", "EUR", "EUR", "GBP", "eur", "XXX", None, ""]
        rows_by_table = {
            "dim_division": [
                (f"D{n}", name, choice(NAMES), choice(NAMES))
                for n, name in enumerate(divisions)
            ],
            "dim_product": [
                (f"P{n}", choice(NAMES), name, choice(NAMES))
                for n, name in enumerate(product_lines)
            ],
            "dim_customer": [
                (f"C{n}", choice(NAMES), channels[n % 5], None) for n in range(60)
            ],
            "dim_currency": [
                (f"Y{n}", code, None) for n, code in enumerate(currency_codes)
            ],
            "dim_cost_center": [
                (
                    f"K{n}",
                    choice(NAMES),
                    choice(NAMES[:5]),
                    choice(NAMES[-3:] + [None]),
                    choice([None, self.code("K", 30)]),
                )
                for n in range(32)
            ],
        }
        return {table: make_rows(table, *rows) for table, rows in rows_by_table.items()}

    def code(self, prefix: str, cardinality: int) -> str | None:
        if self.random() < 0.06:
            return self.choice(
                [None, "", f"{prefix}0 ", f"{prefix.lower()}1", f"{prefix}999"]
            )
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"

    def transaction_id(self) -> str:
        return self.code("T", 2000) or ""

    def day(self) -> date:
        return self.choice(self.choice([MONTHS, BUSY_MONTHS])).replace(
            day=self.choice([1, 2, 15, 28])
        )

    def date_key(self, day: date) -> int | None:
        return (
            self.choice([None, 20261131, 20260000, 99999999, -1])
            if self.random() < 0.04
            else int(f"{day:%Y%m%d}")
        )

    def load_time(self, day: date) -> datetime:
        midnight = datetime.combine(day, datetime.min.time())
        close_cutoff = (midnight.replace(day=1) + timedelta(days=31)).replace(day=10)
        on_time = midnight + timedelta(hours=28)
        return self.choice(
            [
                on_time,
                on_time,
                close_cutoff,
                close_cutoff - timedelta(microseconds=1),
                self.choice(EDGE_TIMES),
            ]
        )

    def flag(self) -> bool | None:
        return self.choices([False, True, None], [18, 1, 1])[0]

    def line(self) -> tuple:
        day, is_test = self.day(), self.flag()
        keys = (
            self.transaction_id(),
            self.code("D", 18),
            self.code("P", 7),
            self.code("C", 60),
            self.code("Y", 8),
        )
        gross_amount = LARGEST_AMOUNT if is_test else self.choice(AMOUNTS)
        adjustments = self.choices([0, -10, -100, None], [12, 3, 1, 1], k=2)
        measures = (
            gross_amount,
            *adjustments,
            self.choice(AMOUNTS),
            self.choice([None, 0, 1, 1, -1, 3, 10, 40]),
        )
        return (
            *keys,
            self.date_key(day),
            *measures,
            self.flag(),
            is_test,
            self.load_time(day),
        )

    def expense(self) -> tuple:
        day = self.day()
        keys = (self.code("K", 30), self.date_key(day), self.choice(CATEGORIES))
        return *keys, *self.choices(AMOUNTS, k=2), self.flag(), self.load_time(day)

    def quote(self) -> tuple:
        pair = self.choice(
            [
                "EUR/USD",
                "EUR/USD",
                "GBP/USD",
                "eur/USD",
                "EUR/GBP",
                "/USD",
                "USD/USD",
                None,
            ]
        )
        return (
            pair,
            None if self.random() < 0.05 else self.day(),
            self.choice([None, 0, 1, 1.1, 1.234567, 0.9]),
        )

    def plan_line(self, index: int) -> tuple:
        plan_keys = (
            self.choice(["opex", "revenue"]),
            self.code("K", 30),
            self.choice(CATEGORIES),
            self.code("D", 18),
        )
        version = self.choice([-(2**31), 1, 1, 2, 3, 2**31 - 1])
        approved_at = self.choice([None, *EDGE_TIMES])
        return (
            index * 10**15,
            *plan_keys,
            self.date_key(self.day()),
            version,
            self.choice(AMOUNTS),
            approved_at,
        )

    def posting(self, posting_id: int) -> tuple:
        transaction_id = None if self.random() < 0.1 else self.transaction_id()
        day = (
            self.choice([date(2019, 5, 5), date(2031, 1, 6)])
            if self.random() < 0.03
            else self.day()
        )
        account = self.choice(
            ["sales", "sales", "returns", "adjustments", "intercompany"]
        )
        return (
            posting_id,
            transaction_id,
            day,
            self.code("D", 18),
            self.code("Y", 8),
            account,
            self.choice(AMOUNTS),
            None,
        )

    def text_of(self, row: tuple) -> str:
        fields = [
            "" if value is None else str(value)
            for value in row
            if not isinstance(value, datetime)
        ]
        fields = [
            f'"{field}"' if "," in field or self.random() < 0.01 else field
            for field in fields
        ]
        if self.random() < 0.4:
            fields[self.randrange(len(fields))] = self.choice(BAD_FIELDS)
        return ",".join(
            fields[: self.randrange(len(fields))] if self.random() < 0.05 else fields
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10)

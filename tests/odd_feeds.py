"""Generate small feeds from a fixed seed, with far more data quality issues than real feeds.

All names, numbers and corrupted values are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskmart.dates import month_starts, shift_months
from riskmart.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEEDS,
    FINANCIALS,
    LOANS,
    Feed,
)

MONTHS = month_starts("2022-10-01", "2025-02-01")
MISSING_MONTH = date(2023, 9, 1)
"""No feed has a row for this month."""

EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "_",
        "-",
        ".",
        "NaN",
        "Infinity",
        "-inf",
        "1e39",
        "-1e39",
        "1e-46",
        "1e2",
    ),
    *(
        "0",
        "-0.0",
        "4.0",
        "4.",
        ".5",
        "-3.7",
        "+7",
        "007",
        " 12\t",
        "\n3\r\n",
        "3\x0b",
        "5\xa0",
    ),
    *(
        "9_",
        "__10000__",
        "10000",
        "12,50",
        "1.5f",
        "0x10",
        "３４",
        "-100000",
        "-100001",
        "1e-9",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "99999999999999999999",
        "3e38",
        "0.1",
        "0.3",
    ),
)
EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "_",
        "NM",
        "nm",
        "_______",
        "______",
        "good",
        "Good ",
        "x!#9",
        "a$b",
        "é",
    ),
    *(
        'say "hi"',
        "a,b",
        "back\\slash",
        "ends\\",
        "two\nlines",
        "cr\r\nlf",
        "#",
        "😀",
        "ﬁ",
    ),
)
CATEGORIES = {
    "name": ("Ann Example", "Example, Bo", "x" * 5000),
    "occupation": ("Clerk", "Nurse", "Fitter, Marine"),
    "credit_mix": ("Good", "Standard", "Bad"),
    "credit_history_age": ("3 years 2 months",),
    "payment_of_min_amount": ("Yes", "No"),
    "payment_behaviour": ("frugal_manual", "lavish_autopay"),
    "type_of_loan": (
        None,
        "Payday Loan",
        "Student Loan, Mortgage Loan,Student Loan",
        " , payday loan,,\tAuto Loan ",
    ),
}


class _FeedGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def sometimes(self, default, edge_cases, probability: float = 0.08):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def day(self, day: date) -> str | None:
        edge_cases = (
            *(None, "", "pending", f"{day:%d/%m/%Y}"),
            *(f"{day.year}-02-30", "0000-01-01", f"{day:%Y-%m}"),
            *(
                f"{day.year}-{day.month}-1",
                f" {day}\n",
                f"{day} 00:00:00",
                f"{day}T00:00:00",
            ),
            *(
                f"{day} 13:05:00",
                f"{day} 24:00:00",
                f"{day} 00:00",
                f"{day}T",
                f"{day} ",
            ),
            *(str(day + timedelta(days=14)), str(day - timedelta(days=1))),
        )
        return self.sometimes(str(day), edge_cases)

    def identifier(self, text: str) -> str | None:
        return self.sometimes(
            text, (None, "", "  ", f" {text} ", f"\t{text}", text.lower(), "😀")
        )

    def customer(self) -> str:
        return (
            "CUS_DEALER"
            if self.random.random() < 1 / 3
            else f"CUS_{self.random.randrange(25)}"
        )

    def with_repeats(self, rows: list[dict], conflict_column: str) -> list[dict]:
        """Drop ``MISSING_MONTH``, add exact duplicates and ones differing in one column, then shuffle."""
        rows = [
            row
            for row in rows
            if f"{MISSING_MONTH:%Y-%m}" not in (row["snapshot_date"] or "")
        ]
        rows = [row for row in rows if row["snapshot_date"] != "2023-9-1"]
        num_duplicates = len(rows) // 12
        rows += self.random.choices(rows, k=num_duplicates)
        rows += [
            {**row, conflict_column: "21"}
            for row in self.random.choices(rows, k=num_duplicates)
        ]
        self.random.shuffle(rows)
        return rows

    def loans(self) -> list[dict]:
        rows = []
        for loan_index in range(170):
            start = self.random.choice(MONTHS[:-4])
            customer = self.customer()
            balance = 12000.0
            overdue = 0.0
            risk = self.random.choice((0.05, 0.2, 0.6))
            for mob in range(self.random.choice((4, 8, 13, 15))):
                due = 1000.0 if mob else 0.0
                is_underpaid = self.random.random() < risk
                paid = self.random.choice((0, 250)) if is_underpaid else due + overdue
                paid = self.sometimes(paid if mob else 0, (2500,), 0.03)
                balance = balance - paid
                overdue = overdue + due - paid
                numeric_values = {
                    "tenure": 12,
                    "installment_num": mob,
                    "loan_amt": 12000,
                    "due_amt": due,
                    "paid_amt": paid,
                    "overdue_amt": overdue,
                    "balance": balance,
                }
                row = {
                    "loan_id": self.identifier(f"LN_{loan_index}"),
                    "customer_id": self.identifier(customer),
                    "loan_start_date": self.day(start),
                    "snapshot_date": self.day(shift_months(start, mob)),
                    **{
                        k: self.sometimes(str(v), EDGE_CASE_NUMBERS, 0.05)
                        for k, v in numeric_values.items()
                    },
                }
                # Replace 3e38, which would make floating-point sums depend on summation order.
                for name in ("due_amt", "paid_amt", "overdue_amt", "balance"):
                    row[name] = "9e6" if row[name] == "3e38" else row[name]
                rows.append(row)
        return self.with_repeats(rows, "balance")

    def ssn(self, customer: str) -> str | None:
        base_ssn = f"900-00-{sum(map(ord, customer)) * 7 % 60:04}"
        edge_cases = (
            None,
            "",
            "000-00-0000",
            "900000001",
            f"{base_ssn} ",
            f"{base_ssn}\n",
            "９00-00-0001",
        )
        return self.sometimes(
            self.sometimes(base_ssn, ("900-00-0007", "900-00-0014"), 0.01),
            edge_cases,
            0.2,
        )

    def customer_row(self, feed: Feed, customer: str, month: date) -> dict:
        row = {
            "customer_id": self.identifier(customer),
            "snapshot_date": self.day(month),
        }
        for field in feed.fields:
            if field.name == "age":
                row["age"] = self.sometimes(
                    str(self.random.randint(15, 103)), EDGE_CASE_NUMBERS
                )
            elif field.numeric:
                int_value = self.random.randint(-2, 22)
                float_value = self.random.uniform(0, 99)
                value = self.random.choice((int_value, float_value))
                probability = 0.01 if feed is CLICKSTREAM else 0.1
                row[field.name] = self.sometimes(
                    str(round(value, 2)), EDGE_CASE_NUMBERS, probability
                )
            elif field.name == "ssn":
                row["ssn"] = self.ssn(customer)
            elif field.name in CATEGORIES:
                value = self.random.choice(CATEGORIES[field.name])
                row[field.name] = self.sometimes(value, EDGE_CASE_TEXTS, 0.2)
        return row

    def customer_feed(
        self, feed: Feed, conflict_column: str, fraction: float
    ) -> list[dict]:
        customers = ["CUS_DEALER", *(f"CUS_{i}" for i in range(28))]
        rows = [
            self.customer_row(feed, customer, month)
            for customer in customers
            for month in MONTHS
            if self.random.random() < fraction
        ]
        return self.with_repeats(rows, conflict_column)

    def restatements(self, loans: list[dict]) -> list[dict]:
        months = ("2023-05", "2024-02", "2024-03")
        rows = [row for row in loans if (row["snapshot_date"] or "").startswith(months)]
        changes = (
            {"overdue_amt": "0"},
            {"overdue_amt": "2000"},
            {"installment_num": "6"},
        )
        return [
            {**row, **self.sometimes({}, changes, 0.5)}
            for row in rows[len(rows) // 8 :]
        ]

    def corrections(self) -> list[dict]:
        rows = [
            {
                "correction_id": correction_id,
                "received_at": datetime(
                    2025, 3, 1, microsecond=self.random.randrange(3)
                ),
                **self.customer_row(
                    FINANCIALS, self.customer(), self.random.choice(MONTHS[::2])
                ),
            }
            for correction_id in range(150)
        ]
        return self.random.sample(rows + rows[:20], 170)

    def feed_lines(self, feeds: dict[Feed, list[dict]]) -> list[dict]:
        def format_csv_field(value: str | None) -> str:
            text = "".join(char for char in value or "" if char not in "\\\r\n")
            needs_quotes = '"' in text or "," in text or self.random.random() < 0.05
            return '"' + text.replace('"', '\\"') + '"' if needs_quotes else text

        shuffled_columns = self.random.sample(LOANS.columns, len(LOANS.columns))
        file_specs = [
            *((feed.name, feed, feed.columns, 40) for feed in FEEDS),
            (LOANS.name, LOANS, [name.upper() for name in shuffled_columns], 40),
            (
                LOANS.name,
                LOANS,
                ["Remark", "", *shuffled_columns, "balance", "remark", "a,b"],
                40,
            ),
            (LOANS.name, LOANS, [" loan_id", *LOANS.columns[2:]], 5),
            (LOANS.name, LOANS, LOANS.columns, 0),
            (LOANS.name, LOANS, LOANS.columns, 2),
            ("Loan_Daily", LOANS, LOANS.columns, 5),
        ]
        lines = [{"file_id": -1, "line_no": 1, "feed": LOANS.name, "line_text": "  "}]
        for file_id, (declared_feed, feed, header, num_rows) in enumerate(file_specs):
            csv_lines = [""] * (file_id % 2) + [",".join(map(format_csv_field, header))]
            for row in self.random.sample(feeds[feed], num_rows):
                fields = [format_csv_field(row.get(name.lower())) for name in header]
                fields = self.sometimes(
                    fields, (fields[:3], [*fields, "x"], [" "], ["\t"]), 0.15
                )
                csv_lines.append(",".join(fields))
            lines += [
                {
                    "file_id": file_id,
                    "line_no": 90_000 * n,
                    "feed": declared_feed,
                    "line_text": text,
                }
                for n, text in enumerate(csv_lines)
            ]
        type_inference_lines = (
            "n,big,real,day,time,mixed",
            "1,1,1,2023-01-01,2023-01-01,1",
        )
        type_inference_lines += (
            "-5,2147483648, NaN,2024-02-29,2023-1-1,2023-01-01",
            ",,1e999,,,",
        )
        lines += [
            {"file_id": 99, "line_no": n, "feed": "types", "line_text": text}
            for n, text in enumerate(type_inference_lines)
        ]
        return self.random.sample(lines, len(lines))

    def requests(self) -> list[dict]:
        dates = (
            *(
                "2023-01-01",
                "2023-01-15",
                "2023-8-1",
                "2024-02-29",
                "2024-02-10",
                "2024-12-01",
            ),
            *(
                "2022-11-30",
                "2025-02-01",
                "2023-02-30",
                "0000-01-01",
                "2023-01-01 ",
                "",
                None,
            ),
        )
        return [
            {
                "request_id": request_id,
                "source_name": self.random.choice(
                    [*(feed.name for feed in FEEDS), "bureau", None]
                ),
                "start_date": self.random.choice(
                    dates[:8] if request_id % 3 else dates
                ),
                "end_date": self.random.choice(dates[:8] if request_id % 4 else dates),
                "label_offset_months": self.random.choice(
                    (6, 3, 0, -2, None, 2**31 - 1, -(2**31))
                ),
            }
            for request_id in range(60)
        ]


def _make_string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


def write_edge_case_feeds(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    """Write all input tables to ``output_dir`` as Parquet and return its path."""
    generator = _FeedGenerator(seed)
    feeds = {
        LOANS: generator.loans(),
        ATTRIBUTES: generator.customer_feed(ATTRIBUTES, "age", 0.7),
        FINANCIALS: generator.customer_feed(FINANCIALS, "annual_income", 0.4),
        CLICKSTREAM: generator.customer_feed(CLICKSTREAM, "fe_7", 0.7),
    }
    correction_fields = [
        ("correction_id", pa.int64()),
        ("received_at", pa.timestamp("us")),
    ]
    line_fields = [
        ("file_id", pa.int64()),
        ("line_no", pa.int64()),
        *_make_string_fields("feed", "line_text"),
    ]
    request_fields = [
        ("request_id", pa.int64()),
        *_make_string_fields("source_name", "start_date", "end_date"),
        ("label_offset_months", pa.int32()),
    ]
    tables = {
        **{
            feed.raw: (rows, _make_string_fields(*feed.columns))
            for feed, rows in feeds.items()
        },
        "loan_restatements": (
            generator.restatements(feeds[LOANS]),
            _make_string_fields(*LOANS.columns),
        ),
        "financial_corrections": (
            generator.corrections(),
            correction_fields + _make_string_fields(*FINANCIALS.columns),
        ),
        "feed_lines": (generator.feed_lines(feeds), line_fields),
        "backfill_requests": (generator.requests(), request_fields),
    }
    for name, (rows, fields) in tables.items():
        table = pa.Table.from_pylist([] if empty else rows, pa.schema(fields))
        pq.write_table(table, Path(output_dir) / f"{name}.parquet")
    return str(output_dir)

"""Synthetic shop data covering the edge cases that the table schemas allow.

Values have low cardinality, so ties and duplicate keys are common. Any value may be null, rows are
duplicated, and the data is skewed toward one order, seller, product and buyer. Landing files are
deliberately corrupted.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from sellerhouse.schemas import EXTRACT_SCHEMAS

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = ["", " ", "x" * 65, "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"]
STATES = ["SP", "SP", "RJ", "sp", " SP", "", "all", "TOO LONG"]
CITIES = [
    "são paulo",
    "Sao  Paulo ",
    "sa\N{COMBINING TILDE}o paulo",
    "SÃO PAULO",
    "santos",
    "\tsantos",
    "",
    "y" * 129,
]
PREFIXES = ["01037", "1037", "20040", "69900", "99999", ""]
CATEGORIES = ["livros", "jogos", "LIVROS", " jogos", "moveis", ""]
STATUSES = ["delivered"] * 5 + [
    "shipped",
    "canceled",
    "unavailable",
    "Delivered ",
    " CANCELED",
    "",
]
MESSAGES = [
    "great, thanks",
    "great and fast",
    'late and "broken"',
    "late\r\n\r\nagain\nand\ragain",
    " padded\t",
    "ends in a backslash \\",
    '"',
    "a NUL, \0 inside",
    "#1 \N{GRINNING FACE}",
    "   ",
    "",
]
# Dates near the boundaries of the jobs' date ranges, plus a daylight saving time transition.
DAYS = [
    "2017-10-15",
    "2017-12-31",
    "2018-01-30",
    "2018-04-01",
    "2018-05-30",
    "2018-06-30",
    "2018-07-31",
    "2018-09-01",
]
BAD_FIELDS = [
    "1,5",
    "$3",
    " 7",
    "7\n",
    "+7",
    "1e3",
    "1.",
    "1.234",
    "2147483648",
    "123456789.12",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "2018-02-30 10:00:00",
    "2018-01-01 24:00:00",
    "2018-01-01 10:00:60",
    "0000-01-01 00:00:00",
    "2018-1-1 10:00:00",
    "2018-01-01T10:00:00",
    "2018-01-01",
    "007",
    "-0",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    generator = _ShopDataGenerator(seed)
    return {
        **generator.extracts(),
        "raw_geolocation": generator.rows(60, generator.point),
        "order_updates": generator.updates(),
        "report_requests": generator.requests(),
        "landing_files": generator.landed_files(),
        "order_deletes": generator.log(30, lambda: [generator.key("o", 170)]),
        "order_item_updates": generator.log(200, generator.item_change),
    }


def generate_random_texts(count: int) -> list[str]:
    """Generate short strings from characters that CSV parsers often mishandle."""
    rng = random.Random(1)
    fragments = [
        *'a"",\n\r\\ \t\0#\'',
        "\r\n",
        "\N{BYTE ORDER MARK}",
        "\N{GRINNING FACE}",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(count)]


class _ShopDataGenerator(random.Random):
    def extracts(self) -> dict[str, list]:
        return {
            "raw_orders": self.rows(170, self.order),
            "raw_order_items": self.rows(500, self.item),
            "raw_payments": self.rows(150, self.payment),
            "raw_reviews": self.rows(200, self.review),
            "raw_customers": self.rows(150, self.customer),
            "raw_sellers": self.rows(25, lambda: [self.key("s", 14), *self.address()]),
            "raw_products": self.rows(50, self.product),
            "raw_category_translation": self.rows(6, self.translation),
        }

    def rows(self, count, row_factory) -> list:
        rows = [self.with_nulls(row_factory()) for _ in range(count)]
        rows.append([None] * len(rows[0]))
        rows += self.choices(rows, k=1 + count // 10)
        return self.sample(rows, len(rows))

    def with_nulls(self, row: list) -> list:
        return [None if self.random() < 0.06 else value for value in row]

    def key(self, prefix: str, cardinality: int, hot_key_rate: float = 0.0) -> str:
        if self.random() < 0.04:
            return self.choice(EDGE_CASE_IDS)
        return f"{prefix}{0 if self.random() < hot_key_rate else self.randrange(cardinality)}"

    def time(self) -> datetime:
        return self.after(datetime.fromisoformat(self.choice(DAYS)), 0, 3)

    def after(self, start: datetime, min_days: int, max_days: int) -> datetime:
        midnight = datetime(start.year, start.month, start.day)
        seconds = self.choice([0, 0, 1800, 50400, 86399.999999])
        return midnight + timedelta(
            days=self.randint(min_days, max_days), seconds=seconds
        )

    def amount(self) -> Decimal:
        if self.random() < 0.1:
            return Decimal(
                self.choice(["0", "-5", "2", "50", "1000.01", "99999999.99"])
            )
        return Decimal(self.choice(["10", "10", "10.01", "12.35"]))

    def address(self) -> list:
        return [self.choice(PREFIXES), self.choice(CITIES), self.choice(STATES)]

    def order(self) -> list:
        purchased_at = self.time()
        timestamps = [
            self.after(purchased_at, -1, max_days) for max_days in (1, 3, 8, 4)
        ]
        return [
            self.key("o", 140, 0.02),
            self.key("c", 100),
            self.choice(STATUSES),
            purchased_at,
            *timestamps,
        ]

    def item(self) -> list:
        foreign_keys = [self.key("p", 40, 0.3), self.key("s", 16, 0.3)]
        line_key = [self.key("o", 160, 0.2), self.randint(1, 3)]
        return [*line_key, *foreign_keys, self.time(), self.amount(), self.amount()]

    def payment(self) -> list:
        method = self.choice(["card", "CARD ", "voucher", ""])
        value = self.choice(
            [self.amount() + self.amount()] * 9 + [Decimal("9999999999.99")]
        )
        return [
            self.key("o", 170, 0.2),
            self.randint(1, 2),
            method,
            self.randint(-1, 4),
            value,
        ]

    def review(self) -> list:
        score = self.choice([1, 2, 3, 4, 5] * 8 + [0, 10, 2**31 - 1])
        keys = [self.key("r", 180), self.key("o", 150, 0.2)]
        return [*keys, score, self.choice(MESSAGES), self.time(), self.time()]

    def customer(self) -> list:
        return [self.key("c", 105), self.key("u", 50, 0.3), *self.address()]

    def product(self) -> list:
        weight = self.choice([0, -1, 100, 250, 900, 30000])
        return [
            self.key("p", 38),
            self.choice(CATEGORIES),
            weight,
            *self.choices([1, 2**31 - 1], k=3),
        ]

    def translation(self) -> list:
        return [self.choice(CATEGORIES[:3]), self.choice(["books", "games", "moveis"])]

    def point(self) -> list:
        latitude = self.choice([self.uniform(-30, 5)] * 8 + [90.0, 120.0, float("nan")])
        return [
            self.choice(PREFIXES[:4]),
            latitude,
            self.choice([self.uniform(-70, -35), -46.5, 181.0]),
        ]

    def updates(self) -> list:
        entries = []
        for update_id in self.sample(range(1000), 150):
            changed_at = self.time()
            fields = self.with_nulls(self.order()[1:])
            entries.append(
                [
                    update_id,
                    changed_at,
                    self.after(changed_at, 0, 200),
                    self.key("o", 170, 0.3),
                    *fields,
                ]
            )
        return entries + self.choices(entries, k=20)

    def log(self, count, payload_factory) -> list:
        entry_ids = self.sample(range(1000), count)
        entries = [
            [entry_id, self.time(), self.time(), *payload_factory()]
            for entry_id in entry_ids
        ]
        return entries + self.choices(entries, k=count // 10)

    def item_change(self) -> list:
        item = self.item()
        return [self.random() < 0.3, *item[:2], *self.with_nulls(item[2:])]

    def requests(self) -> list:
        return [
            [
                request_id,
                self.time(),
                self.choice(["top", "top", "detail", "fulfillment", "health", "TOP"]),
                self.choice([None, None, -1, 0, 1, 3, 100, 101]),
                self.choice(
                    [
                        None,
                        "order_count",
                        "on_time_rate",
                        "avg_review_score",
                        "",
                        "Order_count",
                    ]
                ),
                self.choice([None, "S0", self.key("s", 16), self.key("s", 16)]),
                self.choice([None, "ZZ", *STATES]),
            ]
            for request_id in range(200)
        ]

    def landed_files(self) -> list:
        files = [("raw_geolocation", "a,b\n1,2\n"), ("unheard of", 'a\n\n1\n \n""\n')]
        for feed, rows in self.extracts().items():
            header = list(EXTRACT_SCHEMAS[feed])
            parts = [self.csv_text(header, rows[start::4]) for start in range(4)]
            invalid_parts = [
                self.csv_text(["wrong", *header[1:]], rows[:3]),
                self.csv_text(header, []),
            ]
            texts = [
                *parts,
                parts[0],
                *invalid_parts,
                None,
                "",
                "\N{BYTE ORDER MARK}\r\n\n",
            ]
            files += [(feed, text) for text in texts]
        return [
            [file_id, feed, self.time(), text]
            for file_id, (feed, text) in enumerate(files)
        ]

    def csv_text(self, header: list, rows: list) -> str:
        column_order = self.sample(range(len(header) + 1), len(header) + 1)
        line_end = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        lines = []
        for row in [[*header, 'extra, "new"'], *([*row, 1.5] for row in rows)]:
            fields = [_format_csv_value(row[index]) for index in column_order]
            if lines and self.random() < 0.15:
                fields[self.randrange(len(fields))] = self.choice(BAD_FIELDS)
            if lines and self.random() < 0.05:
                fields = self.choice([fields[1:], [*fields, ""]])
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting).writerow(fields)
            lines += [buffer.getvalue().removesuffix("\r\n")] + [""] * (
                self.random() < 0.05
            )
        prefix = self.choice(["", "\N{BYTE ORDER MARK}", line_end])
        suffix = self.choice(["", line_end])
        return prefix + line_end.join(lines) + suffix


def _format_csv_value(value) -> str:
    if isinstance(value, datetime):
        return value.isoformat(" ", "seconds")
    return "" if value is None else str(value)

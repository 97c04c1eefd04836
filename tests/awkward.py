"""A small marketplace dataset made up mostly of edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from orderloom.schema import (
    BATCH_RECORDS,
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RAW_TABLES,
    REVIEWS,
    SELLERS,
    TEXT,
    TRANSLATION,
    Table,
)

NEEDS_QUOTES = ["a,b", '"', 'say "hi"', '\\"', "two\nlines", "cr\r\nlf"]
TEXTS = [None, "", " ", "null", "\\N", "back\\", "#1", "😀", " pad ", *NEEDS_QUOTES]
CITIES = [
    None,
    "",
    "Alba",
    "alba",
    " Alba",
    "Alba, East",
    "Ünd",
    "Ａ",
    "😀",
    *[f"town {n}" for n in range(6)],
]
STATES = [None, "", "AA", "aa", "BB", "😀😀"]
STATUSES = ["delivered"] * 10 + ["Delivered", " delivered", "shipped", "", None]
AMOUNTS = [None, "0.00", "10.00", "10.00", "20.00", "58.90", "-5.00", "99999999.99"]
MALFORMED = [
    "n/a",
    "12x",
    "2018-13-41 10:00:00",
    "2018-02-30 00:00:00",
    "9" * 20,
    "1.239",
    "2018",
    "1.5",
]
PATTERN_MATCHING_CATEGORIES = [
    "health_x",
    "healthy",
    "watches_a",
    "bed-bath-table",
    "computers_b",
]
ENGLISH_CATEGORIES = [
    *PATTERN_MATCHING_CATEGORIES,
    "Others",
    "Games",
    "games",
    "straße",
    "",
    None,
]
CATEGORIES = [f"kind_{n}" for n in range(22)]
LOAD_DATES = [
    date(2018, 9, 15),
    date(2018, 10, 1),
    date(2018, 10, 15),
    date(2018, 11, 1),
]
# Day and reporting period boundaries, and times that fall in a daylight saving gap in some time zones.
EDGE_CASE_TIMESTAMPS = [
    datetime(2016, 12, 31, 23, 59, 59),
    datetime(2017, 1, 1),
    datetime(2017, 10, 15, 0, 30),
    datetime(2018, 3, 11, 2, 30),
    datetime(2018, 6, 1),
]

# A single customer, with one training example and one scoring example per model.
MINIMAL_TABLES = {
    CUSTOMERS: [("c", "u", 1, "Alba", "AA")],
    ORDERS: [
        ("o1", "c", "delivered", "2018-05-30", None, None, "2018-06-03", "2018-06-09"),
        ("o2", "c", "delivered", "2018-06-30", None, None, "2018-07-03", "2018-07-01"),
    ],
    ORDER_ITEMS: [("o1", 1, "p", "s", None, "1.00")],
    REVIEWS: [
        ("r1", "o1", 5, None, "fine", "2018-01-01"),
        ("r2", "o2", 1, None, "bad", "2018-07-01"),
    ],
    PRODUCTS: [("p", "tea"), ("p1", "kites"), ("q",)],
}


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.received: dict[str, datetime | None] = {}

    def known_id(self, prefix: str, count: int) -> str:
        """Return an ID that usually exists, skewed so that a third of the draws return the first ID."""
        return self.pick(
            [f"{prefix}0", *[f"{prefix}{self.random.randrange(count + 3)}"] * 2]
        )

    def optional_id(self, prefix: str, count: int) -> str | None:
        return self.pick([None, "", *[self.known_id(prefix, count)] * 18])

    def time(self) -> datetime | None:
        random_time = datetime(2016, 11, 1) + timedelta(
            seconds=self.random.randrange(640 * 86_400)
        )
        return self.pick([None, self.pick(EDGE_CASE_TIMESTAMPS), *[random_time] * 8])

    def after(self, start: datetime | None) -> datetime | None:
        offsets = [
            timedelta(0),
            timedelta(days=-2),
            timedelta(hours=168),
            timedelta(hours=168, seconds=1),
        ]
        offset = self.pick(
            [*offsets, *[timedelta(hours=self.random.randrange(600))] * 4]
        )
        return self.pick([None, *[start + offset if start else self.time()] * 7])

    def row(self, table: Table, index: int) -> list:
        pick = self.pick
        zip_prefix = pick([None, 7, *range(100, 108)])
        if table == CUSTOMERS:
            return [
                f"c{index}",
                pick(["", *[self.known_id("u", 90)] * 30]),
                zip_prefix,
                pick(CITIES),
                pick(STATES),
            ]
        if table == ORDERS:
            purchased_at = self.time()
            event_times = [self.after(purchased_at) for _ in range(4)]
            self.received.setdefault(f"o{index}", event_times[2])
            return [
                f"o{index}",
                self.known_id("c", 120),
                pick(STATUSES),
                purchased_at,
                *event_times,
            ]
        if table == ORDER_ITEMS:
            ids = [self.optional_id("p", 60), self.optional_id("s", 8)]
            line_number = pick([None, 0, 1, 1, 2, 3])
            return [
                self.known_id("o", 200),
                line_number,
                *ids,
                self.time(),
                pick(AMOUNTS),
                pick(AMOUNTS),
            ]
        if table == PAYMENTS:
            payment_type = pick([None, "", "card", "Card ", "wallet"])
            return [
                self.known_id("o", 200),
                pick([None, 1, 2]),
                payment_type,
                pick([None, 0, 3]),
                pick(AMOUNTS),
            ]
        if table == REVIEWS:
            order_id = self.known_id("o", 200)
            score = pick([None, 0, 1, 2, 3, 4, 5, 10])
            message = pick(
                [*TEXTS, "good FINE", "bad awful", "good good", 'long, "text" ' * 3000]
            )
            timestamps = [self.time(), self.after(self.received.get(order_id))]
            return [
                self.known_id("r", 150),
                order_id,
                score,
                pick(TEXTS),
                message,
                *timestamps,
            ]
        if table == PRODUCTS:
            measurements = [pick([None, 0, 5, 40]) for _ in range(7)]
            measurements[3] = pick([None, 0, 250, 2**31])
            return [
                f"p{index}",
                pick([None, "", "KIND_1", " kind_1", "a|b", *CATEGORIES]),
                *measurements,
            ]
        if table == SELLERS:
            return [self.known_id("s", 8), zip_prefix, pick(CITIES), pick(STATES)]
        if table == TRANSLATION:
            category = (
                CATEGORIES[index] if index < 20 else pick([None, "", *CATEGORIES[:4]])
            )
            return [
                category,
                (
                    ENGLISH_CATEGORIES[index % 20]
                    if index % 20 < len(ENGLISH_CATEGORIES)
                    else f"english_{index % 19}"
                ),
            ]
        latitude = self.random.uniform(-30, 5)
        longitude = self.random.uniform(-60, -35)
        return [
            zip_prefix,
            pick([None, *[latitude] * 5]),
            pick([None, *[longitude] * 5]),
            pick(CITIES),
            pick(STATES),
        ]

    def table(self, table: Table, count: int) -> list[list]:
        rows = [self.row(table, index) for index in range(count)]
        if table.key:
            return [*rows, ["", *self.row(table, count)[1:]]]
        return rows + self.random.choices(rows, k=count // 8)

    def record(self, table: Table, row: list) -> str:
        """Serialize a row as CSV, occasionally with malformed, missing or extra fields."""
        cells = ["" if cell is None else str(cell) for cell in row]
        cell_index = self.random.randrange(len(cells))
        corruption_draw = self.random.random()
        if corruption_draw < 0.15:
            cells[cell_index] = self.pick(
                ["", "x" * 300, "AA  "]
                if table.fields[cell_index].type == TEXT
                else MALFORMED
            )
        elif corruption_draw < 0.2:
            cells = cells[: max(cell_index, 2)]
        elif corruption_draw < 0.25:
            cells.append(self.pick(["", "sur,plus"]))
        needs_quotes = [
            any(char in cell for char in ',"\r\n') or self.random.random() < 0.05
            for cell in cells
        ]
        escaped = [cell.replace('"', '""') for cell in cells]
        return ",".join(
            f'"{cell}"' if quote else cell for cell, quote in zip(escaped, needs_quotes)
        )

    def batches(self, tables: dict[Table, list[list]]) -> list[tuple]:
        """Generate batches of new, updated and redelivered rows, with some missing files and schema drift."""
        missing_files = {
            (0, REVIEWS),
            (1, PRODUCTS),
            (2, PAYMENTS),
            (2, SELLERS),
            (3, TRANSLATION),
        }
        records = [
            (date(2018, 9, 1), "coupons", "code,value", text)
            for text in ("A,1", "B,2.5", ",")
        ]
        for table in RAW_TABLES:
            delivered: list[str] = []
            for batch_index, load_date in enumerate(LOAD_DATES):
                if (batch_index, table) in missing_files:
                    continue
                indices = [
                    self.random.randrange(len(tables[table]) + 20) for _ in range(30)
                ]
                rows = self.random.choices(tables[table], k=40) + [
                    self.row(table, index) for index in indices
                ]
                header = table.columns
                if (batch_index, table) == (1, ORDERS):
                    header, rows = [header[1], header[0], *header[2:]], [
                        [row[1], row[0], *row[2:]] for row in rows
                    ]
                if (batch_index, table) == (2, ORDERS):
                    header = [
                        name.replace("approved_at", "approved_timestamp")
                        for name in header
                    ]
                csv_rows = [self.record(table, row) for row in rows]
                delivered += csv_rows
                redelivered = self.random.choices(delivered, k=15)
                records += [
                    (load_date, table.name, ",".join(header), text)
                    for text in csv_rows + redelivered
                ]
        self.random.shuffle(records)
        return [(index, *record) for index, record in enumerate(records)]


def generate_edge_case_tables(seed: int = 0) -> dict[Table, list]:
    generator = _EdgeCaseGenerator(seed)
    row_counts = {
        CUSTOMERS: 120,
        ORDERS: 200,
        ORDER_ITEMS: 700,
        PAYMENTS: 260,
        REVIEWS: 240,
        PRODUCTS: 60,
        SELLERS: 16,
    }
    row_counts |= {TRANSLATION: 26, GEOLOCATION: 40}
    tables = {
        table: generator.table(table, count) for table, count in row_counts.items()
    }
    return {**tables, BATCH_RECORDS: generator.batches(tables)}

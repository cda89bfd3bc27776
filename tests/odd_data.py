"""A small dataset made up mostly of edge-case values. All of it, including the malformed records, is synthetic.

Values are drawn from small pools to produce key collisions, tied dates and duplicate rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime

from starloom.sources import schemas

IDS = [None, -1, 0, 2**40, *range(1, 40)]
NAMES = [
    None,
    "",
    " ",
    "Ana",
    " ana ",
    "Anna",
    "Aña",
    "Ann",
    "An",
    "\tAna",
    "\xa0Ana",
    "Аня",
    "An😀",
    "A" * 50,
]
CODES = [
    None,
    "",
    " ",
    "M",
    " m ",
    "S",
    "s",
    "F",
    "f ",
    "R",
    "T",
    "Male",
    " FEMALE",
    "M\t",
    "X",
    "n/a",
]
CREATE_DATES = [
    None,
    date(1, 1, 2),
    date(2020, 2, 29),
    date(2020, 3, 1),
    date(2026, 1, 1),
    date(9999, 12, 31),
]
BIRTH_DATES = [
    None,
    date(1900, 1, 1),
    date(1923, 12, 31),
    date(1924, 1, 1),
    date(1986, 1, 1),
    date(1986, 1, 2),
]
BIRTH_DATES += [date(2026, 1, 1), date(2026, 1, 2)]
COUNTRIES = [
    None,
    "",
    "  ",
    "DE",
    " de",
    "us",
    "USA ",
    "US\xa0",
    "DE\r",
    "France",
    "FRANCE",
    " México",
    "N/A",
    "日本",
]
START_TIMESTAMPS = [
    None,
    datetime(1900, 1, 1),
    datetime(2021, 1, 1),
    datetime(2024, 2, 29),
    datetime(2024, 2, 29, 9, 30),
]
START_TIMESTAMPS += [datetime(2025, 1, 1, 23, 59, 59), datetime(2030, 1, 1)]
VALID_DATE_INTS = [
    10000101,
    19000101,
    20201231,
    20210101,
    20231130,
    20231231,
    20240101,
    20240228,
    20240229,
    20240301,
]
VALID_DATE_INTS += [
    20240530,
    20240815,
    20241231,
    20250101,
    20250630,
    20250701,
    20251231,
    20260101,
    20260102,
    99991231,
]
MALFORMED_DATE_INTS = [
    None,
    0,
    -1,
    5489,
    9991231,
    202401011,
    -20240101,
    2**31 - 1,
    -(2**31),
]
INVALID_CALENDAR_DATE_INTS = [
    20230229,
    19000229,
    20241301,
    20240100,
    20240001,
    20240431,
    99999999,
    -2023011,
]
AMOUNTS = [None, -100, -7, 0, 100, 101, 2**31 - 1]
QUANTITIES = [None, -2, 0, 1, 2, 2, 3]
PRICES = [None, -50, 0, 50, 50, 60, -(2**31)]
FIELD_VALUES_BY_TYPE = {
    "string": [
        "",
        " ",
        "KN1",
        " kn2 ",
        '"quoted"',
        "é" * 50,
        "😀" * 50,
        "é" * 51,
        "a\rb",
    ],
    "int": [
        "",
        "20240229",
        " +07 ",
        "-0",
        "2147483647",
        "2147483648",
        "12.50",
        "1e3",
        " ",
        "7\t",
        "7\r",
        "٣",
        "-",
    ],
    "bigint": [
        "",
        "1",
        "2",
        "0000000000000000000003",
        "9223372036854775807",
        "9223372036854775808",
        "1 2",
        "0x1F",
    ],
    "date": [
        "",
        "2024-02-29",
        " 0001-01-01 ",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 10:00:00",
        "0000-01-01",
        "2024",
    ],
    "timestamp_ntz": [
        "",
        "2024-02-29",
        "2024-02-29 23:59:59 ",
        "2024-02-29 24:00:00",
        "2024-02-29T10:00:00",
    ],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all ten source tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def add_noise(text: str) -> str | None:
        return choice(
            [text] * 12
            + [text.lower(), f"{text} ", f" {text}", f"{text}\t", "", " ", None]
        )

    def make_customer_number(prefixes: list[str]) -> str | None:
        return add_noise(f"{choice(prefixes)}{rng.randrange(110)}")

    def make_customer() -> tuple:
        return (
            choice(IDS),
            make_customer_number(["KN"]),
            choice(NAMES),
            choice(NAMES[2:7]),
            choice(CODES),
            choice(CODES),
            choice(CREATE_DATES),
        )

    def make_product() -> tuple:
        key = add_noise(
            f"{choice(['AA-BB-'] * 4 + ['CC-DD-', 'CC_DDx', 'ZZ-ZZ-'])}P{rng.randrange(14)}"
        )
        cost = choice([None, -3, 0, 5, 70])
        return (
            choice(IDS),
            choice([key] * 9 + ["AA-B"]),
            choice(NAMES),
            cost,
            choice(CODES),
            choice(START_TIMESTAMPS),
            choice(START_TIMESTAMPS),
        )

    def make_category() -> tuple:
        return (
            add_noise(choice(["AA_BB", "CC_DD"])),
            choice(NAMES),
            choice(NAMES),
            choice(CODES),
        )

    def make_sales_line(date_ints: list[int | None]) -> tuple:
        order_number = add_noise(f"SO{choice([rng.randrange(150), rng.randrange(3)])}")
        measures = choice(AMOUNTS), choice(QUANTITIES), choice(PRICES)
        customer_id = choice([*IDS, 50, 51, 52, 53])
        return (
            order_number,
            add_noise(f"P{rng.randrange(2, 16)}"),
            customer_id,
            choice(date_ints),
            choice(date_ints),
            choice(date_ints),
            *measures,
        )

    def generate_with_duplicates(count: int, make_row) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    def make_customer_change() -> tuple:
        return (
            choice([*IDS, *range(50, 53), *range(50, 60)]),
            *make_customer()[1:],
            choice([-1, 0, 5]),
        )

    def make_sales_change() -> tuple:
        batch = choice([-1, 0, 5])
        return (
            *make_sales_line(
                VALID_DATE_INTS
                + MALFORMED_DATE_INTS
                + (INVALID_CALENDAR_DATE_INTS if batch else [])
            ),
            batch,
        )

    return {
        schemas.CUSTOMERS: generate_with_duplicates(90, make_customer),
        schemas.PRODUCTS: generate_with_duplicates(90, make_product),
        schemas.SALES: generate_with_duplicates(
            1500,
            lambda: make_sales_line(
                VALID_DATE_INTS * 3 + MALFORMED_DATE_INTS + INVALID_CALENDAR_DATE_INTS
            ),
        ),
        schemas.DEMOGRAPHICS: generate_with_duplicates(
            250,
            lambda: (
                make_customer_number(["KN", "NASKN", "NASNASKN"]),
                choice(BIRTH_DATES),
                choice(CODES),
            ),
        ),
        schemas.LOCATIONS: generate_with_duplicates(
            150,
            lambda: (
                make_customer_number(["KN", "KN-", "K-N-", "KN–"]),
                choice(COUNTRIES),
            ),
        ),
        schemas.CATEGORIES: generate_with_duplicates(5, make_category),
        schemas.CUSTOMER_CHANGES: generate_with_duplicates(70, make_customer_change),
        schemas.PRODUCT_CHANGES: generate_with_duplicates(
            30, lambda: (*make_product(), choice([-1, 0, 5]))
        ),
        schemas.SALES_CHANGES: generate_with_duplicates(90, make_sales_change),
        schemas.ARCHIVED_LINES: _generate_archive_rows(rng),
    }


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    def make_csv_line(table: str) -> str:
        pools = [
            FIELD_VALUES_BY_TYPE[column.dataType.simpleString()]
            for column in schemas.EXTRACT_SCHEMAS[table]
        ]
        fields = [
            rng.choice(pool if rng.random() < 0.2 else pool[:3]) for pool in pools
        ]
        line = ",".join(rng.choice([fields] * 9 + [fields[1:], [*fields, ""], []]))
        return line + rng.choice(["", "", "\r", "\r", "\r\r"])

    lines = [
        ("CRM_CUST_INFO", "other.csv", 2, "1,a,b,c,d,e,"),
        (schemas.LOCATIONS, "header only.csv", 1, "cid,cntry"),
    ]
    for table, schema in schemas.EXTRACT_SCHEMAS.items():
        lines += [
            (table, "a/b=c.csv", line_number, make_csv_line(table))
            for line_number in range(1, 50)
        ]
        lines += [
            (table, "headless.csv", line_number, make_csv_line(table))
            for line_number in range(2, 30)
        ]
        lines.append((table, "headless.csv", 30, ",".join(schema.names)))
    return [(line_id, *line) for line_id, line in enumerate(lines)]

"""Generate small synthetic raw tables with deliberate data issues: skewed keys, nulls, duplicates and malformed text."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallystar.plans.access.codebook import CODE_BOOK, INTERVIEWS
from tallystar.plans.credit.applications import APPLICATIONS, CATEGORICAL_COLUMNS
from tallystar.plans.indicators.panel import EXPORTED_YEARS, PANEL
from tallystar.plans.recruits.scoring import ANSWERS
from tallystar.plans.salary.study import CODED, STAFF
from tallystar.plans.warehouse import shop
from tallystar.sources.raw import Source

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\t\n",
    "?",
    " ?",
    'say "hi", \\',
    "a\r\nb",
    "\U0001f600",
    "～",
    "São",
    "x" * 300,
]
EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "?",
    "n/a",
    "<0.1",
    "1e3",
    "1.",
    ".5",
    "+1",
    "7\n",
    "\t7",
    " 12.5 ",
    "-0",
    "007",
    "-3.5",
]
EDGE_CASE_PAIRS = [
    None,
    "",
    "(1, )",
    " ( 2 , 3 ) ",
    "(03,05)",
    "(11, 5)",
    "(4, 999999999)",
    "(4, 1000000000)",
    "(2, 5)\n",
]
MALFORMED_PAIRS = [
    "(2, 5);(3, 5)",
    ";(2, 5)",
    "(0000000002, 5)",
    "(-2, 5)",
    "(2,\t5)",
    "(٢, 5)",
    '"(2, 5)"',
]


def write_table(output_dir: Path, source: Source, rows: list[dict]) -> None:
    """Write rows to the source's Parquet file, filling missing columns with nulls."""
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in source.schema.items()}
    )
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), output_dir / f"{source.name}.parquet"
    )


class _RandomDataGenerator(random.Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.12
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def id(self, prefix: str, cardinality: int) -> str | None:
        """Return a skewed, occasionally invalid id. About a third of the values are forced to hot key 0."""
        key = 0 if self.random() < 1 / 3 else self.randrange(cardinality)
        return self.mostly(
            f"{prefix}{key}",
            [None, "", f"{prefix.upper()}1", f"{prefix}1 ", "unknown"],
            0.06,
        )

    def numbered(self, rows: list[dict], id_column: str = "line_no") -> list[dict]:
        """Add unique random ids that are non-contiguous, may be negative and are independent of other columns."""
        return [
            {id_column: row_id, **row}
            for row_id, row in zip(self.sample(range(-500, 5000), len(rows)), rows)
        ]


def _shop(rng: _RandomDataGenerator, size: int) -> dict[str, list[dict]]:
    extract_dates = [date(2017, 12, 31), date(2018, 1, 1), date(2018, 11, 4)]
    edge_case_timestamps = [
        None,
        datetime(2015, 12, 31, 23, 59, 59, 999999),
        datetime(2016, 1, 1),
        datetime(2020, 1, 1),
    ]
    edge_case_timestamps += [
        datetime(1, 1, 2),
        datetime(1582, 10, 10),
        datetime(9999, 12, 30, 23, 59, 59, 999999),
    ]
    timestamps = [
        datetime(2018, *parts)
        for parts in (
            (1, 1),
            (3, 30, 9),
            (11, 4, 0, 30),
            (11, 30, 23),
            (12, 1),
            (12, 25, 5),
        )
    ]
    timestamps += [
        datetime(2017, 12, 31, 23, 59),
        datetime(2019, 12, 31, 23, 59, 59, 1),
    ]

    def generate_address(column_prefix: str) -> dict:
        return {
            f"{column_prefix}_zip_code_prefix": rng.id("0", 9),
            f"{column_prefix}_city": rng.mostly(
                f"city {rng.randrange(rng.choice([2, 14]))}", EDGE_CASE_STRINGS
            ),
            f"{column_prefix}_state": rng.mostly("AA", [None, "aa", "BB"], 0.2),
        }

    def generate_amount() -> Decimal | None:
        return rng.mostly(
            Decimal(rng.randrange(20000)) / 100,
            [None, Decimal("-5.00"), Decimal("99999999.99")],
        )

    def generate_measurement(limit: float) -> float | None:
        edge_cases = [
            *NULL_AND_NON_FINITE_VALUES,
            1.005,
            -0.0,
            limit,
            limit * (1 - 1e-12),
        ]
        return rng.mostly(round(rng.uniform(-40, 40), 4), edge_cases, 0.3)

    table_specs = {
        shop.CUSTOMERS.name: (
            2,
            lambda: {"customer_id": rng.id("c", 30), **generate_address("customer")},
        ),
        shop.SELLERS.name: (
            1,
            lambda: {"seller_id": rng.id("s", 16), **generate_address("seller")},
        ),
        shop.GEOLOCATION.name: (
            1,
            lambda: {
                **generate_address("geolocation"),
                "geolocation_lat": generate_measurement(100.0),
                "geolocation_lng": generate_measurement(1000.0),
            },
        ),
        shop.PRODUCTS.name: (
            1,
            lambda: {
                "product_id": rng.id("p", 16),
                "product_category_name": rng.choice(
                    ["casa", "cozinha", "panelas", "Casa", None]
                ),
                "product_photos_qty": rng.choice([None, 1, 2]),
                **{
                    column: generate_measurement(1e8)
                    for column in shop.PRODUCT_MEASURES
                },
            },
        ),
        shop.ORDERS.name: (
            3,
            lambda: {
                "order_id": rng.id("o", 60),
                "customer_id": rng.id("c", 30),
                "order_status": rng.mostly("delivered", EDGE_CASE_STRINGS),
                "order_purchase_timestamp": rng.mostly(
                    rng.choice(timestamps), edge_case_timestamps
                ),
            },
        ),
        shop.ORDER_ITEMS.name: (
            8,
            lambda: {
                "order_id": rng.id("o", 60),
                "order_item_id": rng.mostly(
                    rng.randrange(rng.choice([3, 200])), [None, -1, 2**31 - 1]
                ),
                "product_id": rng.id("p", 16),
                "seller_id": rng.id("s", 16),
                "price": generate_amount(),
                "freight_value": generate_amount(),
            },
        ),
        shop.REVIEWS.name: (
            2,
            lambda: {
                "review_id": rng.id("r", 200),
                "order_id": rng.id("o", 60),
                "review_score": rng.mostly(
                    rng.randint(1, 5), [None, None, 0, -1, 2**31 - 1]
                ),
                "review_comment_message": rng.choice(EDGE_CASE_STRINGS),
                "review_creation_date": rng.choice(
                    [*timestamps, *edge_case_timestamps]
                ),
            },
        ),
    }
    return {
        table_name: rng.numbered(
            [
                {"extract_date": rng.choice(extract_dates), **generate_row()}
                for _ in range(multiplier * size)
            ]
        )
        for table_name, (multiplier, generate_row) in table_specs.items()
    }


def _generate_application(rng: _RandomDataGenerator) -> dict:
    latent_score = rng.gauss(0, 1)
    return {
        **{
            column: rng.mostly(rng.choice(["a10", "a2", "b"]), EDGE_CASE_STRINGS)
            for column in CATEGORICAL_COLUMNS
        },
        "age": rng.mostly(f"{35 + 8 * latent_score:.2f}", EDGE_CASE_NUMERIC_STRINGS),
        "debt": rng.mostly(
            rng.expovariate(0.2), [*NULL_AND_NON_FINITE_VALUES, 0.0, -0.0]
        ),
        "married": "u",
        "citizen": rng.choice([None, "?"]),
        "years_employed": rng.choice(NULL_AND_NON_FINITE_VALUES),
        "credit_score": rng.choice([None, 3, 3]),
        "income": rng.mostly(int(rng.paretovariate(1) * 100), [None, 2**40], 0.03),
        "approval_status": rng.mostly(
            "+" if latent_score + rng.gauss(0, 1) > 0 else "-", [None, "?", "+ ", "yes"]
        ),
    }


def _generate_staff_record(rng: _RandomDataGenerator) -> dict:
    years_worked = rng.randrange(30)
    salary = rng.mostly(
        40000 + 800 * years_worked + rng.gauss(0, 6000), [50000.0], 1 / 3
    )
    return {
        "department": rng.choice(
            [
                "Web dev",
                "Web Dev",
                "web dev",
                "Web dev Web dev",
                "Studio",
                "Analytics",
                None,
            ]
        ),
        "salary": rng.mostly(salary, [*NULL_AND_NON_FINITE_VALUES, 1e9, -5.0], 0.2),
        "yearsworked": rng.mostly(years_worked, [None, 2**31 - 1, -90]),
        **{
            column: rng.mostly(rng.randrange(years_worked + 1), [None])
            for column in ("exprior", "yearsrank", "yearsabs")
        },
        "market": rng.mostly(rng.uniform(0.7, 1.3), NULL_AND_NON_FINITE_VALUES),
        **{column: rng.choice([None, 0, 1]) for column in CODED[1:]},
    }


def _generate_questionnaire(rng: _RandomDataGenerator, person_ids: list[int]) -> dict:
    scores = rng.choice([[1, 1, 3], [1, 3, 5]])
    answers = [
        rng.mostly(
            f"({item % 5 + 1}, {rng.choice(scores)})", EDGE_CASE_PAIRS + MALFORMED_PAIRS
        )
        for item in range(49)
    ]
    return {
        "person_id": rng.mostly(
            rng.choice(person_ids), [None, person_ids[0], person_ids[0], 10**15], 0.4
        ),
        **{
            f"item_{number:02d}": answer
            for number, answer in enumerate(answers, start=1)
        },
        "spare_1": rng.choice([None, "(2, 5)"]),
        "spare_2": rng.choice([None, " "]),
    }


def _generate_interview(rng: _RandomDataGenerator) -> dict:
    edge_case_coordinates = [
        *NULL_AND_NON_FINITE_VALUES,
        0.0,
        -0.0,
        999.0,
        -90.0,
        180.0,
    ]
    return {
        "q1": rng.choice([None, -1, 0, 1, 20, 21, 40, 100, 101]),
        **{
            column: rng.mostly(
                rng.choice([codes.low, codes.high]),
                [None, None, 0, codes.high + 1, -(2**31)],
                0.03,
            )
            for column, codes in CODE_BOOK.items()
        },
        "latitude": rng.mostly(
            rng.uniform(-12, 0), [*edge_case_coordinates, -1.2, -5.5, -3.0], 0.2
        ),
        "longitude": rng.mostly(rng.uniform(29, 41), edge_case_coordinates),
    }


def _generate_series(
    rng: _RandomDataGenerator, country_code: int, series_code: int
) -> dict:
    yearly_values = {
        f"y{year}": rng.mostly(
            f"{rng.randrange(120) / 2}", EDGE_CASE_NUMERIC_STRINGS, 0.4
        )
        for year in EXPORTED_YEARS
    }
    return {
        "country_code": country_code,
        "country": rng.choice(
            ["Belmarra", "belmarra", "Kestovar", " ", "\U0001f600", "～"]
        ),
        "series_code": series_code,
        "mdg": "",
        "series": f"series {series_code}",
        # 1995 is blank in every row, and series 2 has no parseable values.
        **({**yearly_values, "y1995": " "} if series_code != 2 else {"y1990": "n/a"}),
        "footnotes": rng.choice(EDGE_CASE_STRINGS),
    }


def write_edge_case_tables(output_dir: Path, size: int = 50, seed: int = 7) -> str:
    """Write all twelve raw tables, with row counts scaled by ``size``, and return the output directory."""
    rng = _RandomDataGenerator(seed)
    staff = rng.numbered(
        [_generate_staff_record(rng) for _ in range(8 * size)], "person_id"
    )
    person_ids = [person["person_id"] for person in staff]
    interviews = rng.numbered(
        [_generate_interview(rng) for _ in range(4 * size)], "respondent_id"
    )
    panel = [
        _generate_series(rng, country_code, series_code)
        for country_code in range(size)
        for series_code in (749, 567, 616, 1, 2)
        if rng.random() < 0.9
    ]
    tables = {
        **_shop(rng, size),
        APPLICATIONS.name: rng.numbered(
            [_generate_application(rng) for _ in range(6 * size)]
        ),
        STAFF.name: staff,
        ANSWERS.name: rng.numbered(
            [_generate_questionnaire(rng, person_ids) for _ in range(3 * size)]
        ),
        INTERVIEWS.name: interviews + interviews[:1] * 2 * size + interviews[:20],
        PANEL.name: panel + panel[:1] * 2 * size + panel[:20],
    }
    for source in (*shop.SOURCES, APPLICATIONS, STAFF, ANSWERS, INTERVIEWS, PANEL):
        write_table(output_dir, source, tables[source.name])
    return str(output_dir)

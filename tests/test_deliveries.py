"""Tests for late-arriving and partial extracts, invalid rows, and the cost of small incremental loads."""

import re
from datetime import date

import pytest

from tallystar.cli import main
from tallystar.plans.warehouse import dimensions, schema
from tallystar.plans.warehouse import shop as sources
from tallystar.plans.warehouse.schema import Warehouse
from tallystar.plans.warehouse.shop import Shop
from tallystar.plans.warehouse.sql import LOAD_DIM_CUSTOMER
from tests.comparison import assert_rows_equal
from tests.made_up import write_table

JUNE, JULY = date(2019, 6, 1), date(2019, 7, 1)


def create_warehouse(spark, base_dir):
    warehouse = Warehouse.in_folder(spark, f"{base_dir}/star")
    dimensions.load_dim_date(warehouse)
    return warehouse


def write_shop(spark, base_dir, rows_by_source):
    """Write each source table from its ``(extract_date, row)`` pairs and return the opened ``Shop``."""
    for source in sources.SOURCES:
        indexed_rows = enumerate(rows_by_source.get(source.name, []))
        write_table(
            base_dir / "raw",
            source,
            [
                {"line_no": n, "extract_date": day, **row}
                for n, (day, row) in indexed_rows
            ],
        )
    return Shop.open(spark, f"{base_dir}/raw")


def test_again_flag_reloads_replaced_extract_with_same_row_count(spark, tmp_path):
    def prepare_load(name, second_id):
        (tmp_path / name / "raw").mkdir(parents=True)
        customers = [
            (JUNE, "kept", "Avila"),
            (JUNE, second_id, "Avila"),
            (JULY, "right", "Burgos"),
        ]
        rows = [
            (day, {"customer_id": key, "order_id": key, "customer_city": city})
            for day, key, city in customers
        ]
        write_shop(
            spark, tmp_path / name, {"shop_customers": rows, "shop_orders": rows[:2]}
        )
        path_args = [
            "--source",
            f"{tmp_path}/{name}/raw",
            "--warehouse",
            f"{tmp_path}/star",
        ]
        return [
            "load",
            *path_args,
            "--date",
            str(JULY),
            "--table",
            "dim_customer",
            "--table",
            "dim_orders",
        ]

    warehouse = create_warehouse(spark, tmp_path)
    main(prepare_load("first", "wrong"))
    main([*prepare_load("replaced", "right"), "--again", str(JUNE)])
    orders_df = warehouse[schema.DIM_ORDERS].read().select("order_key", "order_id")
    assert_rows_equal(orders_df, [(1, "kept"), (2, "wrong"), (3, "right")])
    versions_df = warehouse[schema.DIM_CUSTOMER].read().filter("customer_id <> 'wrong'")
    expected = [
        ("kept", "Avila", JUNE),
        ("right", "Avila", JUNE),
        ("right", "Burgos", JULY),
    ]
    assert_rows_equal(
        versions_df.select("customer_id", "customer_city", "start_date"), expected
    )

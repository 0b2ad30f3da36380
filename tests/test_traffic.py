"""Tests that loads too large to broadcast avoid unnecessary shuffles of long IDs and existing rows."""

import pytest
from tallystar.operators.dimensions import (
    get_new_rows,
    get_new_rows_by_hash,
    get_pending_rows,
)
from tallystar.plans.warehouse import dimensions, schema
from tallystar.plans.warehouse.calendar import FIRST_DAY, LAST_DAY
from tallystar.plans.warehouse.shop import ORDER_ITEMS, ORDERS
from tallystar.streaming.shop import Members
from tests.comparison import assert_rows_equal
from tests.traffic import (
    JULY,
    JUNE,
    create_low_broadcast_session,
    generate_id,
    build_synthetic_shop,
    count_shuffled_rows,
    collect_shuffles,
)

BATCH_SIZE = 3000


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return build_synthetic_shop(
        create_low_broadcast_session(spark),
        tmp_path_factory.mktemp("shop"),
        [JUNE] * BATCH_SIZE + [JULY] * BATCH_SIZE,
    )


@pytest.mark.parametrize("repeats", [0, 40, BATCH_SIZE])
def test_get_new_rows_by_hash_matches_shuffle_based_result(spark, repeats):
    session = create_low_broadcast_session(spark)
    existing_df = session.range(-BATCH_SIZE, 20).selectExpr("int(id) AS id")
    incoming_df = session.range(BATCH_SIZE + repeats).selectExpr(
        "-id AS line_no", f"nullif(id % {BATCH_SIZE}, 30) AS id"
    )
    expected = get_new_rows(existing_df, incoming_df, "id", "line_no").collect()
    assert len(expected) == BATCH_SIZE - 21
    assert_rows_equal(
        get_new_rows_by_hash(existing_df, incoming_df, "id", "line_no"), expected
    )


def test_mostly_unchanged_batch_keeps_all_rows_for_new_and_changed_keys(spark):
    session = create_low_broadcast_session(spark)
    existing_df = session.range(BATCH_SIZE).selectExpr(
        "id", "if(id = 2, NULL, 'Avila') AS city"
    )
    updates_df = session.sql(
        f"VALUES (1, NULL), (2, ''), (3, 'Avila'), ({BATCH_SIZE}, 'Avila')"
    )
    expected = [(1, "Avila"), (1, None), (2, None), (2, ""), (BATCH_SIZE, "Avila")]
    assert_rows_equal(
        get_pending_rows(existing_df, existing_df.union(updates_df), "id", "city"),
        expected,
    )


def test_stream_validates_dimension_keys_without_shuffling_items(shop):
    items_df = (
        shop[ORDER_ITEMS]
        .replace(generate_id(0), "other", "product_id")
        .replace(generate_id(1), None, "seller_id")
    )
    valid_df = Members.of(shop, FIRST_DAY, LAST_DAY).admit(items_df)
    assert_rows_equal(
        valid_df.select("line_no"), [(line_no,) for line_no in range(2, 2 * BATCH_SIZE)]
    )
    assert count_shuffled_rows(collect_shuffles(valid_df), "order_id") == 0

"""Boundary tests for shop reports over six order items, with hand-computed expected results."""

from decimal import Decimal

import pytest

from rollcall.shop.drafts import workspace_filter_usage, workspace_funnel
from rollcall.shop.orders import order_item_facts, vendor_scorecard
from rollcall.shop.revenue import buyer_cohorts, center_revenue, monthly_product_revenue
from rollcall.sources.tables import Tables
from tests.support import at, to_multiset, day, make_records, write_tables

DELIVERED = "배송 완료"
DECEMBER = day("2023-12-01")
JANUARY = day("2024-01-01")
YEAR_END = at("2023-12-31 23:59:59")
NET_OF_100 = Decimal("90.9091")


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    source = write_tables(
        tmp_path_factory.mktemp("shop"),
        order_item=make_records(
            "item_id order_id user_id product_sku vendor_id ws_id product_status product_quantity"
            " product_settle_price order_date invoice_date",
            *[
                (
                    1,
                    1,
                    1,
                    "book",
                    1,
                    1,
                    DELIVERED,
                    2,
                    1100,
                    "2023-12-31 23:00",
                    "2024-01-01 01:00",
                )
            ]
            * 2,
            (
                2,
                1,
                1,
                "frame",
                1,
                None,
                DELIVERED,
                None,
                1100,
                "2023-12-01",
                "2023-12-03",
            ),
            (3, 2, 1, "book", 1, 2, DELIVERED, 1, 100, "2023-12-05", "2023-12-04"),
            (4, 9, 2, "book", 2, None, DELIVERED, 1, None, "2024-01-01", None),
            (5, 3, 2, "book", 2, 3, f"{DELIVERED} ", 1, 500, "2024-01-02", None),
            (6, 1, None, "sticker", None, None, DELIVERED, 1, 11, "2023-12-01", None),
        ),
        order_table=make_records(
            "order_id user_id payment_method payment_date order_settle_amount",
            *[(1, 1, "card", YEAR_END, 2200)] * 2,
            (2, 1, "bank", "2024-01-01", 100),
            (3, 2, "card", "2023-12-01", None),
            (4, 3, "card", None, 900),
        ),
        refund=make_records(
            "refund_id item_id status refund_payment_price",
            *[(1, 1, "completed", 110)] * 2,
            (2, 1, "completed", None),
            (3, 2, "Completed", 50),
        ),
        workspace=make_records(
            "workspace_id modified_at created_at status device_os task_progress in_cart filter2",
            *[(1, "2024-01-02", YEAR_END, "ordered", "ios", "100%", "Y", "Y")] * 2,
            (1, "2024-01-01", YEAR_END, "editing", "web", "50%", "N", "N"),
            (2, "2024-01-01", "2023-12-01", "ready", "ios", "100%", "y", "y"),
            (3, "2024-01-01", "2024-01-01", "ready", None, "100%", "Y", "Y"),
            (4, "2024-01-01", None, "editing", "ios", "0%", "N", "N"),
        ),
        centers_center=make_records("id kind", (7, "daycare"), (8, None)),
        centers_admin=make_records("id user_id center_id", (1, 1, 99)),
        employments_employment=make_records(
            "id user_id center_id", (1, 1, 8), (2, 1, 7), (3, 2, 8)
        ),
    )
    return Tables(spark, source)


def test_order_item_facts_keeps_sold_items_without_order_refund_or_workspace(
    spark, shop
):
    assert to_multiset(order_item_facts(spark, shop)) == to_multiset(
        [
            (1, 1, 1, "book", 1, 1000, "card", YEAR_END, 2, 100, "ordered", "ios"),
            (2, 1, 1, "frame", None, 1000, "card", YEAR_END, 0, 0, None, None),
            (
                3,
                2,
                1,
                "book",
                2,
                NET_OF_100,
                "bank",
                at("2024-01-01"),
                0,
                0,
                "ready",
                "ios",
            ),
            (4, 9, 2, "book", None, None, None, None, 0, 0, None, None),
            (6, 1, None, "sticker", None, 10, "card", YEAR_END, 0, 0, None, None),
        ]
    )


def test_products_are_ranked_within_payment_month_and_ties_share_rank(spark, shop):
    assert to_multiset(monthly_product_revenue(spark, shop)) == to_multiset(
        [
            (DECEMBER, "book", 1, 2, 1000, 1),
            (DECEMBER, "frame", 1, 0, 1000, 1),
            (DECEMBER, "sticker", 1, 1, 10, 3),
            (JANUARY, "book", 1, 1, NET_OF_100, 1),
        ]
    )


def test_dispatch_time_uses_calendar_days_and_excludes_negative_values(spark, shop):
    assert to_multiset(vendor_scorecard(spark, shop)) == to_multiset(
        [(1, DECEMBER, 3, 1, 1 / 3, 100, 1.5), (2, JANUARY, 2, 0, 0.0, 0, None)]
    )


def test_funnel_uses_latest_workspace_state(spark, shop):
    assert to_multiset(workspace_funnel(spark, shop)) == to_multiset(
        [(DECEMBER, "ios", 2, 2, 1, 1, 1), (JANUARY, "unknown", 1, 1, 1, 0, 0)]
    )


def test_invalid_or_null_filter_setting_maps_to_unknown(spark, shop):
    unset_filters = [
        "filter1_1",
        "filter1_2",
        "filter3",
        "filter4",
        "filter5",
        "filter6",
    ]
    assert to_multiset(workspace_filter_usage(spark, shop)) == to_multiset(
        [
            ("filter2", "on", 2, 1, 0.5),
            ("filter2", "off", 1, 0, 0.0),
            ("filter2", "unknown", 1, 1, 1.0),
        ]
        + [(name, "unknown", 4, 2, 0.5) for name in unset_filters]
    )


def test_revenue_is_attributed_to_buyers_first_existing_center(spark, shop):
    assert to_multiset(center_revenue(spark, shop)) == to_multiset(
        [(7, "daycare", 1, 3, Decimal("2090.9091")), (8, None, 1, 1, 0)]
    )


def test_buyer_cohort_offset_uses_calendar_months(spark, shop):
    assert to_multiset(buyer_cohorts(spark, shop)) == to_multiset(
        [(DECEMBER, 0, 2, 2, 1.0, 2000), (DECEMBER, 1, 1, 1, 0.5, NET_OF_100)]
    )

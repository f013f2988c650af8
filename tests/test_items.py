"""Item-category drill-down and its month-over-month change on hand-built events."""

import pytest

from martlet.operators.items import item_category_change, item_category_kpis
from tests.events import event, events_df


def _item(category, quantity=1, revenue=None):
    return ("id", "name", "brand", "variant", category, 10.0, quantity, revenue)


@pytest.fixture(scope="module")
def categories(spark):
    rows = [
        # December: shoes viewed twice and bought once; hats only viewed.
        event("2020-12-03", "u1", 1, "view_item", items=[_item("shoes")]),
        event("2020-12-03", "u1", 1, "view_item", items=[_item("shoes"), _item("hats")]),
        event("2020-12-03", "u1", 1, "purchase", transaction="T1", revenue=30.0, items=[_item("shoes", 2, 30.0)]),
        # January: shoes viewed once and carted; bags bought without item revenue;
        # an entry without a category is its own group.
        event("2021-01-10", "u2", 5, "view_item", items=[_item("shoes")]),
        event("2021-01-10", "u2", 5, "add_to_cart", items=[_item("shoes")]),
        event("2021-01-11", "u3", 6, "purchase", transaction="T2", revenue=5.0, items=[_item("bags", 1, None)]),
        event("2021-01-11", "u3", 6, "view_item", items=[_item(None)]),
    ]
    return item_category_kpis(events_df(spark, rows))


def test_change_per_category(categories):
    got = {r["item_category"]: r.asDict() for r in item_category_change(categories, "2021-01-01").collect()}
    assert set(got) == {"shoes", "hats", "bags", None}
    shoes = got["shoes"]
    assert (shoes["current_item_views"], shoes["previous_item_views"]) == (1, 2)
    assert shoes["item_views_change"] == pytest.approx(-0.5)
    assert (shoes["current_cart_adds"], shoes["previous_cart_adds"], shoes["cart_adds_change"]) == (1, 0, None)
    assert (shoes["current_purchase_sessions"], shoes["previous_purchase_sessions"]) == (0, 1)
    assert shoes["item_revenue_delta"] == pytest.approx(-30.0)
    assert shoes["item_revenue_change"] == pytest.approx(-1.0)
    hats = got["hats"]
    assert (hats["current_item_views"], hats["previous_item_views"], hats["item_views_change"]) == (0, 1, -1.0)
    bags = got["bags"]
    assert (bags["current_purchase_sessions"], bags["previous_purchase_sessions"]) == (1, 0)
    assert bags["current_item_revenue"] == 0.0 and bags["item_revenue_change"] is None
    assert got[None]["current_item_views"] == 1


def test_months_outside_the_pair_are_ignored(categories):
    got = item_category_change(categories, "2020-12-01").collect()
    # November has no rows, so December's values are all current and previous is 0.
    shoes = {r["item_category"]: r for r in got}["shoes"]
    assert (shoes["current_item_views"], shoes["previous_item_views"]) == (2, 0)

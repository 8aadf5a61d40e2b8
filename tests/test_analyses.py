"""Customer, product and audit analyses against plain SQL, on the regular and the odd tables."""

import datetime as dt
import itertools
from collections import Counter

import pytest

from ledgerline import queries
from ledgerline.operators import audit, products, visits
from tests.conftest import data_dir, duck_views
from tests.frames import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_matches_expected_sql(spark, folder):
    con = duck_views(data_dir(folder))
    kinds = {}
    for table in queries.WAREHOUSE_TABLES:
        view = con.table(table)
        kinds[table] = {c: str(t) for c, t in zip(view.columns, view.types, strict=True)}
    found = rows_of_spark(queries.warehouse_profile(spark, data_dir(folder)))
    assert_same_rows(found, rows_of_duck(con.sql(audit.profile_sql(kinds))))


SALE_COLUMNS = "transaction_id long, product_id int, customer_id int, revenue float, cost float, timestamp timestamp, date string"


def sale(number, when, customer=1, product=1, revenue=10.0):
    return number, product, customer, revenue, 1.0, dt.datetime.fromisoformat(when), when[:10]


def test_visits_go_on_past_midnight_and_end_after_the_idle_time(spark):
    times = ["2026-01-01 23:40", "2026-01-01 23:59", "2026-01-02 00:20", "2026-01-02 00:50", "2026-01-02 01:20:00.000001", "2026-01-04 00:00"]
    sales = spark.createDataFrame([sale(k, t) for k, t in enumerate(times)], SALE_COLUMNS)
    found = visits.customer_visits(sales).orderBy("started_at").collect()
    assert [(r.visit, r.sales, r.total_revenue) for r in found] == [(1, 4, 40.0), (2, 1, 10.0), (3, 1, 10.0)]
    assert visits.customer_visits(sales, 24 * 60 * 3).count() == 1
    with pytest.raises(ValueError):
        visits.customer_visits(sales, 0)


def test_accounts_with_many_products_are_split(spark, monkeypatch):
    rows = [sale(k, "2026-01-01 10:00", customer=c, product=p) for k, (c, p) in enumerate((c, p) for c in range(6) for p in range(5 + 7 * c))]
    sales = spark.createDataFrame(rows + rows[:9], SALE_COLUMNS)
    whole = rows_of_spark(products.also_bought(sales, 2))
    monkeypatch.setattr(products, "PRODUCTS_PER_TASK", 3)
    assert_same_rows(rows_of_spark(products.also_bought(sales, 2)), whole)
    assert len(whole[1]) == 33 * 32 // 2  # the products that two of the six customers bought


def test_accounts_with_the_most_products_need_few_pairs(spark, monkeypatch):
    baskets = [range(400), range(0, 400, 2), range(0, 400, 3), range(30), range(20, 50), [1, 2, 3], [2, 3, 399], [3]]
    sales = spark.createDataFrame([sale(0, "2026-01-01 10:00", customer=c, product=p) for c, found in enumerate(baskets) for p in found], SALE_COLUMNS)
    bought = sales.select("customer_id", "product_id")
    totals = bought.groupBy("product_id").count()
    sizes = [r["count"] for r in products._to_pair(bought, totals, 3).groupBy("customer_id").count().collect()]
    assert sum(n * n for n in sizes) < 10_000, "the three largest accounts alone have over 200,000"
    both = Counter(pair for found in baskets for pair in itertools.combinations(sorted(found), 2))
    for accounts in (63, 3, 1, 0):
        monkeypatch.setattr(products, "LARGE_ACCOUNTS", accounts)
        for least in (1, 3):
            found = {(r.product_a, r.product_b): r.customers_both for r in products.also_bought(sales, least).collect()}
            assert found == {pair: n for pair, n in both.items() if n >= least}


def test_previous_price_on_an_earlier_day_and_at_the_same_moment(spark):
    rows = [
        sale(1, "2026-01-01 10:00", revenue=4.0),
        sale(2, "2026-01-05 10:00", revenue=5.0),
        sale(3, "2026-01-05 10:00", revenue=6.0),
        sale(3, "2026-01-05 10:00", revenue=6.0),
        sale(4, "2026-01-05 09:00", revenue=9.0, product=2),
    ]
    found = {r.transaction_id: (r.previous_revenue, r.change) for r in products.price_changes(spark.createDataFrame(rows, SALE_COLUMNS)).collect()}
    assert found == {1: (None, None), 2: (4.0, 0.25), 3: (5.0, pytest.approx(0.2)), 4: (None, None)}


def test_customers_who_wait_still_count(spark):
    days = {1: [1, 3], 2: [1], 3: [2, 12]}
    rows = [sale(k, f"2026-01-{d:02} 10:00", customer=c) for k, (c, d) in enumerate((c, d) for c, found in days.items() for d in found)]
    found = visits.time_to_next_purchase(spark.createDataFrame(rows, SALE_COLUMNS)).orderBy("days").collect()
    # Waits: 2 and 10 days ended; 9, 11 and 0 days were cut off on the 12th.
    assert [(r.days, r.waiting, r.returned) for r in found] == [(2, 4, 1), (10, 2, 1)]
    assert [r.share_returned for r in found] == [0.25, pytest.approx(1 - 0.75 * 0.5)]


def test_profile_tells_odd_values_apart(spark):
    rows = [(0.0, "a", None), (-0.0, "A", 1), (float("nan"), "a ", 2), (float("nan"), "NaN", 2), (None, "", 1 << 60), (None, "é", (1 << 60) + 1)]
    table = spark.createDataFrame(rows, "amount double, name string, id long")
    found = {r.column_name: tuple(r)[2:] for r in audit.table_profile(table, "t").collect()}
    assert found["amount"] == (6, 2, 2, 2, 2, 0.0, 0.0)
    assert found["name"] == (6, 0, 0, 6, 1, 0.0, 3.0)
    assert found["id"] == (6, 1, 0, 4, 2, 1.0, float(1 << 60))
    empty = audit.table_profile(table.where("false"), "t").collect()
    assert sorted(tuple(r) for r in empty) == [("t", c, 0, 0, 0, 0, 0, None, None) for c in ("amount", "id", "name")]


def test_analyses_of_no_sales(spark):
    sales = spark.createDataFrame([], SALE_COLUMNS)
    jobs = (visits.customer_visits, visits.time_to_next_purchase, products.also_bought, products.price_changes, products.sales_cube)
    assert [job(sales).count() for job in jobs] == [0] * 5


def test_forecast_learns_from_earlier_sales_only_and_beats_the_last_count(spark):
    sales = spark.read.parquet(data_dir("sf0.01") + "/txns.parquet")
    first = dt.date(2026, 6, 1)
    found = {r.product_id: r for r in products.demand_forecast(sales, first).collect()}
    known = products.demand_forecast(sales.where("timestamp < '2026-06-01'"), first).collect()
    assert {r.product_id: r.forecast_sales for r in known} == {p: pytest.approx(r.forecast_sales) for p, r in found.items()}
    # The simplest forecast: as many as in the four weeks before.
    last = {r.product_id: r.actual_sales for r in products.demand_forecast(sales, first - dt.timedelta(28)).collect()}
    error = sum(abs(r.forecast_sales - r.actual_sales) for r in found.values())
    assert error < 0.9 * sum(abs(last.get(p, 0) - r.actual_sales) for p, r in found.items())
    assert products.demand_forecast(sales, dt.date(2020, 1, 1)).count() == 0
    assert products.demand_forecast(sales.where("false"), first).count() == 0

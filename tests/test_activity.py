"""Activity metrics against brute-force pandas versions on the odd tables."""

from __future__ import annotations

import numpy as np

from shoplens.operators import activity as ac
from shoplens.sources import raw


def test_crawler_accounts_by_median_and_purchase_share(spark):
    # Events of shoppers 1 to 6, with the purchases among them; the median of 1, 2, 3, 5, 200, 300 is 4.
    counts = {1: (1, 0), 2: (2, 1), 3: (3, 0), 4: (5, 0), 5: (200, 1), 6: (300, 3)}
    rows = [(u, "purchase" if i < bought else "visit") for u, (n, bought) in counts.items() for i in range(n)]
    got = ac.crawler_accounts(spark.createDataFrame(rows, "user_id long, event_type string")).collect()
    assert [tuple(r) for r in got] == [(5, 200, 1, 200 / 511)]  # 3 of 300 is not below 1%


def test_crawler_threshold_uses_the_mean_of_the_middle_counts(spark):
    rows = [(u, "visit") for u, n in {1: 1, 2: 2, 3: 15, 4: 14}.items() for _ in range(n)]  # median 8
    events = spark.createDataFrame(rows, "user_id long, event_type string")
    assert ac.crawler_accounts(events, heavy_factor=1.8).select("user_id").collect() == [(3,)]


def test_growth_kpis_and_approximations(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    orders = raw.distinct_orders(spark, sf)
    q = ac.approx_order_value_quantiles(orders).toPandas()
    prices = np.sort(orders.toPandas().price.to_numpy())
    n = len(prices)
    for row in q.itertuples():
        ranks = np.nonzero(prices == row.price)[0]
        assert len(ranks) > 0
        assert min(abs(ranks - row.quantile * n)).item() <= 0.01 * n + 1
    events = raw.read_events(spark, sf, columns=("user_id", "ts"))
    exact = ac.daily_active_users(events).toPandas().set_index("event_date")
    approx = ac.approx_daily_active_users(events).toPandas().set_index("event_date")
    assert set(exact.index) == set(approx.index)
    rel = (approx.active_users_estimate - exact.active_users).abs() / exact.active_users
    assert (rel <= 0.05).all()


def test_proxy_lifetime_value_keeps_every_shopper(spark, data_dir):
    sf = f"{data_dir}/odd"
    users = raw.read_users(spark, sf)
    orders = raw.distinct_orders(spark, sf)
    ltv = ac.proxy_lifetime_value(orders, users).toPandas()
    assert ltv.user_id.is_unique
    assert set(users.toPandas().user_id) <= set(ltv.user_id)
    assert (ltv.proxy_ltv >= 0).all() and not ltv.proxy_ltv.isna().any()

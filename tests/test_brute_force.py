"""Queries without reference SQL, checked against direct pandas / Python computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shoplens.operators import activity as ac
from shoplens.operators import experiments as ex
from shoplens.plans import queries as q
from shoplens.sources import raw


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def erfc_tail(z):
    return math.erfc(abs(z) / math.sqrt(2))


def test_ab_test_report_matches_direct_formulas(spark, sf):
    pop = q.population(spark, sf).toPandas()
    c = pop[pop.variant == "control"].has_purchase
    v = pop[pop.variant == "variant"].has_purchase
    nc, xc, nv, xv = len(c), int(c.sum()), len(v), int(v.sum())
    pc, pv = xc / nc, xv / nv
    pp = (xc + xv) / (nc + nv)
    se = math.sqrt(pp * (1 - pp) * (1 / nc + 1 / nv))
    z = (pv - pc) / se
    r = q.ab_test_report(spark, sf).first()
    assert (r.control_sessions, r.control_purchases, r.variant_sessions, r.variant_purchases) == (nc, xc, nv, xv)
    assert r.z_stat == pytest.approx(z, rel=1e-12)
    assert r.p_value == pytest.approx(erfc_tail(z), rel=1e-9)
    assert r.cohens_h == pytest.approx(2 * (math.asin(math.sqrt(pv)) - math.asin(math.sqrt(pc))), rel=1e-12)
    assert r.ci_lower == pytest.approx(pv - pc - 1.959963984540054 * se, rel=1e-12)
    assert r.is_significant == (erfc_tail(z) < 0.05)


def test_sample_size_formula(spark, sf):
    pop = q.population(spark, sf).toPandas()
    pc = pop[pop.variant == "control"].has_purchase.mean()
    for r in ex.sample_size_estimate(q.population(spark, sf)).collect():
        p2 = pc + r.detectable_lift
        if p2 > 1:
            assert r.sessions_per_arm is None
            continue
        pbar = (pc + p2) / 2
        n = (1.959963984540054 * math.sqrt(2 * pbar * (1 - pbar))
             + 0.8416212335729143 * math.sqrt(pc * (1 - pc) + p2 * (1 - p2))) ** 2 / r.detectable_lift**2
        assert r.sessions_per_arm == math.ceil(n - 1e-9)


def test_multiple_test_correction_procedures(spark, sf):
    rows = ex.multiple_test_correction(q.funnel_sessions(spark, sf)).collect()
    p = np.array([r.p_value for r in rows])
    m = len(p)
    order = np.argsort(p, kind="stable")
    holm = np.empty(m)
    bh = np.empty(m)
    running = 0.0
    for rank, i in enumerate(order, start=1):
        running = max(running, min(1.0, (m - rank + 1) * p[i]))
        holm[i] = running
    running = 1.0
    for rank, i in reversed(list(enumerate(order, start=1))):
        running = min(running, min(1.0, m * p[i] / rank))
        bh[i] = running
    for k, r in enumerate(rows):
        assert r.bonferroni_p == pytest.approx(min(1.0, m * p[k]))
        assert r.holm_p == pytest.approx(holm[k])
        assert r.bh_p == pytest.approx(bh[k])


def test_proxy_lifetime_value_by_hand(spark, data_dir):
    sf = f"{data_dir}/odd"
    orders = raw.distinct_orders(spark, sf)
    users = raw.read_users(spark, sf)
    got = ac.proxy_lifetime_value(orders, users).toPandas().set_index("user_id")
    od = orders.toPandas()
    ok = od[od.payment_status == "success"].copy()
    ok["net"] = ok.price * ok.quantity - ok.discount_amount.fillna(0.0)
    for user, g in ok.groupby("user_id"):
        row = got.loc[user]
        assert row.orders == len(g)
        assert row.revenue == pytest.approx(g.net.sum(), rel=1e-9)
        aov = g.net.sum() / len(g)
        assert row.avg_order_value == pytest.approx(aov, rel=1e-9)
    never = set(users.toPandas().user_id) - set(ok.user_id)
    assert (got.loc[list(never), "orders"] == 0).all()

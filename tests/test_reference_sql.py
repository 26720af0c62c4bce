"""Every analysis with reference SQL matches DuckDB on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from shoplens.plans import jobs
from shoplens.plans import queries as q
from shoplens.plans.reference_sql import REFERENCE_SQL
from tests.helpers import assert_same, duck

LAZY = {name: getattr(q, name) for name in REFERENCE_SQL if hasattr(q, name)}
LAZY["sessionize_events"] = q.user_sessions
LAZY["export_funnel_metrics"] = q.funnel_metrics
LAZY["export_ab_test_summary"] = q.ab_test_summary
LAZY["build_cohort_retention"] = q.retention_rates
LAZY["export_cohort_retention"] = q.retention_rates
LAZY["load_users"] = q.users
LAZY["load_events"] = q.events
LAZY["load_orders"] = q.orders
LAZY["enrich_orders"] = q.orders
LAZY["build_funnel_sessions"] = q.funnel_sessions
LAZY.update({n: getattr(jobs, n) for n in ("build_star_schema", "build_shopper_profiles", "reconcile_orders_with_events", "validate_loaded_tables")})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    sf_dir = f"{data_dir}/{folder}"
    got = LAZY[name](spark, sf_dir)
    assert_same(got, duck(sf_dir, REFERENCE_SQL[name]))

"""Reference SQL for the named analyses, written independently for DuckDB.

Each constant states in plain SQL what one analysis returns, over views named
``shop_users``, ``web_events`` and ``shop_orders``.  The tests run these in
DuckDB and compare them with the Spark results.  Rates use the same exact
half-up rounding of integer ratios as the library.
"""

# Shared building blocks: cleaned events (E), typed orders with looked-up
# categories, sessionized events and one row per session.
_EVENTS = """
e_clean AS (
  SELECT DISTINCT event_id, user_id, NULLIF(session_id, '') AS session_id, event_type, page,
    CASE WHEN abs(TRY_CAST(NULLIF(product_id, '') AS DOUBLE)) < 9e18
          AND TRY_CAST(NULLIF(product_id, '') AS DOUBLE) = floor(TRY_CAST(NULLIF(product_id, '') AS DOUBLE))
         THEN CAST(TRY_CAST(NULLIF(product_id, '') AS DOUBLE) AS BIGINT) END AS product_id,
    product_category, ts, source, device, NULLIF(ab_test_id, '') AS ab_test_id, NULLIF(variant, '') AS variant
  FROM web_events
)"""

_ORDERS = """
o_distinct AS (SELECT DISTINCT * FROM shop_orders),
dim AS (SELECT DISTINCT product_id, product_category FROM e_clean
        WHERE product_id IS NOT NULL AND product_category IS NOT NULL),
o_raw AS (
  SELECT o.order_id, o.user_id, o.product_id, COALESCE(d.product_category, 'unknown') AS product_category,
         o.price, o.quantity, o.discount_amount, o.ts, o.payment_status
  FROM o_distinct o LEFT JOIN dim d ON o.product_id = d.product_id
)"""

_SESSIONS = """
gaps AS (
  SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev_ts FROM e_clean
),
starts AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 1800000000 THEN 1 ELSE 0 END AS is_start
  FROM gaps
),
indexed AS (
  SELECT *, CAST(sum(is_start) OVER (PARTITION BY user_id ORDER BY ts, event_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_index
  FROM starts
),
us AS (
  SELECT *, CAST(user_id AS VARCHAR) || '_' || strftime(min(ts) OVER (PARTITION BY user_id, session_index), '%Y-%m-%d %H:00:00')
            || '_' || CAST(session_index AS VARCHAR) AS sid
  FROM indexed
),
fs AS (
  SELECT user_id, session_index, any_value(sid) AS session_id,
    max(CASE WHEN event_type = 'visit' THEN 1 ELSE 0 END) AS has_visit,
    max(CASE WHEN event_type = 'product_view' THEN 1 ELSE 0 END) AS has_product_view,
    max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS has_add_to_cart,
    max(CASE WHEN event_type = 'checkout' THEN 1 ELSE 0 END) AS has_checkout,
    max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS has_purchase,
    min(ts) AS session_start_ts, max(ts) AS session_end_ts,
    (epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000.0 AS session_duration_minutes,
    count(*) FILTER (WHERE event_type = 'visit') AS visit_count,
    count(*) FILTER (WHERE event_type = 'product_view') AS product_view_count,
    count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_count,
    count(*) FILTER (WHERE event_type = 'checkout') AS checkout_count,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
    count(*) AS total_events,
    max(source) AS source, max(device) AS device, max(ab_test_id) AS ab_test_id, max(variant) AS variant,
    count(DISTINCT product_id) AS distinct_products_viewed
  FROM us GROUP BY user_id, session_index
)"""

_POP = """
pop AS (SELECT user_id, session_index, variant, has_purchase FROM fs WHERE has_checkout = 1 AND variant IS NOT NULL)"""

_RATES = """
cu AS (SELECT user_id, CAST(date_trunc('week', signup_date) AS DATE) AS cohort_week FROM shop_users),
act AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS activity_week
        FROM o_raw WHERE payment_status = 'success'),
ret AS (
  SELECT cu.cohort_week, CAST((act.activity_week - cu.cohort_week) // 7 AS INTEGER) AS cohort_index,
         count(DISTINCT cu.user_id) AS users_active
  FROM cu JOIN act ON cu.user_id = act.user_id
  WHERE act.activity_week >= cu.cohort_week
  GROUP BY 1, 2
),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM cu GROUP BY 1),
r AS (
  SELECT ret.cohort_week, ret.cohort_index, CAST(ret.users_active AS BIGINT) AS users_active,
         CAST(sizes.cohort_size AS BIGINT) AS cohort_size,
         ((20000 * ret.users_active + sizes.cohort_size) // (2 * sizes.cohort_size)) / 10000.0 AS retention_rate
  FROM ret JOIN sizes ON ret.cohort_week = sizes.cohort_week
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


def _ratio(a: str, b: str) -> str:
    """a / b rounded half up to 4 places, null when b = 0."""
    return f"((20000 * ({a}) + ({b})) // NULLIF(2 * ({b}), 0)) / 10000.0"


def _pct(a: str, b: str) -> str:
    """100 a / b rounded half up to 2 places, null when b = 0."""
    return f"((20000 * ({a}) + ({b})) // NULLIF(2 * ({b}), 0)) / 100.0"


SESSIONIZED_EVENTS_SQL = _with(_EVENTS, _SESSIONS) + """
SELECT user_id, sid AS session_id, session_index, event_id, event_type, product_id, product_category,
       source, device, ab_test_id, variant, ts
FROM us"""

FUNNEL_SESSIONS_SQL = _with(_EVENTS, _SESSIONS) + """
SELECT user_id, session_id, session_index, has_visit, has_product_view, has_add_to_cart, has_checkout, has_purchase,
       session_start_ts, session_end_ts, session_duration_minutes, visit_count, product_view_count, add_to_cart_count,
       checkout_count, purchase_count, total_events, source, device, ab_test_id, variant, distinct_products_viewed
FROM fs"""

FUNNEL_METRICS_SQL = _with(_EVENTS, _SESSIONS) + f"""
, g AS (
  SELECT source, device, CAST(session_start_ts AS DATE) AS session_date, count(*) AS total_sessions,
         sum(has_visit) AS v, sum(has_product_view) AS pv, sum(has_add_to_cart) AS c,
         sum(has_checkout) AS ch, sum(has_purchase) AS p
  FROM fs GROUP BY 1, 2, 3
)
SELECT COALESCE(source, 'unknown') AS source, COALESCE(device, 'unknown') AS device, session_date,
       total_sessions, CAST(v AS BIGINT) AS sessions_with_visit, CAST(pv AS BIGINT) AS sessions_with_product_view,
       CAST(c AS BIGINT) AS sessions_with_add_to_cart, CAST(ch AS BIGINT) AS sessions_with_checkout,
       CAST(p AS BIGINT) AS sessions_with_purchase,
       {_ratio('pv', 'v')} AS visit_to_product_view_rate, {_ratio('c', 'pv')} AS product_view_to_cart_rate,
       {_ratio('ch', 'c')} AS cart_to_checkout_rate, {_ratio('p', 'ch')} AS checkout_to_purchase_rate,
       {_ratio('p', 'v')} AS visit_to_purchase_rate
FROM g"""

FUNNEL_OVERALL_SQL = _with(_EVENTS, _SESSIONS) + f"""
, g AS (SELECT count(*) AS n, sum(has_visit) AS v, sum(has_product_view) AS pv, sum(has_add_to_cart) AS c,
               sum(has_checkout) AS ch, sum(has_purchase) AS p FROM fs)
SELECT n AS total_sessions, CAST(v AS BIGINT) AS sessions_with_visit, CAST(pv AS BIGINT) AS sessions_with_product_view,
       CAST(c AS BIGINT) AS sessions_with_add_to_cart, CAST(ch AS BIGINT) AS sessions_with_checkout,
       CAST(p AS BIGINT) AS sessions_with_purchase,
       {_pct('pv', 'v')} AS visit_to_product_view_pct, {_pct('c', 'pv')} AS product_view_to_cart_pct,
       {_pct('ch', 'c')} AS cart_to_checkout_pct, {_pct('p', 'ch')} AS checkout_to_purchase_pct
FROM g"""


def _funnel_by(dim: str) -> str:
    return _with(_EVENTS, _SESSIONS) + f"""
, g AS (SELECT {dim}, count(*) AS n, sum(has_product_view) AS pv, sum(has_add_to_cart) AS c,
               sum(has_checkout) AS ch, sum(has_purchase) AS p FROM fs WHERE {dim} IS NOT NULL GROUP BY 1)
SELECT {dim}, n AS total_sessions, CAST(pv AS BIGINT) AS with_product_view, CAST(c AS BIGINT) AS with_add_to_cart,
       CAST(ch AS BIGINT) AS with_checkout, CAST(p AS BIGINT) AS with_purchase, {_pct('p', 'n')} AS purchase_rate_pct
FROM g"""


FUNNEL_BY_DEVICE_SQL = _funnel_by("device")
FUNNEL_BY_SOURCE_SQL = _funnel_by("source")

FUNNEL_BY_VARIANT_SQL = _with(_EVENTS, _SESSIONS) + f"""
, g AS (SELECT variant, count(*) AS n, sum(has_checkout) AS ch, sum(has_purchase) AS p
        FROM fs WHERE variant IS NOT NULL GROUP BY 1)
SELECT variant, n AS total_sessions, CAST(ch AS BIGINT) AS sessions_with_checkout,
       CAST(p AS BIGINT) AS sessions_with_purchase, {_pct('ch', 'n')} AS checkout_rate_pct,
       {_pct('p', 'ch')} AS purchase_conversion_pct
FROM g"""

AB_TEST_SUMMARY_SQL = _with(_EVENTS, _SESSIONS) + f"""
, g AS (SELECT ab_test_id, variant, count(*) AS n, sum(has_checkout) AS ch, sum(has_purchase) AS p,
               sum(has_add_to_cart) AS c FROM fs WHERE variant IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(ab_test_id, 'unknown') AS ab_test_id, variant, n AS total_sessions,
       CAST(ch AS BIGINT) AS sessions_with_checkout, CAST(p AS BIGINT) AS sessions_with_purchase,
       {_ratio('p', 'n')} AS visit_to_purchase_rate, {_ratio('p', 'ch')} AS checkout_to_purchase_rate,
       {_ratio('ch', 'n')} AS visit_to_checkout_rate, {_ratio('c', 'n')} AS visit_to_cart_rate
FROM g"""

EXPERIMENT_POPULATION_SQL = _with(_EVENTS, _SESSIONS, _POP) + """
SELECT * FROM pop"""

CONVERSION_BY_VARIANT_SQL = _with(_EVENTS, _SESSIONS, _POP) + f"""
, g AS (SELECT variant, count(*) AS n, sum(has_purchase) AS x FROM pop GROUP BY 1),
  r AS (SELECT variant, n, x, {_ratio('x', 'n')} AS rate FROM g)
SELECT variant, n AS sample_size, CAST(x AS BIGINT) AS purchases, rate AS conversion_rate,
       sqrt(rate * (1 - rate) / n) AS standard_error
FROM r"""

CLASS_BALANCE_BY_VARIANT_SQL = _with(_EVENTS, _SESSIONS, _POP) + """
SELECT variant, avg(has_purchase) AS purchase_rate, count(*) FILTER (WHERE has_purchase = 1) AS purchased,
       count(*) FILTER (WHERE has_purchase = 0) AS not_purchased
FROM pop GROUP BY 1"""

_ARMS = """
arms AS (
  SELECT count(*) FILTER (WHERE variant = 'control') AS nc,
         COALESCE(sum(has_purchase) FILTER (WHERE variant = 'control'), 0) AS xc,
         count(*) FILTER (WHERE variant = 'variant') AS nv,
         COALESCE(sum(has_purchase) FILTER (WHERE variant = 'variant'), 0) AS xv
  FROM pop
),
rates AS (SELECT *, xc / NULLIF(nc, 0) AS pc, xv / NULLIF(nv, 0) AS pv,
                 (xc + xv) / NULLIF(nc + nv, 0) AS pp FROM arms),
se AS (SELECT *, sqrt(pp * (1 - pp) * (1.0 / NULLIF(nc, 0) + 1.0 / NULLIF(nv, 0))) AS se_pooled FROM rates)"""

DIFFERENCE_CI_SQL = _with(_EVENTS, _SESSIONS, _POP, _ARMS) + """
, ci AS (SELECT pv - pc AS diff, pv - pc - 1.959963984540054 * se_pooled AS lo,
                pv - pc + 1.959963984540054 * se_pooled AS hi FROM se)
SELECT diff, lo AS ci_lower, hi AS ci_upper,
       CASE WHEN lo > 0 THEN 'above zero' WHEN hi < 0 THEN 'below zero'
            WHEN lo IS NOT NULL THEN 'includes zero' END AS verdict
FROM ci"""

COHENS_H_SQL = _with(_EVENTS, _SESSIONS, _POP, _ARMS) + """
, h AS (SELECT 2 * (asin(sqrt(pv)) - asin(sqrt(pc))) AS h FROM rates)
SELECT h, CASE WHEN abs(h) < 0.2 THEN 'negligible' WHEN abs(h) < 0.5 THEN 'small'
               WHEN abs(h) < 0.8 THEN 'medium' WHEN h IS NOT NULL THEN 'large' END AS interpretation
FROM h"""

PRACTICAL_IMPACT_SQL = _with(_EVENTS, _SESSIONS, _POP, _ARMS) + """
SELECT pv - pc AS absolute_lift, 100 * (pv - pc) / NULLIF(pc, 0) AS relative_lift_pct,
       10000 * pc AS control_per_10k, 10000 * pv AS variant_per_10k, (pv - pc) * 10000 AS extra_per_10k,
       (pv - pc) * 100000 AS extra_per_100k, (pv - pc) * 1000000 AS extra_per_1m
FROM rates"""

COHORT_RETENTION_RATES_SQL = _with(_EVENTS, _ORDERS, _RATES) + """
SELECT * FROM r"""

RETENTION_BY_PERIOD_SQL = _with(_EVENTS, _ORDERS, _RATES) + """
, u AS (SELECT cohort_index, retention_rate, CAST(round(retention_rate * 10000) AS BIGINT) AS units FROM r),
  g AS (SELECT cohort_index, sum(units) AS s, count(*) AS n, median(units) AS med,
               stddev_samp(retention_rate) AS sd, min(retention_rate) AS mn, max(retention_rate) AS mx
        FROM u GROUP BY 1)
SELECT cohort_index, ((2 * s + n) // (2 * n)) / 10000.0 AS mean, floor(med + 0.5) / 10000.0 AS median,
       round(sd, 4) AS std, mn AS min, mx AS max
FROM g"""

WEEK0_CONVERSION_SQL = _with(_EVENTS, _ORDERS, _RATES) + """
SELECT cohort_week, retention_rate AS week0_conversion FROM r WHERE cohort_index = 0"""

WEEK0_SUMMARY_SQL = _with(_EVENTS, _ORDERS, _RATES) + """
SELECT avg(retention_rate) AS avg_week0, min(retention_rate) AS min_week0, max(retention_rate) AS max_week0
FROM r WHERE cohort_index = 0"""

ACTIVE_USERS_BY_PERIOD_SQL = _with(_EVENTS, _ORDERS, _RATES) + """
SELECT cohort_index, avg(users_active) AS avg_active, max(users_active) AS max_active FROM r GROUP BY 1"""

RETENTION_BOUNDS_CHECK_SQL = _with(_EVENTS, _ORDERS, _RATES) + """
SELECT count(*) FILTER (WHERE retention_rate > 1) AS invalid_count FROM r"""

TOP_ACTIVE_USERS_SQL = _with(_EVENTS, _ORDERS) + """
, act AS (SELECT DISTINCT user_id, date_trunc('week', CAST(ts AS DATE)) AS w FROM o_raw WHERE payment_status = 'success')
SELECT user_id, count(*) AS weeks_active FROM act GROUP BY 1 ORDER BY weeks_active DESC, user_id LIMIT 20"""

WEEKLY_ACTIVE_BUYERS_SQL = _with(_EVENTS, _ORDERS) + """
SELECT CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS activity_week, count(DISTINCT user_id) AS active_users
FROM o_raw WHERE payment_status = 'success' GROUP BY 1"""

REPEAT_PURCHASE_CURVE_SQL = _with(_EVENTS, _ORDERS) + f"""
, per AS (SELECT user_id, count(DISTINCT order_id) AS n FROM o_raw WHERE payment_status = 'success' GROUP BY 1),
  ks AS (SELECT CAST(k AS INTEGER) AS order_number FROM range(1, (SELECT max(n) FROM per) + 1) t(k)),
  b AS (SELECT order_number, (SELECT count(*) FROM per WHERE n >= order_number) AS buyers FROM ks)
SELECT order_number, buyers, {_ratio('buyers', '(SELECT count(*) FROM per)')} AS share FROM b"""

DAILY_ACTIVE_USERS_SQL = _with(_EVENTS) + """
SELECT CAST(ts AS DATE) AS event_date, count(DISTINCT user_id) AS active_users FROM e_clean GROUP BY 1"""

MONTHLY_ACTIVE_USERS_SQL = _with(_EVENTS) + """
SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, count(DISTINCT user_id) AS active_users
FROM e_clean GROUP BY 1"""

AB_TAG_COVERAGE_SQL = _with(_EVENTS) + f"""
, g AS (SELECT count(ab_test_id) AS t, count(*) AS n FROM e_clean WHERE event_type = 'checkout')
SELECT t AS tagged, n AS total_checkouts, {_pct('t', 'n')} AS coverage_pct FROM g"""

PURCHASES_BY_VARIANT_SQL = _with(_EVENTS) + """
SELECT variant, count(*) AS purchase_count FROM e_clean
WHERE event_type = 'purchase' AND variant IS NOT NULL GROUP BY 1"""

AB_CONVERSION_BY_RAW_SESSION_SQL = _with(_EVENTS) + f"""
, g AS (SELECT variant, count(DISTINCT session_id) FILTER (WHERE event_type = 'checkout') AS ch,
               count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS p
        FROM e_clean WHERE variant IS NOT NULL AND event_type IN ('checkout', 'purchase') GROUP BY 1)
SELECT variant, ch AS checkouts, p AS purchases, COALESCE({_pct('p', 'ch')}, 0.0) AS conversion_pct FROM g"""

AB_CONVERSION_BY_EVENT_SQL = _with(_EVENTS) + f"""
, arms(variant) AS (VALUES ('control'), ('variant')),
  g AS (SELECT a.variant,
               (SELECT count(*) FROM e_clean e WHERE e.event_type = 'checkout' AND e.variant = a.variant) AS ch,
               (SELECT count(*) FROM e_clean e WHERE e.event_type = 'purchase' AND e.variant = a.variant) AS p
        FROM arms a)
SELECT variant, ch AS checkouts, p AS purchases, COALESCE({_pct('p', 'ch')}, 0.0) AS conversion_pct FROM g"""

RAW_SESSION_FUNNEL_SQL = _with(_EVENTS) + f"""
, g AS (SELECT count(DISTINCT session_id) AS n,
               count(DISTINCT session_id) FILTER (WHERE event_type = 'product_view') AS pv,
               count(DISTINCT session_id) FILTER (WHERE event_type = 'add_to_cart') AS c,
               count(DISTINCT session_id) FILTER (WHERE event_type = 'checkout') AS ch,
               count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS p
        FROM e_clean WHERE session_id IS NOT NULL)
SELECT n AS total_sessions, pv AS product_view_sessions, c AS add_to_cart_sessions, ch AS checkout_sessions,
       p AS purchase_sessions, {_pct('c', 'pv')} AS view_to_cart_pct, {_pct('ch', 'c')} AS cart_to_checkout_pct,
       {_pct('p', 'ch')} AS checkout_to_purchase_pct
FROM g"""

ORDER_VALUE_STATS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT avg(price) AS avg_order_value, median(price) AS median_order_value,
       sum(price) FILTER (WHERE payment_status = 'success') AS total_revenue
FROM o"""

ORDERS_BY_CATEGORY_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT ['electronics', 'fashion', 'home', 'beauty', 'sports'][(product_id % 5) + 1] AS product_category FROM o),
g AS (SELECT product_category, count(*) AS n, (SELECT count(*) FROM o) AS total FROM c GROUP BY 1)
SELECT product_category, n AS count, {_pct('n', 'total')} AS pct FROM g WHERE product_category IS NOT NULL"""

CATEGORIZE_PRODUCTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT order_id, product_id, ['electronics', 'fashion', 'home', 'beauty', 'sports'][(product_id % 5) + 1]
       AS product_category
FROM o"""

ASSIGN_VARIANTS_SQL = _with(_EVENTS) + """
SELECT event_id, user_id, event_type,
       CASE WHEN event_type IN ('checkout', 'purchase') THEN 'checkout_flow_v2' END AS ab_test_id,
       CASE WHEN event_type IN ('checkout', 'purchase') THEN CASE WHEN user_id % 2 = 0 THEN 'variant'
            ELSE 'control' END END AS variant
FROM e_clean"""

ASSIGN_LOYALTY_TIERS_SQL = """
WITH p AS (SELECT user_id, signup_date, row_number() OVER (ORDER BY signup_date, user_id) - 1 AS pos,
                  count(*) OVER () AS n FROM shop_users)
SELECT user_id, signup_date,
       CASE WHEN pos < floor(0.03 * n) THEN 'platinum'
            WHEN pos < floor(0.03 * n) + floor(0.12 * n) THEN 'gold'
            WHEN pos < floor(0.03 * n) + floor(0.12 * n) + floor(0.25 * n) THEN 'silver'
            ELSE 'bronze' END AS loyalty_tier
FROM p"""

FILL_SESSION_ID_SQL = _with(_EVENTS) + """
SELECT event_id, user_id, COALESCE(session_id, CAST(user_id AS VARCHAR) || '_' || strftime(ts, '%Y-%m-%d %H:00:00'))
       AS session_id
FROM e_clean"""

TOP_USERS_BY_SESSIONS_SQL = _with(_EVENTS, _SESSIONS) + """
SELECT user_id, count(DISTINCT sid) AS num_sessions, count(*) AS num_events FROM us
GROUP BY 1 ORDER BY num_sessions DESC, user_id LIMIT 10"""

LONGEST_SESSIONS_SQL = _with(_EVENTS, _SESSIONS) + """
SELECT sid AS session_id, max(user_id) AS user_id, min(ts) AS session_start, max(ts) AS session_end,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000.0 AS duration_minutes, count(*) AS event_count
FROM us GROUP BY sid ORDER BY duration_minutes DESC, session_id LIMIT 10"""

GROWTH_KPIS_MONTHLY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
g AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, count(*) AS orders,
             count(*) FILTER (WHERE payment_status = 'success') AS successful_orders,
             COALESCE(sum(CAST(price AS DECIMAL(38, 6))) FILTER (WHERE payment_status = 'success'), 0) AS revenue,
             count(DISTINCT user_id) FILTER (WHERE payment_status = 'success') AS buyers
      FROM o GROUP BY 1)
SELECT month_start, orders, successful_orders, CAST(revenue AS DOUBLE) AS revenue, buyers,
       CAST(round(revenue / orders, 2) AS DOUBLE) AS aov,
       CAST(round(revenue / NULLIF(buyers, 0), 2) AS DOUBLE) AS revenue_per_buyer
FROM g"""

QUARANTINE_INVALID_EVENTS_SQL = _with(_EVENTS) + """
, j AS (SELECT e.*, u.signup_date, u.user_id AS known FROM e_clean e LEFT JOIN shop_users u ON e.user_id = u.user_id)
SELECT event_id, user_id, 'unknown_event_type' AS reason FROM j
  WHERE event_type NOT IN ('visit', 'product_view', 'add_to_cart', 'checkout', 'purchase')
UNION ALL SELECT event_id, user_id, 'unknown_user' FROM j WHERE known IS NULL
UNION ALL SELECT event_id, user_id, 'missing_product' FROM j
  WHERE event_type IN ('product_view', 'add_to_cart', 'purchase') AND product_id IS NULL
UNION ALL SELECT event_id, user_id, 'before_signup' FROM j WHERE CAST(ts AS DATE) < signup_date"""

REFERENCE_SQL = {
    "sessionize_events": SESSIONIZED_EVENTS_SQL,
    "fill_session_id": FILL_SESSION_ID_SQL,
    "top_users_by_sessions": TOP_USERS_BY_SESSIONS_SQL,
    "longest_sessions": LONGEST_SESSIONS_SQL,
    "funnel_metrics": FUNNEL_METRICS_SQL,
    "export_funnel_metrics": FUNNEL_METRICS_SQL,
    "funnel_overall": FUNNEL_OVERALL_SQL,
    "funnel_by_device": FUNNEL_BY_DEVICE_SQL,
    "funnel_by_source": FUNNEL_BY_SOURCE_SQL,
    "funnel_by_variant": FUNNEL_BY_VARIANT_SQL,
    "raw_session_funnel": RAW_SESSION_FUNNEL_SQL,
    "ab_test_summary": AB_TEST_SUMMARY_SQL,
    "export_ab_test_summary": AB_TEST_SUMMARY_SQL,
    "experiment_population": EXPERIMENT_POPULATION_SQL,
    "conversion_by_variant": CONVERSION_BY_VARIANT_SQL,
    "class_balance_by_variant": CLASS_BALANCE_BY_VARIANT_SQL,
    "difference_ci": DIFFERENCE_CI_SQL,
    "cohens_h": COHENS_H_SQL,
    "practical_impact": PRACTICAL_IMPACT_SQL,
    "cohort_retention_rates": COHORT_RETENTION_RATES_SQL,
    "build_cohort_retention": COHORT_RETENTION_RATES_SQL,
    "export_cohort_retention": COHORT_RETENTION_RATES_SQL,
    "retention_by_period": RETENTION_BY_PERIOD_SQL,
    "week0_conversion": WEEK0_CONVERSION_SQL,
    "week0_summary": WEEK0_SUMMARY_SQL,
    "active_users_by_period": ACTIVE_USERS_BY_PERIOD_SQL,
    "retention_bounds_check": RETENTION_BOUNDS_CHECK_SQL,
    "top_active_users": TOP_ACTIVE_USERS_SQL,
    "weekly_active_buyers": WEEKLY_ACTIVE_BUYERS_SQL,
    "repeat_purchase_curve": REPEAT_PURCHASE_CURVE_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "monthly_active_users": MONTHLY_ACTIVE_USERS_SQL,
    "ab_tag_coverage": AB_TAG_COVERAGE_SQL,
    "purchases_by_variant": PURCHASES_BY_VARIANT_SQL,
    "ab_conversion_by_raw_session": AB_CONVERSION_BY_RAW_SESSION_SQL,
    "ab_conversion_by_event": AB_CONVERSION_BY_EVENT_SQL,
    "order_value_stats": ORDER_VALUE_STATS_SQL,
    "orders_by_category": ORDERS_BY_CATEGORY_SQL,
    "categorize_products": CATEGORIZE_PRODUCTS_SQL,
    "assign_variants": ASSIGN_VARIANTS_SQL,
    "assign_loyalty_tiers": ASSIGN_LOYALTY_TIERS_SQL,
    "growth_kpis_monthly": GROWTH_KPIS_MONTHLY_SQL,
    "quarantine_invalid_events": QUARANTINE_INVALID_EVENTS_SQL,
}

LOAD_USERS_SQL = """
SELECT user_id, signup_date, device, country, loyalty_tier FROM shop_users"""

LOAD_EVENTS_SQL = _with(_EVENTS) + """
SELECT * FROM e_clean"""

LOAD_ORDERS_SQL = _with(_EVENTS, _ORDERS) + """
SELECT * FROM o_raw"""

PRODUCT_DIMENSION_SQL = _with(_EVENTS, _ORDERS) + """
SELECT * FROM dim"""

BUILD_FUNNEL_SESSIONS_SQL = _with(_EVENTS, _SESSIONS) + """
, cats AS (SELECT user_id, session_index, list_sort(list_distinct(list(product_category))) AS product_categories_viewed
           FROM us GROUP BY 1, 2)
SELECT fs.user_id, session_id, fs.session_index, has_visit, has_product_view, has_add_to_cart, has_checkout,
       has_purchase, session_start_ts, session_end_ts, session_duration_minutes, visit_count, product_view_count,
       add_to_cart_count, checkout_count, purchase_count, total_events, source, device, ab_test_id, variant,
       product_categories_viewed, distinct_products_viewed
FROM fs JOIN cats ON fs.user_id = cats.user_id AND fs.session_index = cats.session_index"""

SESSION_INDEX_SQL = _with(_EVENTS, _SESSIONS) + """
SELECT event_id, user_id, ts, session_index FROM us"""

EVENT_GAPS_SQL = _with(_EVENTS, _SESSIONS) + """
SELECT event_id, user_id, ts, (epoch_us(ts) - epoch_us(prev_ts)) / 60000000.0 AS minutes_since_last_event FROM gaps"""

SESSION_STARTS_SQL = _with(_EVENTS, _SESSIONS) + """
SELECT event_id, user_id, ts, is_start AS is_session_start FROM starts"""

AB_TEST_DETAILED_SQL = _with(_EVENTS, _SESSIONS) + """
SELECT user_id, session_id, session_index, ab_test_id, variant, has_visit, has_product_view, has_add_to_cart,
       has_checkout, has_purchase, session_start_ts, session_end_ts, session_duration_minutes, source, device,
       CAST(session_start_ts AS DATE) AS session_date,
       CAST(date_trunc('week', CAST(session_start_ts AS DATE)) AS DATE) AS session_week,
       CAST(date_trunc('month', CAST(session_start_ts AS DATE)) AS DATE) AS session_month
FROM fs WHERE variant IS NOT NULL"""

FUNNEL_BY_CATEGORY_SQL = _with(_EVENTS, _SESSIONS) + f"""
, sc AS (SELECT DISTINCT us.user_id, us.session_index, us.product_category FROM us WHERE product_category IS NOT NULL),
  g AS (SELECT sc.product_category, count(*) AS n, sum(has_add_to_cart) AS c, sum(has_checkout) AS ch,
               sum(has_purchase) AS p
        FROM sc JOIN fs ON sc.user_id = fs.user_id AND sc.session_index = fs.session_index GROUP BY 1)
SELECT product_category, n AS total_sessions, CAST(c AS BIGINT) AS sessions_with_add_to_cart,
       CAST(ch AS BIGINT) AS sessions_with_checkout, CAST(p AS BIGINT) AS sessions_with_purchase,
       {_ratio('p', 'n')} AS purchase_rate
FROM g"""

FUNNEL_BY_SIGNUP_COHORT_SQL = _with(_EVENTS, _SESSIONS) + f"""
, j AS (SELECT fs.*, CAST(date_trunc('week', u.signup_date) AS DATE) AS cohort_week
        FROM fs LEFT JOIN shop_users u ON fs.user_id = u.user_id),
  g AS (SELECT cohort_week, count(*) AS n, sum(has_product_view) AS pv, sum(has_add_to_cart) AS c,
               sum(has_checkout) AS ch, sum(has_purchase) AS p FROM j GROUP BY 1)
SELECT cohort_week, n AS total_sessions, CAST(pv AS BIGINT) AS sessions_with_product_view,
       CAST(c AS BIGINT) AS sessions_with_add_to_cart, CAST(ch AS BIGINT) AS sessions_with_checkout,
       CAST(p AS BIGINT) AS sessions_with_purchase, {_ratio('p', 'n')} AS visit_to_purchase_rate
FROM g"""

COHORT_USERS_SQL = _with(_EVENTS, _ORDERS, _RATES) + """
SELECT * FROM cu"""

COHORT_ACTIVITY_SQL = _with(_EVENTS, _ORDERS, _RATES) + """
SELECT * FROM act"""

COHORT_RETENTION_SQL = _with(_EVENTS, _ORDERS, _RATES) + """
SELECT cohort_week, cohort_index, CAST(users_active AS BIGINT) AS users_active FROM ret"""

COHORT_SIZES_SQL = _with(_EVENTS, _ORDERS, _RATES) + """
SELECT cohort_week, CAST(cohort_size AS BIGINT) AS cohort_size FROM sizes"""

MONTHLY_COHORT_RETENTION_SQL = _with(_EVENTS, _ORDERS) + f"""
, cu AS (SELECT user_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM shop_users),
  act AS (SELECT DISTINCT user_id, CAST(date_trunc('month', ts) AS DATE) AS activity_month
          FROM o_raw WHERE payment_status = 'success'),
  ret AS (SELECT cohort_month,
                 CAST(12 * (year(activity_month) - year(cohort_month)) + month(activity_month) - month(cohort_month)
                      AS INTEGER) AS cohort_index,
                 count(DISTINCT cu.user_id) AS users_active
          FROM cu JOIN act ON cu.user_id = act.user_id WHERE activity_month >= cohort_month GROUP BY 1, 2),
  sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cu GROUP BY 1)
SELECT ret.cohort_month, cohort_index, CAST(users_active AS BIGINT) AS users_active,
       CAST(cohort_size AS BIGINT) AS cohort_size, {_ratio('users_active', 'cohort_size')} AS retention_rate
FROM ret JOIN sizes ON ret.cohort_month = sizes.cohort_month"""

RETENTION_BY_CHANNEL_SQL = _with(_EVENTS, _ORDERS) + f"""
, firsts AS (SELECT user_id, source AS channel,
                    row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS rn FROM e_clean),
  cu AS (SELECT u.user_id, f.channel, CAST(date_trunc('week', u.signup_date) AS DATE) AS cohort_week
         FROM shop_users u LEFT JOIN (SELECT * FROM firsts WHERE rn = 1) f ON u.user_id = f.user_id),
  act AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS activity_week
          FROM o_raw WHERE payment_status = 'success'),
  ret AS (SELECT channel, cohort_week, CAST((activity_week - cohort_week) // 7 AS INTEGER) AS cohort_index,
                 count(DISTINCT cu.user_id) AS users_active
          FROM cu JOIN act ON cu.user_id = act.user_id WHERE activity_week >= cohort_week GROUP BY 1, 2, 3),
  sizes AS (SELECT channel, cohort_week, count(*) AS cohort_size FROM cu GROUP BY 1, 2)
SELECT ret.channel, ret.cohort_week, cohort_index, CAST(users_active AS BIGINT) AS users_active,
       CAST(cohort_size AS BIGINT) AS cohort_size, {_ratio('users_active', 'cohort_size')} AS retention_rate
FROM ret JOIN sizes ON ret.channel IS NOT DISTINCT FROM sizes.channel AND ret.cohort_week = sizes.cohort_week"""

COHORT_SIZE_STATS_SQL = _with(_EVENTS, _ORDERS, _RATES) + """
, s AS (SELECT DISTINCT cohort_week, cohort_size FROM r)
SELECT count(*) AS cohort_count, avg(cohort_size) AS mean_size, stddev_samp(cohort_size) AS std_size,
       min(cohort_size) AS min_size, quantile_cont(cohort_size, 0.25) AS q1_size,
       quantile_cont(cohort_size, 0.5) AS median_size, quantile_cont(cohort_size, 0.75) AS q3_size,
       max(cohort_size) AS max_size, CAST(sum(cohort_size) AS BIGINT) AS total_size
FROM s"""

RETENTION_RATE_STATS_SQL = _with(_EVENTS, _ORDERS, _RATES) + """
SELECT count(*) AS rate_count, avg(retention_rate) AS mean_rate, stddev_samp(retention_rate) AS std_rate,
       min(retention_rate) AS min_rate, quantile_cont(retention_rate, 0.25) AS q1_rate,
       quantile_cont(retention_rate, 0.5) AS median_rate, quantile_cont(retention_rate, 0.75) AS q3_rate,
       max(retention_rate) AS max_rate, max(cohort_index) AS max_cohort_index,
       count(DISTINCT cohort_index) AS distinct_periods
FROM r"""

_BY_PERIOD = """
bp AS (
  SELECT cohort_index, ((2 * sum(CAST(round(retention_rate * 10000) AS BIGINT)) + count(*)) // (2 * count(*))) / 10000.0
         AS mean
  FROM r GROUP BY 1
),
ch AS (
  SELECT cohort_index, mean, mean - lag(mean) OVER (ORDER BY cohort_index) AS retention_drop,
         lag(mean) OVER (ORDER BY cohort_index) AS prev
  FROM bp
),
changes AS (
  SELECT cohort_index, mean, retention_drop,
         CASE WHEN prev <> 0 THEN (mean - prev) * 100.0 / prev END AS pct_drop
  FROM ch
)"""

RETENTION_CHANGES_SQL = _with(_EVENTS, _ORDERS, _RATES, _BY_PERIOD) + """
SELECT * FROM changes"""

TOP_RETENTION_GAINS_SQL = _with(_EVENTS, _ORDERS, _RATES, _BY_PERIOD) + """
SELECT * FROM changes WHERE retention_drop IS NOT NULL ORDER BY retention_drop DESC, cohort_index LIMIT 5"""

SHARPEST_RETENTION_DROPS_SQL = _with(_EVENTS, _ORDERS, _RATES, _BY_PERIOD) + """
SELECT * FROM changes WHERE retention_drop IS NOT NULL ORDER BY retention_drop, cohort_index LIMIT 5"""

_POSITIONS = """
cw AS (SELECT cohort_week, row_number() OVER (ORDER BY cohort_week) - 1 AS pos, count(*) OVER () AS n
       FROM (SELECT DISTINCT cohort_week FROM r))"""

REPRESENTATIVE_CURVES_SQL = _with(_EVENTS, _ORDERS, _RATES, _POSITIONS) + """
, picks AS (
  SELECT 1 AS pick, cohort_week FROM cw WHERE pos = 0
  UNION ALL SELECT 2, cohort_week FROM cw WHERE pos = n // 4
  UNION ALL SELECT 3, cohort_week FROM cw WHERE pos = n // 2
  UNION ALL SELECT 4, cohort_week FROM cw WHERE pos = (3 * n) // 4
  UNION ALL SELECT 5, cohort_week FROM cw WHERE pos = n - 1
)
SELECT pick, r.cohort_week, cohort_index, retention_rate FROM picks JOIN r ON picks.cohort_week = r.cohort_week"""

EARLY_VS_LATE_SQL = _with(_EVENTS, _ORDERS, _RATES, _POSITIONS) + """
, t AS (SELECT r.*, cw.pos < cw.n // 2 AS early FROM r JOIN cw ON r.cohort_week = cw.cohort_week),
  g AS (SELECT cohort_index, avg(retention_rate) FILTER (WHERE early) AS early_avg,
               avg(retention_rate) FILTER (WHERE NOT early) AS late_avg FROM t GROUP BY 1)
SELECT cohort_index, early_avg, late_avg, late_avg - early_avg AS difference FROM g"""

SAMPLE_BALANCE_SQL = _with(_EVENTS, _SESSIONS, _POP) + """
, g AS (SELECT variant, count(*) AS n FROM pop GROUP BY 1),
  t AS (SELECT *, sum(n) OVER () AS total, max(n) OVER () AS mx, min(n) OVER () AS mn, count(*) OVER () AS arms FROM g)
SELECT variant, n, n / total AS share, mx / mn AS size_ratio,
       CASE WHEN arms <> 2 THEN NULL WHEN mx / mn < 1.1 THEN 'balanced'
            WHEN mx / mn < 1.2 THEN 'slightly imbalanced' ELSE 'imbalanced' END AS verdict
FROM t"""

CONVERSION_LIFT_SQL = _with(_EVENTS, _SESSIONS, _POP, _ARMS) + f"""
, r AS (SELECT {_ratio('xc', 'nc')} AS control_rate, {_ratio('xv', 'nv')} AS variant_rate FROM arms)
SELECT control_rate, variant_rate, variant_rate - control_rate AS absolute_diff,
       100 * (variant_rate - control_rate) / NULLIF(control_rate, 0) AS relative_diff,
       CASE WHEN variant_rate - control_rate > 0 THEN 'improvement' WHEN variant_rate - control_rate < 0 THEN 'decrease'
            WHEN variant_rate - control_rate = 0 THEN 'none' END AS direction
FROM r"""

OUTCOME_STATS_SQL = _with(_EVENTS, _SESSIONS, _POP) + f"""
, g AS (SELECT variant, count(*) AS n, sum(has_purchase) AS x, stddev_samp(has_purchase) AS sd,
               var_samp(has_purchase) AS v, min(has_purchase) AS mn, max(has_purchase) AS mx,
               quantile_cont(has_purchase, 0.5) AS med, quantile_cont(has_purchase, 0.25) AS q1,
               quantile_cont(has_purchase, 0.75) AS q3 FROM pop GROUP BY 1)
SELECT variant, n AS count, CAST(x AS BIGINT) AS purchases, {_ratio('x', 'n')} AS mean, round(med, 4) AS median,
       round(sd, 4) AS std, round(v, 4) AS variance, CAST(mn AS DOUBLE) AS min, CAST(mx AS DOUBLE) AS max,
       round(q1, 4) AS q1, round(q3, 4) AS q3
FROM g"""

VARIANCE_CHECK_SQL = _with(_EVENTS, _SESSIONS, _POP) + """
, g AS (SELECT var_samp(has_purchase) FILTER (WHERE variant = 'control') AS cv,
               var_samp(has_purchase) FILTER (WHERE variant = 'variant') AS vv,
               avg(has_purchase) FILTER (WHERE variant = 'control') AS pc,
               avg(has_purchase) FILTER (WHERE variant = 'variant') AS pv FROM pop),
  r AS (SELECT *, CASE WHEN cv IS NOT NULL AND vv IS NOT NULL THEN greatest(cv, vv) / NULLIF(least(cv, vv), 0) END AS ratio
        FROM g)
SELECT cv AS control_var, vv AS variant_var, pc * (1 - pc) AS control_binomial_var, pv * (1 - pv) AS variant_binomial_var,
       ratio AS variance_ratio, ratio < 1.5 AS equal_variance
FROM r"""

CLASS_BALANCE_SQL = _with(_EVENTS, _SESSIONS, _POP) + """
, g AS (SELECT count(*) FILTER (WHERE has_purchase = 1) AS p, count(*) FILTER (WHERE has_purchase = 0) AS q,
               count(*) AS n FROM pop),
  r AS (SELECT *, greatest(p, q) / NULLIF(least(p, q), 0) AS ratio FROM g)
SELECT p AS purchased, q AS not_purchased, p / NULLIF(n, 0) AS purchased_share, q / NULLIF(n, 0) AS not_purchased_share,
       p / NULLIF(n, 0) AS purchase_rate, ratio AS imbalance_ratio,
       CASE WHEN ratio < 2 THEN 'balanced' WHEN ratio < 5 THEN 'moderately imbalanced'
            WHEN ratio IS NOT NULL THEN 'highly imbalanced' END AS label
FROM r"""

VALUE_DISTRIBUTION_SQL = _with(_EVENTS, _ORDERS) + f"""
, v AS (
  SELECT 'events_raw' AS table_name, 'event_type' AS column_name, event_type AS value, count(*) AS n,
         (SELECT count(*) FROM e_clean) AS total FROM e_clean GROUP BY 3
  UNION ALL SELECT 'events_raw', 'device', device, count(*), (SELECT count(*) FROM e_clean) FROM e_clean GROUP BY 3
  UNION ALL SELECT 'events_raw', 'source', source, count(*), (SELECT count(*) FROM e_clean) FROM e_clean GROUP BY 3
  UNION ALL SELECT 'users_raw', 'loyalty_tier', loyalty_tier, count(*), (SELECT count(*) FROM shop_users)
            FROM shop_users GROUP BY 3
  UNION ALL SELECT 'orders_raw', 'payment_status', payment_status, count(*), (SELECT count(*) FROM o_raw)
            FROM o_raw GROUP BY 3
)
SELECT table_name, column_name, value, n AS count, {_pct('n', 'total')} AS pct FROM v"""


def _nulls(table: str, source: str, columns) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) AS n FROM {source}"
        for c in columns
    ]
    return "\n  UNION ALL ".join(parts)


NULL_PROFILE_SQL = _with(_EVENTS, _ORDERS) + f"""
, v AS (
  {_nulls('users_raw', 'shop_users', ['user_id', 'signup_date', 'device', 'country', 'loyalty_tier'])}
  UNION ALL {_nulls('events_raw', 'e_clean', ['event_id', 'user_id', 'session_id', 'event_type', 'page', 'product_id',
                                              'product_category', 'ts', 'source', 'device', 'ab_test_id', 'variant'])}
  UNION ALL {_nulls('orders_raw', 'o_raw', ['order_id', 'user_id', 'product_id', 'product_category', 'price', 'quantity',
                                            'discount_amount', 'ts', 'payment_status'])}
)
SELECT table_name, column_name, null_count, {_pct('null_count', 'n')} AS null_pct FROM v"""

REFERENCE_SQL.update(
    {
        "load_users": LOAD_USERS_SQL,
        "load_events": LOAD_EVENTS_SQL,
        "load_orders": LOAD_ORDERS_SQL,
        "enrich_orders": LOAD_ORDERS_SQL,
        "product_dimension": PRODUCT_DIMENSION_SQL,
        "funnel_sessions": BUILD_FUNNEL_SESSIONS_SQL,
        "build_funnel_sessions": BUILD_FUNNEL_SESSIONS_SQL,
        "session_index": SESSION_INDEX_SQL,
        "event_gaps": EVENT_GAPS_SQL,
        "session_starts": SESSION_STARTS_SQL,
        "ab_test_detailed": AB_TEST_DETAILED_SQL,
        "funnel_by_category": FUNNEL_BY_CATEGORY_SQL,
        "funnel_by_signup_cohort": FUNNEL_BY_SIGNUP_COHORT_SQL,
        "cohort_users": COHORT_USERS_SQL,
        "cohort_activity": COHORT_ACTIVITY_SQL,
        "cohort_retention": COHORT_RETENTION_SQL,
        "cohort_sizes": COHORT_SIZES_SQL,
        "monthly_cohort_retention": MONTHLY_COHORT_RETENTION_SQL,
        "retention_by_channel": RETENTION_BY_CHANNEL_SQL,
        "cohort_size_stats": COHORT_SIZE_STATS_SQL,
        "retention_rate_stats": RETENTION_RATE_STATS_SQL,
        "retention_changes": RETENTION_CHANGES_SQL,
        "top_retention_gains": TOP_RETENTION_GAINS_SQL,
        "sharpest_retention_drops": SHARPEST_RETENTION_DROPS_SQL,
        "representative_curves": REPRESENTATIVE_CURVES_SQL,
        "early_vs_late": EARLY_VS_LATE_SQL,
        "sample_balance": SAMPLE_BALANCE_SQL,
        "conversion_lift": CONVERSION_LIFT_SQL,
        "outcome_stats": OUTCOME_STATS_SQL,
        "variance_check": VARIANCE_CHECK_SQL,
        "class_balance": CLASS_BALANCE_SQL,
        "value_distribution": VALUE_DISTRIBUTION_SQL,
        "null_profile": NULL_PROFILE_SQL,
    }
)

DAU_MAU_RATIO_SQL = _with(_EVENTS) + """
, pairs AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS d FROM e_clean),
  daily AS (SELECT d, count(*) AS dau FROM pairs GROUP BY 1),
  m1 AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, avg(dau) AS avg_daily_active,
                count(*) AS active_days FROM daily GROUP BY 1),
  m2 AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, count(DISTINCT user_id) AS monthly_active
         FROM pairs GROUP BY 1)
SELECT m1.month_start, active_days, avg_daily_active, monthly_active, avg_daily_active / monthly_active AS stickiness
FROM m1 JOIN m2 ON m1.month_start = m2.month_start"""

DATE_DIMENSION_SQL = _with(_EVENTS) + """
, b AS (SELECT min(CAST(ts AS DATE)) AS lo, max(CAST(ts AS DATE)) AS hi FROM e_clean),
  days AS (SELECT CAST(g.d AS DATE) AS date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d))
SELECT date, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(date_trunc('quarter', date) AS DATE) AS quarter_start, year(date) AS year, quarter(date) AS quarter,
       month(date) AS month, isodow(date) AS iso_day_of_week, dayname(date) AS day_name, isodow(date) >= 6 AS is_weekend
FROM days"""

TIME_TO_FIRST_PURCHASE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
first AS (SELECT user_id, min(CAST(ts AS DATE)) AS f FROM o WHERE payment_status = 'success' GROUP BY 1),
j AS (SELECT CAST(date_trunc('week', u.signup_date) AS DATE) AS cohort_week,
             CASE WHEN f.f IS NULL THEN NULL ELSE greatest(f.f - u.signup_date, 0) END AS days
      FROM shop_users u LEFT JOIN first f ON u.user_id = f.user_id)
SELECT cohort_week, count(*) AS shoppers, count(days) AS buyers, median(days) AS median_days_to_first_purchase,
       avg(days) AS mean_days_to_first_purchase, count(*) FILTER (WHERE days <= 7) AS buyers_within_7_days,
       count(*) FILTER (WHERE days <= 7) / count(*) AS share_within_7_days
FROM j GROUP BY 1"""

SESSION_DURATION_DISTRIBUTION_SQL = _with(_EVENTS, _SESSIONS) + f"""
, b AS (SELECT COALESCE(device, 'unknown') AS device,
               CASE WHEN total_events = 1 THEN 0
                    WHEN session_duration_minutes < 1 THEN 1 WHEN session_duration_minutes < 5 THEN 2
                    WHEN session_duration_minutes < 15 THEN 3 WHEN session_duration_minutes < 30 THEN 4
                    WHEN session_duration_minutes < 60 THEN 5 ELSE 6 END AS band_order,
               total_events, has_purchase FROM fs),
  g AS (SELECT device, band_order, count(*) AS sessions, sum(total_events) AS events, sum(has_purchase) AS p
        FROM b GROUP BY 1, 2)
SELECT device, ['0 (one event)', 'under 1', '1-5', '5-15', '15-30', '30-60', '60 and over'][band_order + 1]
       AS duration_band, band_order, sessions, CAST(events AS BIGINT) AS events, CAST(p AS BIGINT) AS purchasing_sessions,
       {_ratio('p', 'sessions')} AS purchase_rate
FROM g"""

REFERENCE_SQL.update(
    {
        "dau_mau_ratio": DAU_MAU_RATIO_SQL,
        "date_dimension": DATE_DIMENSION_SQL,
        "time_to_first_purchase": TIME_TO_FIRST_PURCHASE_SQL,
        "session_duration_distribution": SESSION_DURATION_DISTRIBUTION_SQL,
    }
)

CRAWLER_ACCOUNTS_SQL = _with(_EVENTS) + """
, per AS (SELECT user_id, count(*) AS event_count, count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
          FROM e_clean GROUP BY 1)
SELECT user_id, event_count, purchase_count, event_count / (SELECT count(*) FROM e_clean) AS event_share
FROM per WHERE event_count >= 10 * (SELECT median(event_count) FROM per) AND 100 * purchase_count < event_count"""

FUNNEL_TRANSITIONS_SQL = _with(_EVENTS, _SESSIONS) + """
, steps AS (
  SELECT event_type AS from_type, ts, lead(event_type) OVER w AS to_type, lead(ts) OVER w AS next_ts
  FROM us WINDOW w AS (PARTITION BY user_id, session_index ORDER BY ts, event_id))
SELECT from_type, to_type, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share,
       avg((epoch_us(next_ts) - epoch_us(ts)) / 60000000.0) AS avg_minutes
FROM steps GROUP BY 1, 2"""

ABANDONED_CARTS_SQL = _with(_EVENTS, _SESSIONS) + """
, adds AS (
  SELECT user_id, session_index, product_id, min(ts) AS added_ts, count(*) AS times_added
  FROM us WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL GROUP BY 1, 2, 3),
buys AS (SELECT * FROM us WHERE event_type = 'purchase')
SELECT user_id, session_index, product_id, added_ts, times_added,
       (SELECT min(b.ts) FROM buys b WHERE b.user_id = a.user_id AND b.product_id = a.product_id
                                       AND b.session_index > a.session_index) AS recovered_ts
FROM adds a
WHERE NOT EXISTS (SELECT 1 FROM buys b WHERE b.user_id = a.user_id AND b.product_id = a.product_id
                                         AND b.session_index = a.session_index)"""

PRODUCTS_VIEWED_TOGETHER_SQL = _with(_EVENTS, _SESSIONS) + """
, v AS (SELECT DISTINCT user_id, session_index, product_id AS p FROM us
        WHERE event_type = 'product_view' AND product_id IS NOT NULL),
alone AS (SELECT p, count(DISTINCT user_id) AS n FROM v GROUP BY 1),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(DISTINCT a.user_id) AS shoppers_together
          FROM v a JOIN v b ON a.user_id = b.user_id AND a.session_index = b.session_index AND a.p < b.p GROUP BY 1, 2)
SELECT product_a, product_b, shoppers_together, a.n AS shoppers_a, b.n AS shoppers_b,
       shoppers_together * (SELECT count(DISTINCT user_id) FROM v) / (a.n * b.n) AS lift
FROM pairs JOIN alone a ON a.p = product_a JOIN alone b ON b.p = product_b"""

ATTRIBUTE_REVENUE_TO_CHANNELS_SQL = _with(_EVENTS) + """
, touches AS (SELECT user_id, ts, event_id, lower(trim(source, ' ')) AS channel FROM e_clean
              WHERE lower(trim(source, ' ')) <> ''),
sales AS (SELECT DISTINCT * FROM shop_orders WHERE payment_status = 'success'),
credited AS (
  SELECT s.order_id, s.price,
         COALESCE(arg_min(t.channel, (t.ts, t.event_id)), 'unknown') AS first_channel,
         COALESCE(arg_max(t.channel, (t.ts, t.event_id)), 'unknown') AS last_channel
  FROM sales s LEFT JOIN touches t ON t.user_id = s.user_id AND t.ts <= s.ts GROUP BY 1, 2),
both_rules AS (
  SELECT first_channel AS channel, 1 AS f, 0 AS l, price FROM credited
  UNION ALL SELECT last_channel, 0, 1, price FROM credited)
SELECT channel, CAST(sum(f) AS BIGINT) AS first_touch_orders, sum(f * price) AS first_touch_revenue,
       CAST(sum(l) AS BIGINT) AS last_touch_orders, sum(l * price) AS last_touch_revenue
FROM both_rules GROUP BY 1"""

COHORT_VALUE_AND_CHURN_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
aged AS (SELECT u.user_id, o.price, CAST(o.ts AS DATE) - u.signup_date AS age
         FROM shop_users u JOIN o ON o.user_id = u.user_id AND o.payment_status = 'success'),
per AS (SELECT user_id, sum(price) FILTER (WHERE age < 90) AS early, count(*) FILTER (WHERE age BETWEEN 90 AND 179) AS late
        FROM aged GROUP BY 1),
g AS (
  SELECT CAST(date_trunc('week', signup_date) AS DATE) AS cohort_week, count(*) AS cohort_size, count(early) AS early_buyers,
         COALESCE(sum(early), 0) AS early_revenue, count(*) FILTER (WHERE early IS NOT NULL AND late = 0) AS churned_buyers,
         max(signup_date) + 180 <= (SELECT max(CAST(ts AS DATE)) FROM o) AS is_complete
  FROM shop_users LEFT JOIN per USING (user_id) GROUP BY 1)
SELECT cohort_week, cohort_size, early_buyers, early_revenue, early_revenue / cohort_size AS revenue_per_user,
       churned_buyers, churned_buyers / NULLIF(early_buyers, 0) AS churn_rate, is_complete
FROM g"""

EXPERIMENT_SCORECARD_SQL = _with(_EVENTS, _SESSIONS) + """
, sales AS (SELECT DISTINCT * FROM shop_orders),
p AS (
  SELECT fs.user_id, fs.session_index, any_value(fs.variant) AS variant, any_value(fs.has_purchase) AS has_purchase,
         any_value(fs.device) AS device, any_value(fs.source) AS source, any_value(u.country) AS country,
         count(s.order_id) AS orders, count(*) FILTER (WHERE s.payment_status = 'failed') AS failed,
         COALESCE(sum(s.price) FILTER (WHERE s.payment_status = 'success'), 0) AS revenue
  FROM fs LEFT JOIN shop_users u ON u.user_id = fs.user_id
          LEFT JOIN sales s ON s.user_id = fs.user_id AND s.ts BETWEEN fs.session_start_ts AND fs.session_end_ts
  WHERE fs.has_checkout = 1 AND fs.variant IS NOT NULL GROUP BY 1, 2),
segments AS (
  SELECT 'all' AS dimension, 'all' AS segment, * FROM p UNION ALL SELECT 'device', device, * FROM p
  UNION ALL SELECT 'source', source, * FROM p UNION ALL SELECT 'country', country, * FROM p)
SELECT dimension, segment, variant, count(*) AS sessions, CAST(sum(has_purchase) AS BIGINT) AS purchases,
       sum(has_purchase) / count(*) AS conversion_rate, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(failed) AS BIGINT) AS failed_orders, sum(revenue) AS revenue, sum(revenue) / count(*) AS revenue_per_session,
       sum(revenue) / NULLIF(sum(orders), 0) AS avg_order_value, sum(failed) / NULLIF(sum(orders), 0) AS failure_rate
FROM segments GROUP BY 1, 2, 3"""

FACT_ORDERS_SQL = _with(_EVENTS, _SESSIONS) + """
, named AS (SELECT product_id, product_category, count(*) AS n FROM e_clean
            WHERE product_id IS NOT NULL AND product_category IS NOT NULL GROUP BY 1, 2),
category AS (SELECT DISTINCT ON (product_id) product_id, product_category FROM named
             ORDER BY product_id, n DESC, product_category)
SELECT o.order_id, o.user_id, o.product_id, CAST(o.ts AS DATE) AS order_date, fs.session_index,
       COALESCE(c.product_category, 'unknown') AS product_category, o.price, o.discount_amount, o.payment_status
FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN category c ON c.product_id = o.product_id
     LEFT JOIN fs ON fs.user_id = o.user_id AND o.ts BETWEEN fs.session_start_ts AND fs.session_end_ts"""

RECONCILE_ORDERS_WITH_EVENTS_SQL = _with(_EVENTS) + """
, e AS (SELECT user_id, ts, count(*) AS n FROM e_clean WHERE event_type = 'purchase' GROUP BY 1, 2),
o AS (SELECT user_id, ts, count(*) AS n FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1, 2)
SELECT COALESCE(e.user_id, o.user_id) AS user_id, COALESCE(e.ts, o.ts) AS ts, COALESCE(e.n, 0) AS purchase_events,
       COALESCE(o.n, 0) AS orders, CASE WHEN COALESCE(e.n, 0) > COALESCE(o.n, 0) THEN 'missing_order' ELSE 'missing_event' END AS problem
FROM e FULL JOIN o ON e.user_id = o.user_id AND e.ts = o.ts WHERE COALESCE(e.n, 0) <> COALESCE(o.n, 0)"""

LOADING_REPORT_SQL = _with(_EVENTS, _ORDERS) + f"""
, lines AS (
  SELECT 'rows' AS section, 'users_raw' AS item, (SELECT count(*) FROM shop_users) AS count, NULL AS total
  UNION ALL SELECT 'rows', 'events_raw', (SELECT count(*) FROM e_clean), NULL
  UNION ALL SELECT 'rows', 'orders_raw', (SELECT count(*) FROM o_raw), NULL
  UNION ALL SELECT 'event_type', event_type, count(*), sum(count(*)) OVER () FROM e_clean GROUP BY 2
  UNION ALL SELECT 'ab_coverage', 'checkout', count(ab_test_id), count(*) FROM e_clean WHERE event_type = 'checkout'
  UNION ALL SELECT 'purchases', variant, count(*), NULL FROM e_clean
            WHERE event_type = 'purchase' AND variant IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'conversion', variant, count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase'),
                   count(DISTINCT session_id) FILTER (WHERE event_type = 'checkout')
            FROM e_clean WHERE event_type IN ('checkout', 'purchase') AND variant IS NOT NULL GROUP BY 2)
SELECT section, item, count, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN 0.0 ELSE {_pct('count', 'CAST(total AS BIGINT)')} END AS pct
FROM lines"""

_SALES = """
, sales AS (SELECT DISTINCT * FROM shop_orders),
p AS (
  SELECT fs.user_id, fs.session_index, any_value(fs.variant) AS variant, any_value(fs.has_purchase) AS bought,
         any_value(fs.ab_test_id) AS ab_test_id, any_value(CAST(fs.session_start_ts AS DATE)) AS day, count(s.order_id) AS orders,
         count(*) FILTER (WHERE s.payment_status = 'failed') AS failed,
         COALESCE(sum(s.price) FILTER (WHERE s.payment_status = 'success'), 0) AS revenue
  FROM fs LEFT JOIN sales s ON s.user_id = fs.user_id AND s.ts BETWEEN fs.session_start_ts AND fs.session_end_ts
  WHERE fs.has_checkout = 1 AND fs.variant IS NOT NULL GROUP BY 1, 2)"""

MONITOR_ROLLOUT_SQL = _with(_EVENTS, _SESSIONS) + _SALES + """
, base AS (SELECT ab_test_id, sum(bought) AS bx, count(*) AS bn, sum(failed) AS bf, sum(orders) AS bo
          FROM p WHERE variant = 'control' GROUP BY 1),
d AS (SELECT ab_test_id, day, count(*) AS n, sum(bought) AS x, sum(orders) AS o, sum(failed) AS f, sum(revenue) AS revenue
      FROM p WHERE variant = 'variant' AND ab_test_id IS NOT NULL GROUP BY 1, 2),
j AS (SELECT d.*, bf, bo, COALESCE(x * bn < bx * n, false) AS below FROM d LEFT JOIN base USING (ab_test_id)),
-- a run goes back to the last day before which there is no row below the baseline
r AS (SELECT j.*, CASE WHEN NOT below THEN 0 ELSE day - (
        SELECT max(a.day) FROM j a WHERE a.ab_test_id = j.ab_test_id AND a.below AND a.day <= j.day
          AND NOT EXISTS (SELECT 1 FROM j b WHERE b.ab_test_id = a.ab_test_id AND b.below AND b.day = a.day - 1)) + 1 END AS days_below
      FROM j)
SELECT ab_test_id, day, n AS sessions, x / n AS conversion_rate, revenue / n AS revenue_per_session,
       f / NULLIF(o, 0) AS failure_rate, days_below, days_below >= 2 AS conversion_alarm,
       COALESCE(o > 0 AND bo > 0 AND 2 * f * bo > 3 * bf * o, false) AS failure_alarm
FROM r"""

EXPERIMENT_METRIC_TESTS_SQL = _with(_EVENTS, _SESSIONS) + _SALES + """
, u AS (SELECT user_id, variant, count(*) AS n, sum(bought) AS x, sum(orders) AS o, sum(revenue) AS r
        FROM p WHERE variant IN ('control', 'variant') GROUP BY 1, 2),
m AS (SELECT 'conversion' AS metric, variant, x AS y, n AS x FROM u UNION ALL
      SELECT 'revenue_per_session', variant, r, n FROM u UNION ALL SELECT 'avg_order_value', variant, r, o FROM u),
a AS (SELECT metric, variant, count(*) AS k, sum(y) / NULLIF(sum(x), 0) AS ratio, sum(x) AS sx FROM m GROUP BY 1, 2),
v AS (SELECT metric, variant, any_value(k) AS k, any_value(ratio) AS ratio,
             any_value(k) / NULLIF(any_value(k) - 1, 0) * sum((y - ratio * x) ** 2) / NULLIF(any_value(sx) ** 2, 0) AS var
      FROM m JOIN a USING (metric, variant) GROUP BY 1, 2),
b AS (SELECT metric, c.k AS control_shoppers, t.k AS variant_shoppers, c.ratio AS control_value, t.ratio AS variant_value,
             t.ratio - c.ratio AS difference, sqrt(c.var + t.var) AS standard_error
      FROM v c JOIN v t USING (metric) WHERE c.variant = 'control' AND t.variant = 'variant')
SELECT *, difference - 1.959963985 * standard_error AS ci_lower, difference + 1.959963985 * standard_error AS ci_upper,
       abs(difference) > 1.959963985 * standard_error AS is_significant
FROM b"""

EXPLAIN_CONVERSION_CHANGES_SQL = _with(_EVENTS, _SESSIONS) + """
, g AS (SELECT CAST(date_trunc('month', session_start_ts) AS DATE) AS m, source, device, count(*) AS n, sum(has_purchase) AS x
        FROM fs GROUP BY 1, 2, 3),
t AS (SELECT m, sum(n) AS n, sum(x) AS x FROM g GROUP BY 1),
pairs AS (SELECT a.m, b.m AS m0, a.n AS all_n, b.n AS all_n0, b.x / b.n AS c0 FROM t a JOIN t b ON b.m = a.m - INTERVAL 1 MONTH),
segments AS (SELECT DISTINCT pairs.*, g.source, g.device FROM pairs JOIN g ON g.m IN (pairs.m, pairs.m0)),
s AS (
  SELECT z.*, COALESCE(a.n, 0) AS n, COALESCE(b.n, 0) AS n0, a.x / a.n AS r, b.x / b.n AS r0
  FROM segments z
  LEFT JOIN g a ON a.m = z.m AND a.source IS NOT DISTINCT FROM z.source AND a.device IS NOT DISTINCT FROM z.device
  LEFT JOIN g b ON b.m = z.m0 AND b.source IS NOT DISTINCT FROM z.source AND b.device IS NOT DISTINCT FROM z.device)
SELECT m AS month_start, source, device, n AS sessions, n0 AS previous_sessions, r AS conversion_rate, r0 AS previous_rate,
       (n / all_n - n0 / all_n0) * (COALESCE(r0, r) - c0) AS mix_effect, n / all_n * (COALESCE(r, r0) - COALESCE(r0, r)) AS rate_effect
FROM s"""

SHOPPER_PROFILES_SQL = _with(f"\ncrawlers AS ({CRAWLER_ACCOUNTS_SQL})", _EVENTS, _SESSIONS) + """
, o AS (SELECT DISTINCT * FROM shop_orders),
ids AS (SELECT user_id FROM shop_users UNION SELECT user_id FROM e_clean UNION SELECT user_id FROM o),
seen AS (SELECT user_id, max(ts) AS last_seen_ts FROM e_clean GROUP BY 1),
named AS (SELECT user_id, product_category, count(*) AS n FROM e_clean WHERE product_category IS NOT NULL GROUP BY 1, 2),
top AS (SELECT DISTINCT ON (user_id) user_id, product_category FROM named ORDER BY user_id, n DESC, product_category),
visits AS (SELECT user_id, count(*) AS n FROM fs GROUP BY 1),
ok AS (SELECT user_id, count(*) AS n, sum(price) AS revenue, min(ts) AS f, max(ts) AS l FROM o WHERE payment_status = 'success' GROUP BY 1)
SELECT ids.user_id, u.signup_date, u.country, u.loyalty_tier, COALESCE(visits.n, 0) AS sessions, last_seen_ts,
       top.product_category AS top_category, COALESCE(ok.n, 0) AS orders, COALESCE(ok.revenue, 0) AS revenue, ok.f AS first_order_ts,
       ok.l AS last_order_ts, (epoch_us(ok.l) - epoch_us(ok.f)) / 86400000000.0 / NULLIF(ok.n - 1, 0) AS avg_days_between_orders,
       ids.user_id IN (SELECT user_id FROM crawlers) AS is_crawler
FROM ids LEFT JOIN shop_users u USING (user_id) LEFT JOIN seen USING (user_id) LEFT JOIN top USING (user_id)
     LEFT JOIN visits USING (user_id) LEFT JOIN ok USING (user_id)"""

REFERENCE_SQL.update(
    {
        "crawler_accounts": CRAWLER_ACCOUNTS_SQL,
        "funnel_transitions": FUNNEL_TRANSITIONS_SQL,
        "abandoned_carts": ABANDONED_CARTS_SQL,
        "products_viewed_together": PRODUCTS_VIEWED_TOGETHER_SQL,
        "attribute_revenue_to_channels": ATTRIBUTE_REVENUE_TO_CHANNELS_SQL,
        "cohort_value_and_churn": COHORT_VALUE_AND_CHURN_SQL,
        "experiment_scorecard": EXPERIMENT_SCORECARD_SQL,
        "build_star_schema": FACT_ORDERS_SQL,
        "reconcile_orders_with_events": RECONCILE_ORDERS_WITH_EVENTS_SQL,
        "validate_loaded_tables": LOADING_REPORT_SQL,
        "monitor_rollout": MONITOR_ROLLOUT_SQL,
        "experiment_metric_tests": EXPERIMENT_METRIC_TESTS_SQL,
        "explain_conversion_changes": EXPLAIN_CONVERSION_CHANGES_SQL,
        "build_shopper_profiles": SHOPPER_PROFILES_SQL,
    }
)

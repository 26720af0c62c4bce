"""Named analyses over a raw-data folder, one function of ``(spark, raw_dir)`` each.

Each function reads the raw shopper, event and order files of ``raw_dir``
(``shop_users``, ``web_events``, ``shop_orders``) and returns a lazy DataFrame;
nothing runs until the caller acts on it.  Jobs that store tables live in
:mod:`shoplens.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import activity as ac
from shoplens.operators import bootstrap as bs
from shoplens.operators import cohorts as co
from shoplens.operators import enrich as en
from shoplens.operators import experiments as ex
from shoplens.operators import funnel as fu
from shoplens.operators import journeys as jo
from shoplens.operators import quality as qa
from shoplens.operators import sessions as se
from shoplens.sources import raw

# -- shared inputs ---------------------------------------------------------------


# Event columns the session and funnel analyses use (page and the logged
# session id are not needed, so the scan skips them).
SESSION_COLUMNS = (
    "event_id", "user_id", "event_type", "product_id", "product_category", "ts", "source", "device",
    "ab_test_id", "variant",
)


def events(spark: SparkSession, raw_dir: str, columns=None) -> DataFrame:
    """E: cleaned events, one row per event id (optionally only some columns)."""
    return raw.read_events(spark, raw_dir, columns=columns)


def users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """users_raw."""
    return raw.read_users(spark, raw_dir)


def orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """orders_raw: distinct orders with categories looked up from the events."""
    return raw.read_orders(spark, raw_dir)


def distinct_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw orders, each order id once."""
    return raw.distinct_orders(spark, raw_dir)


def user_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sessionized events (30-minute gap)."""
    return se.sessionize(events(spark, raw_dir, SESSION_COLUMNS))


def funnel_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """F: one row per rebuilt session."""
    return fu.funnel_sessions_from_events(events(spark, raw_dir, SESSION_COLUMNS))


def population(spark: SparkSession, raw_dir: str) -> DataFrame:
    """P: checkout sessions in a test arm with their purchase outcome."""
    return ex.experiment_population(funnel_sessions(spark, raw_dir))


def buyer_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders for buyer-activity analyses.

    Activity counts distinct (shopper, period) pairs or distinct order ids of
    successful orders, which the category lookup of orders_raw can only
    repeat, never change; so these analyses read the distinct orders and skip
    the event scan that the lookup needs.
    """
    return raw.distinct_orders(spark, raw_dir)


def retention_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """R: weekly cohort retention."""
    return co.retention_table(users(spark, raw_dir), buyer_orders(spark, raw_dir))


def uplifts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bootstrap uplift replicates of P."""
    return bs.bootstrap_uplift(population(spark, raw_dir))


# -- sessions ----------------------------------------------------------------------


def fill_session_id(spark, raw_dir):
    """Every event with a session id: the logged one, else user and hour of the event."""
    return se.fill_session_id(events(spark, raw_dir, ("user_id", "session_id", "ts")))


def event_gaps(spark, raw_dir):
    """Minutes since each shopper's previous event (null for the first)."""
    return se.event_gaps(events(spark, raw_dir, ("user_id", "ts")))


def session_starts(spark, raw_dir):
    """Events flagged 1 when they open a session (pause strictly over 30 minutes)."""
    return se.session_starts(events(spark, raw_dir, ("user_id", "ts")))


def top_users_by_sessions(spark, raw_dir):
    """The ten shoppers with the most rebuilt sessions, with their event counts."""
    return se.top_users_from_funnel(funnel_sessions(spark, raw_dir))


def longest_sessions(spark, raw_dir):
    """The ten rebuilt sessions with the longest first-to-last span."""
    return se.longest_from_funnel(funnel_sessions(spark, raw_dir))


# -- funnels ------------------------------------------------------------------------


def funnel_metrics(spark, raw_dir):
    """Session counts and step conversion rates per traffic source, device and day."""
    return fu.funnel_metrics(funnel_sessions(spark, raw_dir))


def funnel_overall(spark, raw_dir):
    """One row: sessions reaching each step and adjacent-step conversion percentages."""
    return fu.funnel_overall(funnel_sessions(spark, raw_dir))


def funnel_by_device(spark, raw_dir):
    """Funnel step counts and purchase rate per device."""
    return fu.funnel_by_device(funnel_sessions(spark, raw_dir))


def funnel_by_source(spark, raw_dir):
    """Funnel step counts and purchase rate per traffic source (exact text)."""
    return fu.funnel_by_source(funnel_sessions(spark, raw_dir))


def funnel_by_variant(spark, raw_dir):
    """Checkout rate and purchase conversion of sessions per experiment arm."""
    return fu.funnel_by_variant(funnel_sessions(spark, raw_dir))


def funnel_by_category(spark, raw_dir):
    """Funnel step counts per product category, a session counting once per category it touched."""
    return fu.funnel_by_category(funnel_sessions(spark, raw_dir))


def funnel_by_signup_cohort(spark, raw_dir):
    """Funnel step counts per signup week of the session's shopper."""
    return fu.funnel_by_signup_cohort(funnel_sessions(spark, raw_dir), users(spark, raw_dir))


def raw_session_funnel(spark, raw_dir):
    """Funnel over the site's logged session ids, to compare with rebuilt sessions."""
    return fu.raw_session_funnel(events(spark, raw_dir, ("session_id", "event_type")))


# -- cohorts ----------------------------------------------------------------------------


def cohort_users(spark, raw_dir):
    """Every shopper with its signup week."""
    return co.cohort_users(users(spark, raw_dir))


def cohort_activity(spark, raw_dir):
    """Distinct (shopper, week) pairs with a successful order."""
    return co.cohort_activity(buyer_orders(spark, raw_dir))


def cohort_sizes(spark, raw_dir):
    """Shoppers per signup week."""
    return co.cohort_sizes(co.cohort_users(users(spark, raw_dir)))


def cohort_retention(spark, raw_dir):
    """Active shoppers per signup week and weeks since signup."""
    cohorts = co.cohort_users(users(spark, raw_dir))
    return co.cohort_retention(cohorts, co.cohort_activity(buyer_orders(spark, raw_dir)))


def cohort_retention_rates(spark, raw_dir):
    """Weekly cohort retention rates (the table R)."""
    return retention_rates(spark, raw_dir)


def retention_matrix(spark, raw_dir):
    """Cohort by period pivot of retention rates with one column for every period."""
    return co.retention_matrix(retention_rates(spark, raw_dir))


def cohort_size_stats(spark, raw_dir):
    """Summary statistics of the sizes of cohorts that have retention rows."""
    return co.cohort_size_stats(retention_rates(spark, raw_dir))


def retention_rate_stats(spark, raw_dir):
    """Summary statistics of all retention rates, the highest period and the number of periods."""
    return co.retention_rate_stats(retention_rates(spark, raw_dir))


def retention_by_period(spark, raw_dir):
    """Average retention curve: rate statistics across cohorts per period."""
    return co.retention_by_period(retention_rates(spark, raw_dir))


def representative_curves(spark, raw_dir):
    """Retention curves of the first, quartile, middle and last cohorts."""
    return co.representative_curves(retention_rates(spark, raw_dir))


def early_vs_late(spark, raw_dir):
    """Mean retention per period of the earlier half of cohorts against the later half."""
    return co.early_vs_late(retention_rates(spark, raw_dir))


def retention_changes(spark, raw_dir):
    """Period-over-period change of the average retention curve."""
    return co.retention_changes(retention_by_period(spark, raw_dir))


def top_retention_gains(spark, raw_dir):
    """The five periods whose average retention rose most (or fell least)."""
    return co.top_retention_changes(retention_changes(spark, raw_dir), direction="gain")


def sharpest_retention_drops(spark, raw_dir):
    """The five periods whose average retention fell most."""
    return co.top_retention_changes(retention_changes(spark, raw_dir), direction="drop")


def week0_conversion(spark, raw_dir):
    """Each cohort's purchase retention in its signup week."""
    return co.week0_conversion(retention_rates(spark, raw_dir))


def week0_summary(spark, raw_dir):
    """Mean, minimum and maximum signup-week retention across cohorts."""
    return co.week0_summary(retention_rates(spark, raw_dir))


def top_active_users(spark, raw_dir):
    """The twenty buyers with the most distinct weeks holding a successful order."""
    return co.top_active_users(buyer_orders(spark, raw_dir))


def weekly_active_buyers(spark, raw_dir):
    """Distinct buyers with a successful order per calendar week."""
    return co.weekly_active_buyers(buyer_orders(spark, raw_dir))


def active_users_by_period(spark, raw_dir):
    """Mean and largest number of active shoppers per period since signup."""
    return co.active_users_by_period(retention_rates(spark, raw_dir))


def monthly_cohort_retention(spark, raw_dir):
    """Retention with signup-month cohorts and months since signup."""
    return co.retention_table(users(spark, raw_dir), buyer_orders(spark, raw_dir), grain="month")


def retention_by_channel(spark, raw_dir):
    """Weekly retention with cohorts split by each shopper's acquisition channel."""
    # only each shopper's earliest event counts, which re-delivered events do not change
    seen = raw.read_raw_events(spark, raw_dir).select("event_id", "user_id", "ts", "source")
    return co.retention_by_channel(users(spark, raw_dir), buyer_orders(spark, raw_dir), seen)


def repeat_purchase_curve(spark, raw_dir):
    """Buyers with at least k successful orders for every k, and their share."""
    return co.repeat_purchase_curve(buyer_orders(spark, raw_dir))


# -- experiments ----------------------------------------------------------------------------


def ab_test_summary(spark, raw_dir):
    """Sessions, checkouts, purchases and rates per experiment and arm."""
    return ex.ab_test_summary(funnel_sessions(spark, raw_dir))


def ab_test_detailed(spark, raw_dir):
    """Every session in a test arm with flags, times and day, week and month buckets."""
    return ex.ab_test_detailed(funnel_sessions(spark, raw_dir))


def experiment_population(spark, raw_dir):
    """Checkout sessions in a test arm with their purchase outcome (P)."""
    return population(spark, raw_dir)


def sample_balance(spark, raw_dir):
    """Arm sizes and shares in P with a balance verdict."""
    return ex.sample_balance(population(spark, raw_dir))


def conversion_by_variant(spark, raw_dir):
    """Per-arm purchase conversion in P with its standard error."""
    return ex.conversion_by_variant(population(spark, raw_dir))


def conversion_lift(spark, raw_dir):
    """Absolute and relative conversion difference of the variant over control."""
    return ex.conversion_lift(population(spark, raw_dir))


def outcome_stats(spark, raw_dir):
    """Per-arm descriptive statistics of the 0/1 purchase outcome."""
    return ex.outcome_stats(population(spark, raw_dir))


def variance_check(spark, raw_dir):
    """Sample and binomial outcome variance per arm and whether they are close."""
    return ex.variance_check(population(spark, raw_dir))


def two_proportion_ztest(spark, raw_dir):
    """Two-sided pooled z-test of the conversion difference between the arms."""
    return ex.two_proportion_ztest(population(spark, raw_dir))


def cohens_h(spark, raw_dir):
    """Cohen's h effect size of the arm rates with its size label."""
    return ex.cohens_h(population(spark, raw_dir))


def difference_ci(spark, raw_dir):
    """95% interval of the conversion difference with the pooled standard error."""
    return ex.difference_ci(population(spark, raw_dir))


def practical_impact(spark, raw_dir):
    """The conversion difference as extra purchases per 10,000 to 1,000,000 checkouts."""
    return ex.practical_impact(population(spark, raw_dir))


def class_balance(spark, raw_dir):
    """Balance of purchase and non-purchase outcomes in P."""
    return ex.class_balance(population(spark, raw_dir))


def class_balance_by_variant(spark, raw_dir):
    """Purchase outcome split per arm."""
    return ex.class_balance_by_variant(population(spark, raw_dir))


def ab_test_report(spark, raw_dir):
    """The whole checkout experiment in one row: counts, rates, z-test, effect size, interval."""
    return ex.ab_test_report(population(spark, raw_dir))


def experiment_scorecard(spark, raw_dir):
    """Conversion, revenue, order value and payment failures per arm, overall and by segment."""
    return ex.experiment_scorecard(
        funnel_sessions(spark, raw_dir), distinct_orders(spark, raw_dir), users(spark, raw_dir)
    )


def monitor_rollout(spark, raw_dir):
    """A launched variant day by day against the control arm, with rollback alarms."""
    return ex.monitor_rollout(funnel_sessions(spark, raw_dir), distinct_orders(spark, raw_dir))


def experiment_metric_tests(spark, raw_dir):
    """Conversion, revenue per checkout and order value between the arms, shoppers as units."""
    return ex.experiment_metric_tests(funnel_sessions(spark, raw_dir), distinct_orders(spark, raw_dir))


def bootstrap_uplift(spark, raw_dir):
    """10,000 bootstrap replicates of the conversion uplift."""
    return uplifts(spark, raw_dir)


def bootstrap_summary(spark, raw_dir):
    """Centre, spread, percentile interval and chance of a positive uplift from the bootstrap."""
    return bs.bootstrap_summary(uplifts(spark, raw_dir))


def uplift_histogram(spark, raw_dir):
    """Fifty-bin histogram of the bootstrap uplifts."""
    return bs.uplift_histogram(uplifts(spark, raw_dir))


def risk_level(spark, raw_dir):
    """Ship-risk label from the bootstrap interval of the uplift."""
    return bs.risk_level(bs.bootstrap_summary(uplifts(spark, raw_dir)))


# -- quality ----------------------------------------------------------------------------------


def value_distribution(spark, raw_dir):
    """Counts and shares of every value of key categorical columns of the loaded tables."""
    return qa.value_distribution(
        {
            "events_raw": (
                events(spark, raw_dir, ("event_type", "device", "source")),
                ["event_type", "device", "source"],
            ),
            "users_raw": (users(spark, raw_dir), ["loyalty_tier"]),
            "orders_raw": (orders(spark, raw_dir), ["payment_status"]),
        }
    )


def null_profile(spark, raw_dir):
    """Missing values per column of the loaded tables."""
    return qa.null_profile(
        {
            "users_raw": users(spark, raw_dir),
            "events_raw": events(spark, raw_dir),
            "orders_raw": orders(spark, raw_dir),
        }
    )


def ab_tag_coverage(spark, raw_dir):
    """Share of checkout events that carry an experiment id."""
    return qa.ab_tag_coverage(events(spark, raw_dir, ("event_type", "ab_test_id")))


def purchases_by_variant(spark, raw_dir):
    """Purchase events per experiment arm."""
    return qa.purchases_by_variant(events(spark, raw_dir, ("event_type", "variant")))


def ab_conversion_by_raw_session(spark, raw_dir):
    """Arm conversion from logged session ids with a checkout and with a purchase."""
    return qa.ab_conversion_by_raw_session(events(spark, raw_dir, ("event_type", "variant", "session_id")))


def ab_conversion_by_event(spark, raw_dir):
    """Arm conversion from raw checkout and purchase event counts, both arms always."""
    return qa.ab_conversion_by_event(events(spark, raw_dir, ("event_type", "variant")))


def order_value_stats(spark, raw_dir):
    """Mean and median order price and successful revenue."""
    return qa.order_value_stats(distinct_orders(spark, raw_dir))


def orders_by_category(spark, raw_dir):
    """Order counts and shares per category derived from the product id."""
    return qa.orders_by_category(distinct_orders(spark, raw_dir))


def retention_bounds_check(spark, raw_dir):
    """Number of retention rates above 1 (a warning check)."""
    return qa.retention_bounds_check(retention_rates(spark, raw_dir))


def quarantine_invalid_events(spark, raw_dir):
    """One row per (event, broken rule) of the cleaned events (lazy; the job stores both tables)."""
    return qa.quarantine_invalid_events(
        events(spark, raw_dir, ("user_id", "event_type", "product_id", "ts")), users(spark, raw_dir)
    )


def product_dimension(spark, raw_dir):
    """Distinct (product, category) pairs seen in the events."""
    return raw.product_dimension(events(spark, raw_dir, ("product_id", "product_category")))


# -- enrichment ---------------------------------------------------------------------------------


def assign_loyalty_tiers(spark, raw_dir):
    """Loyalty tiers re-derived from signup order."""
    return en.assign_loyalty_tiers(users(spark, raw_dir))


def assign_variants(spark, raw_dir):
    """Experiment tags re-derived from the assignment rule."""
    return en.assign_variants(events(spark, raw_dir, ("user_id", "event_type")))


def categorize_products(spark, raw_dir):
    """Each order's category derived from its product id."""
    return en.categorize_products(distinct_orders(spark, raw_dir))


# -- activity --------------------------------------------------------------------------------------


def daily_active_users(spark, raw_dir):
    """Distinct shoppers with any event per day."""
    return ac.daily_active_users(events(spark, raw_dir, ("user_id", "ts")))


def monthly_active_users(spark, raw_dir):
    """Distinct shoppers with any event per calendar month."""
    return ac.monthly_active_users(events(spark, raw_dir, ("user_id", "ts")))


def approx_daily_active_users(spark, raw_dir):
    """Sketch-based estimate of distinct shoppers per day."""
    # a sketch ignores repeats, so re-delivered events need no shuffle to be removed
    return ac.approx_daily_active_users(raw.read_raw_events(spark, raw_dir).select("user_id", "ts"))


def approx_order_value_quantiles(spark, raw_dir):
    """Approximate price quantiles of all orders."""
    return ac.approx_order_value_quantiles(distinct_orders(spark, raw_dir))


def growth_kpis_monthly(spark, raw_dir):
    """Monthly orders, successful revenue, buyers, average order value and revenue per buyer."""
    return ac.growth_kpis_monthly(distinct_orders(spark, raw_dir))


def proxy_lifetime_value(spark, raw_dir):
    """Per-shopper proxy lifetime value from repeat purchases."""
    return ac.proxy_lifetime_value(distinct_orders(spark, raw_dir), users(spark, raw_dir))


def crawler_accounts(spark, raw_dir):
    """Accounts that browse far more than the median shopper and hardly ever buy."""
    return ac.crawler_accounts(events(spark, raw_dir, ("user_id", "event_type")))


def session_index(spark, raw_dir):
    """Every event with its shopper's running session number."""
    return se.session_index(events(spark, raw_dir, ("user_id", "ts")))


def sample_size_estimate(spark, raw_dir):
    """Sessions per arm needed to detect a range of conversion lifts."""
    return ex.sample_size_estimate(population(spark, raw_dir))


def multiple_test_correction(spark, raw_dir):
    """Bonferroni, Holm and Benjamini-Hochberg adjusted p-values over tests and metrics."""
    return ex.multiple_test_correction(funnel_sessions(spark, raw_dir))


def dau_mau_ratio(spark, raw_dir):
    """Monthly stickiness: mean daily over monthly active shoppers."""
    return ac.dau_mau_ratio(events(spark, raw_dir, ("user_id", "ts")))


def date_dimension(spark, raw_dir):
    """Calendar table over the event date range."""
    return ac.date_dimension(events(spark, raw_dir, ("ts",)))


def time_to_first_purchase(spark, raw_dir):
    """Per signup week, days from signup to the first successful order."""
    return ac.time_to_first_purchase(users(spark, raw_dir), distinct_orders(spark, raw_dir))


def session_duration_distribution(spark, raw_dir):
    """Sessions per duration band and device with purchase rates."""
    return fu.session_duration_distribution(funnel_sessions(spark, raw_dir))


# -- journeys and channels ------------------------------------------------------------------------


def explain_conversion_changes(spark, raw_dir):
    """Each month's change in conversion, split into changed rates and changed traffic by source and device."""
    return fu.explain_conversion_changes(funnel_sessions(spark, raw_dir))


def funnel_transitions(spark, raw_dir):
    """What shoppers do after each step of a session, how soon, and where they leave."""
    return jo.funnel_transitions(events(spark, raw_dir, ("user_id", "event_type", "ts")))


def abandoned_carts(spark, raw_dir):
    """Products left in the cart of a session, and when the shopper came back to buy them."""
    return jo.abandoned_carts(events(spark, raw_dir, ("user_id", "event_type", "product_id", "ts")))


def products_viewed_together(spark, raw_dir):
    """Products that shoppers look at in the same session, to recommend and place them together."""
    return jo.products_viewed_together(events(spark, raw_dir, ("user_id", "event_type", "product_id", "ts")))


def attribute_revenue_to_channels(spark, raw_dir):
    """Successful orders and revenue per traffic channel, by first and by last touch."""
    return jo.attribute_revenue_to_channels(
        events(spark, raw_dir, ("user_id", "ts", "source")), distinct_orders(spark, raw_dir)
    )


def cohort_value_and_churn(spark, raw_dir):
    """Early spending and later absence of each signup week's shoppers."""
    return co.cohort_value_and_churn(users(spark, raw_dir), distinct_orders(spark, raw_dir))

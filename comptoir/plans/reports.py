"""Quality reports, landing checks and analyses as queries over the landed
tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators import (baskets, buyers, cleaning, forecast, history, identity, insights, landing, quality,
                                revenue, segments)
from comptoir.plans.silver import load_silver_achats, load_silver_clients
from comptoir.session import materialize
from comptoir.sources.tables import client_lines, purchase_lines, source_objects


def orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchases whose customer is missing or unknown."""
    return quality.orphan_purchases(load_silver_achats(spark, data_dir),
                                    load_silver_clients(spark, data_dir))


def purchases_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchases dated before their customer's sign-up."""
    return quality.purchases_before_signup(load_silver_achats(spark, data_dir),
                                           load_silver_clients(spark, data_dir))


def duplicate_purchase_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase ids on several clean lines and whether the lines agree."""
    return quality.duplicate_purchase_ids(load_silver_achats(spark, data_dir))


def shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses used by several customer ids before de-duplication."""
    return quality.shared_emails(cleaning.client_candidates(client_lines(spark, data_dir)))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts far outside their product's interquartile range."""
    return quality.amount_outliers(load_silver_achats(spark, data_dir))


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean customer: purchases, spend, first and last purchase date."""
    return insights.customer_spend_summary(load_silver_achats(spark, data_dir),
                                           load_silver_clients(spark, data_dir))


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 customer ids with the highest total amount."""
    return insights.top_customers_by_revenue(load_silver_achats(spark, data_dir), 100)


def country_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by revenue within each month."""
    table = revenue.revenue_by_period_country(load_silver_achats(spark, data_dir),
                                              load_silver_clients(spark, data_dir), "month")
    return insights.country_rank_by_month(table)


def country_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's share of its year's revenue."""
    exact = revenue.revenue_by_period_country_exact(load_silver_achats(spark, data_dir),
                                                    load_silver_clients(spark, data_dir), "year")
    return insights.country_revenue_share(
        exact.select(F.date_format("_start", "yyyy").alias("annee"), "pays", "_ca"))


def signup_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active buyers and revenue per sign-up month and purchase month."""
    return insights.signup_cohort_revenue(load_silver_achats(spark, data_dir),
                                          load_silver_clients(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country linear trend of monthly revenue, three months ahead."""
    exact = revenue.revenue_by_period_country_exact(load_silver_achats(spark, data_dir),
                                                    load_silver_clients(spark, data_dir), "month")
    return insights.monthly_revenue_trend(exact)


def approx_buyers_by_month_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per month and country."""
    return insights.approx_buyers_by_month_country(load_silver_achats(spark, data_dir),
                                                   load_silver_clients(spark, data_dir))


def approx_buyers_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per country at every grain, from the stored daily state."""
    state = buyers.daily_buyers(load_silver_achats(spark, data_dir), load_silver_clients(spark, data_dir))
    return buyers.buyers_by_grain(materialize(state, "daily-buyers"))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles per year."""
    return insights.approx_amount_percentiles(load_silver_achats(spark, data_dir))


def approx_heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids holding at least 1% of purchase lines."""
    return insights.approx_heavy_buyers(load_silver_achats(spark, data_dir), 0.01)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids grouped through shared addresses."""
    return identity.customer_identity_groups(
        cleaning.client_candidates(client_lines(spark, data_dir)))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend segments of clean customers."""
    return segments.customer_segments(load_silver_achats(spark, data_dir),
                                      load_silver_clients(spark, data_dir))


def bronze_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded objects whose bronze copy is missing or differs."""
    return landing.bronze_resume(source_objects(spark, data_dir))


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each uploaded file against what landed."""
    lines = (purchase_lines(spark, data_dir).select("src_file", "src_line")
             .unionByName(client_lines(spark, data_dir).select("src_file", "src_line")))
    return landing.landing_audit(source_objects(spark, data_dir), lines)


def landing_lag_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed purchase file: date range and landing delay."""
    achats = cleaning.silver_achats(purchase_lines(spark, data_dir, with_landing=True),
                                    keep=("landed_at",))
    return landing.landing_lag_by_file(achats)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a customer, with the time for which it held."""
    return history.customer_history(client_lines(spark, data_dir, with_landing=True))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that the same customers buy."""
    return baskets.products_bought_together(load_silver_achats(spark, data_dir))


def repurchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each customer was to buy again in the last quarter of 2025."""
    return forecast.repurchase_forecast(load_silver_achats(spark, data_dir), load_silver_clients(spark, data_dir))

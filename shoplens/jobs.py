"""Job entry points: each takes a session and the folder holding the table
extracts (``<folder>/<table>.parquet``) and returns the result DataFrame.

Jobs that write tables take the folder for them as ``out``, by default a new
one under the shared folder. A stream job called again with the same ``out``
goes on where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.model import LEGACY_SCHEMAS
from shoplens.plans import analytics, audits, blocks, catalog, clean_layout, discovery, enforcement, enrich, histories, integrity, merging, migration, models, recommendations, reports, runs
from shoplens.session import new_run_dir
from shoplens.streaming import clean_feed, jobs as streams
from shoplens.sources.tables import load_shop, table_path, typed_scan
from shoplens.sources.writers import write_table


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and average ticket per month of paid-or-later orders."""
    return reports.monthly_revenue(load_shop(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products by non-cancelled revenue."""
    return reports.top_products(load_shop(spark, folder))


def cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, cancellations and the cancelled share per month."""
    return reports.cancellation_rate(load_shop(spark, folder))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per parent category label."""
    return reports.category_revenue(load_shop(spark, folder))


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty active customers idle longest."""
    return reports.churn_risk(load_shop(spark, folder))


def abc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """A/B/C classes of sold products by cumulative revenue share."""
    return reports.abc_curve(load_shop(spark, folder))


def product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen best-rated products with at least three reviews."""
    return reports.product_ratings(load_shop(spark, folder))


def coupon_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Uses and order discounts per coupon code."""
    return reports.coupon_effectiveness(load_shop(spark, folder))


def critical_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rows with net quantity below ten."""
    return reports.critical_stock(load_shop(spark, folder))


def payment_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Approval share, mean amount and installments per payment method."""
    return reports.payment_approval(load_shop(spark, folder))


def price_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, lines sold at a price other than the current list price."""
    return audits.price_drift(load_shop(spark, folder))


def multi_coupon_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orders carrying more than one distinct coupon."""
    return audits.multi_coupon(load_shop(spark, folder))


def duplicate_review_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and product pairs reviewed more than once."""
    return audits.duplicate_reviews(load_shop(spark, folder))


def customer_status_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per status code, flagging unknown codes."""
    return audits.customer_status_codes(load_shop(spark, folder))


def undated_payment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Undated payments by approval state."""
    return audits.undated_payments(load_shop(spark, folder))


def over_reserved_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rows reserving more than is available."""
    return audits.over_reserved(load_shop(spark, folder))


def order_before_signup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orders placed before the customer signed up."""
    return audits.order_before_signup(load_shop(spark, folder))


def delivery_address_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose delivery address is missing, unknown or another customer's."""
    return audits.delivery_address_mismatch(load_shop(spark, folder))


def negative_payment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with a negative amount."""
    return audits.negative_payments(load_shop(spark, folder))


def unverified_review_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of products the customer never ordered."""
    return audits.unverified_reviews(load_shop(spark, folder))


def coupon_validity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon uses after expiry or while the coupon is inactive."""
    return audits.coupon_validity(load_shop(spark, folder))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows leaving a required legacy column empty."""
    return integrity.not_null_violations(load_shop(spark, folder))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by more than one row."""
    return integrity.primary_key_violations(load_shop(spark, folder))


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values of unique columns held by more than one row."""
    return integrity.unique_violations(load_shop(spark, folder))


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Reference values without a parent row."""
    return integrity.foreign_key_orphans(load_shop(spark, folder))


def check_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing a value check of the legacy or clean layout."""
    return integrity.check_rule_violations(load_shop(spark, folder))


def type_bound_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values exceeding their declared length or numeric range."""
    return integrity.type_bound_violations(load_shop(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the twelve tables."""
    return discovery.table_row_counts(load_shop(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, NULLs, distinct values, range and longest text per column."""
    return discovery.column_profile(load_shop(spark, folder))


def candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Minimal one- and two-column keys measured from the rows."""
    return discovery.candidate_keys(load_shop(spark, folder))


def foreign_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Containment of integer columns in candidate parent keys."""
    return discovery.foreign_key_discovery(load_shop(spark, folder))


def relationship_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Fan-out, childless parents and orphans of each known foreign key."""
    return discovery.relationship_cardinality(load_shop(spark, folder))


def functional_dependency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Left values mapping to several right values in the clean layout's dependencies."""
    return discovery.functional_dependency_check(load_shop(spark, folder))


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of distinct values per column."""
    return discovery.approx_column_cardinality(load_shop(spark, folder))


def weighted_label_assign(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible weighted status per order."""
    return enrich.weighted_status(load_shop(spark, folder))


def hash_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rows kept with probability 0.7 from their key."""
    return enrich.stock_sample(load_shop(spark, folder))


def per_group_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Two hashed picks of orders per customer."""
    return enrich.orders_per_customer_sample(load_shop(spark, folder))


def surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense customer ids in sign-up order."""
    return enrich.customer_surrogate_ids(load_shop(spark, folder))


def price_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with the current list price a new line would receive."""
    return enrich.price_snapshot(load_shop(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Amount due per order not awaiting payment."""
    return enrich.order_totals(load_shop(spark, folder))


def code_formatting(spark: SparkSession, folder: str) -> DataFrame:
    """Customer codes and display names."""
    return enrich.customer_codes(load_shop(spark, folder))


def running_revenue_total(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue total over products by revenue, ties sharing a value."""
    return enrich.running_revenue_total(load_shop(spark, folder))


def typed_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Orders read with their declared schema after a footer check."""
    return typed_scan(spark, table_path(folder, "pedido"), LEGACY_SCHEMAS["pedido"], "pedido")


def conform_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean-layout orders; refused rows are written with their reasons to a run folder."""
    kept, quarantined = migration.conform_orders(load_shop(spark, folder))
    write_table(quarantined, os.path.join(out or new_run_dir(spark, "conform_orders"), "quarantine"),
                description="Orders refused by the clean layout, with reasons")
    return kept


def customer_status_lookup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Customers with a status lookup id; the lookup table is written to a run folder."""
    customers, lookup = migration.customer_status_lookup(load_shop(spark, folder))
    write_table(lookup, os.path.join(out or new_run_dir(spark, "customer_status_lookup"), "status_cliente"),
                description="Customer status lookup")
    return customers


def review_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One review per customer and product."""
    return migration.deduplicate_reviews(load_shop(spark, folder))


def category_root_climb(spark: SparkSession, folder: str) -> DataFrame:
    """Top ancestor, depth and cycle flag of every category."""
    return migration.category_roots(load_shop(spark, folder))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Amount due against approved payments per order."""
    return analytics.payment_reconciliation(load_shop(spark, folder))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue, dates, reviews and addresses per customer."""
    return analytics.customer_lifetime_summary(load_shop(spark, folder))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of first-order-month cohorts."""
    return analytics.monthly_cohort_retention(load_shop(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary quintiles per buying customer."""
    return analytics.rfm_segments(load_shop(spark, folder))


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category label and month."""
    return analytics.category_monthly_revenue(load_shop(spark, folder))


def gross_margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost and margin per category label."""
    return analytics.gross_margin_by_category(load_shop(spark, folder))


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days of recent demand covered by each product's net stock."""
    return analytics.stock_cover_days(load_shop(spark, folder))


def order_status_funnel_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per month and status with shares."""
    return analytics.order_status_funnel_monthly(load_shop(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """New versus returning buyers per month."""
    return analytics.repeat_purchase_rate(load_shop(spark, folder))


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders by delivery state."""
    return analytics.revenue_by_state(load_shop(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred customers with most revenue."""
    return analytics.top_customers_by_revenue(load_shop(spark, folder))


def installment_mix_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Installment split of approved payments per method."""
    return analytics.installment_mix_by_method(load_shop(spark, folder))


def rating_vs_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings beside units and revenue per product."""
    return analytics.rating_vs_sales(load_shop(spark, folder))


def approx_distinct_buyers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct buyers per month."""
    return analytics.approx_distinct_buyers_monthly(load_shop(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate order value quantiles per month."""
    return analytics.approx_order_value_quantiles(load_shop(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most sold products by units."""
    return analytics.approx_top_products(load_shop(spark, folder))


def constraint_enforcement(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid and quarantined rows of every table written to a run folder; counts per rule."""
    written = enforcement.enforce_constraints(load_shop(spark, folder), out or new_run_dir(spark, "constraint_enforcement"))
    return enforcement.enforcement_counts(spark, written)


def raw_table_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed legacy tables and rejected rows written to a run folder; counts per outcome."""
    written = enforcement.ingest_raw_tables(spark, folder, out or new_run_dir(spark, "raw_table_ingest"))
    return enforcement.ingest_counts(spark, written)


def report_suite_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The ten reports written under one run folder; rows written per report."""
    return runs.report_suite(load_shop(spark, folder), out or new_run_dir(spark, "report_suite_run"))


def data_audit_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The data audits written under one run folder; rows written per audit."""
    return runs.audit_suite(load_shop(spark, folder), out or new_run_dir(spark, "data_audit_run"))


def partitioned_fact_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Orders and lines written by order month, clustered by order id; rows per month."""
    paths = runs.partitioned_facts(load_shop(spark, folder), out or new_run_dir(spark, "partitioned_fact_write"))
    return runs.partition_counts(spark, paths)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records likely to be one person, grouped by shared e-mail or tax id."""
    return analytics.customer_identity_clusters(load_shop(spark, folder))


def streaming_monthly_revenue(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Monthly paid revenue from the order-line stream; final result after the whole stream."""
    return streams.monthly_revenue_stream(spark, folder, out or new_run_dir(spark, "streaming_monthly_revenue"))


def streaming_order_dedup_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each distinct order written once from the order stream; the written table."""
    return streams.order_dedup_sink(spark, folder, out or new_run_dir(spark, "streaming_order_dedup_sink"))


def streaming_payment_approval_daily(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily payment counts and approval share from the payment stream."""
    return streams.payment_approval_daily_stream(spark, folder, out or new_run_dir(spark, "streaming_payment_approval_daily"))


def streaming_customer_sessions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Buying sessions per customer from the order stream."""
    return streams.customer_sessions_stream(spark, folder, out or new_run_dir(spark, "streaming_customer_sessions"))


def streaming_review_running_average(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per product review count and mean from the review stream."""
    return streams.review_running_average_stream(spark, folder, out or new_run_dir(spark, "streaming_review_running_average"))


def late_order_capture(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Orders far behind the stream's event time diverted to a side table; live and late counts per month."""
    return streams.late_order_capture(spark, folder, out or new_run_dir(spark, "late_order_capture"))


def structure_recovery(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Catalog document of the tables, also written as JSON to a run folder."""
    doc = discovery.structure_recovery(load_shop(spark, folder))
    path = os.path.join(out or new_run_dir(spark, "structure_recovery"), "catalog")
    doc.coalesce(1).write.json(path)
    return spark.read.schema(doc.schema).json(path)


def clean_layout_migration(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All tables moved to the clean layout in a run folder; reconciliation of counts per table."""
    return clean_layout.migrate(load_shop(spark, folder), out or new_run_dir(spark, "clean_layout_migration"))


def churn_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability per customer of placing no order in the next six months."""
    return models.churn_propensity(load_shop(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products per customer that the customer is likely to buy next."""
    return recommendations.product_recommendations(load_shop(spark, folder))


def demand_forecast_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's units per product from its monthly sales trend."""
    return models.demand_forecast(load_shop(spark, folder))


def payment_delay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Payments dated before their order or more than 30 days after it."""
    return audits.payment_delays(load_shop(spark, folder))


def duplicate_stock_pair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stock pairs stored more than once."""
    return audits.duplicate_stock_pairs(load_shop(spark, folder))


def main_address_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Customers without exactly one main address."""
    return audits.main_addresses(load_shop(spark, folder))


def line_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order lines with their value (quantity times frozen unit price)."""
    return blocks.line_values(load_shop(spark, folder))

def large_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines worth at least ``threshold``; a NULL value is not large."""
    return blocks.large_lines(load_shop(spark, folder))

def paid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders whose status is paid, picking, shipped or delivered."""
    return blocks.paid_orders(load_shop(spark, folder))

def mid_score_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews scored from ``low`` to ``high`` inclusive."""
    return blocks.mid_score_reviews(load_shop(spark, folder))

def open_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments needing follow-up: dated but not approved (false or unknown), or approved but undated."""
    return blocks.open_payments(load_shop(spark, folder))

def lines_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines beside their order's customer and date; lines of missing orders drop out."""
    return blocks.lines_with_orders(load_shop(spark, folder))

def orders_with_status(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders with their status label; unknown status ids drop out."""
    return blocks.orders_with_status(load_shop(spark, folder))

def category_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Each category with its parent's name, or its own when it has no known parent."""
    return blocks.category_parents(load_shop(spark, folder))

def coupon_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and the codes of the coupons they used, through the coupon-use table."""
    return blocks.coupon_orders(load_shop(spark, folder))

def product_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product and month, over distinct lines of distinct orders."""
    return blocks.product_month_revenue(load_shop(spark, folder))

def payment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment method: payment rows and how many carry a date."""
    return blocks.payment_counts(load_shop(spark, folder))

def monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct customers ordering in each month (NULL dates form one month)."""
    return blocks.monthly_buyers(load_shop(spark, folder))

def customer_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: orders with a known status and how many were cancelled."""
    return blocks.customer_cancellations(load_shop(spark, folder))

def method_mean_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean payment amount per method, rounded half away from zero to cents."""
    return blocks.method_mean_amount(load_shop(spark, folder))

def last_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's latest order time beside the latest order time of all customers."""
    return blocks.last_orders(load_shop(spark, folder))

def frequent_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with at least ``min_reviews`` review rows."""
    return blocks.frequent_reviewers(load_shop(spark, folder))

def largest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` orders with the highest items value, ties by order id."""
    return blocks.largest_orders(load_shop(spark, folder))

def orders_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders sorted by date (undated last), then id."""
    return blocks.orders_by_date(load_shop(spark, folder))

def latest_month_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders placed in the month of the latest order in the data."""
    return blocks.latest_month_orders(load_shop(spark, folder))

def payment_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from order to payment for dated payments of dated orders."""
    return blocks.payment_lag(load_shop(spark, folder))

def order_size_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Orders banded by items value: small below 100, medium below 1000, large otherwise, unknown when NULL."""
    return blocks.order_size_bands(load_shop(spark, folder))

def order_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct order: freight and discount with NULL read as zero, and the net charge."""
    return blocks.order_charges(load_shop(spark, folder))


def category_root_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per top-level category, climbing any number of levels."""
    return reports.category_revenue(load_shop(spark, folder), levels=None)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the periods in which it was sold at one price."""
    return histories.product_price_history(load_shop(spark, folder))


def customer_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Customers with one record per person, to whom orders, addresses and reviews are moved."""
    return merging.merge_customers(load_shop(spark, folder), out or new_run_dir(spark, "customer_merge"))


def streaming_clean_layout_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The clean layout kept current from streams of orders, lines, payments and coupon uses."""
    return clean_feed.clean_layout_feed(spark, folder, out or new_run_dir(spark, "clean_layout_feed"))


def structure_recovery_document(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog of the table set: columns, keys, unique sets and foreign keys, recovered from the rows."""
    return catalog.catalog_document(load_shop(spark, folder))

"""Predictive jobs: held-out quality of the churn model, exactness of the trend fit."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import sf
from shopdata import customer, line, make_shop, order
from shoplens.plans import models
from shoplens.sources.tables import load_shop


def test_churn_model_beats_chance_on_held_out_customers(spark):
    shop = load_shop(spark, sf("sf0.01"))
    data = models.churn_training_set(shop).withColumn("_fold", F.pmod(F.xxhash64("id_cliente"), F.lit(5)))
    model = models.churn_pipeline().fit(data.where("_fold != 0"))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(data.where("_fold = 0")))
    assert auc > 0.55


def test_every_customer_is_scored(spark):
    shop = load_shop(spark, sf("sf0.001"))
    scores = models.churn_propensity(shop)
    customers = shop["tb_cliente"].select("id_cliente").distinct().count()
    assert scores.count() == customers
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_behaviour_up_to_a_date(spark):
    """Cancelled orders count, but not their value; a product counts once, from its first order on."""
    shop = make_shop(spark, tb_cliente=[customer(1), customer(2)],
                     pedido=[order(1, when=datetime(2024, 1, 1)), order(2, status=6, when=datetime(2024, 1, 11)), order(3, when=datetime(2024, 6, 1)),
                             order(4, when=None)],
                     item_pedido=[line(1, 1), line(1, 1), line(2, 1, product=2), line(3, 2, product=3), line(4, 2), line(5, 3, product=4), line(6, 4, product=5)])
    rows = models.customer_features(shop, F.lit("2024-01-21").cast("timestamp_ntz")).orderBy("id_cliente").collect()
    assert [(r.recency_days, r.frequency, r.monetary, r.products) for r in rows] == [(10, 2, 20, 3), (385, 0, 0, 0)]


def test_orders_after_the_cutoff_make_the_label(spark):
    """The first customer orders again within six months of the latest order; the second does not, and the third only starts then."""
    shop = make_shop(spark, tb_cliente=[customer(1), customer(2), customer(3)],
                     pedido=[order(1, 1, when=datetime(2024, 1, 1)), order(2, 2, when=datetime(2024, 1, 1)), order(3, 1, when=datetime(2024, 12, 1)),
                             order(4, 3, when=datetime(2024, 12, 31))],
                     item_pedido=[line(1, 1), line(2, 1, product=2), line(3, 3), line(4, 3, product=3)])
    known = models.behaviour_then_and_now(shop)
    rows = models.churn_training_set(shop, known=known).orderBy("id_cliente").collect()
    assert [(r.id_cliente, r.frequency, r.products, r.label) for r in rows] == [(1, 1, 2, 0), (2, 1, 0, 1)]
    now = known.orderBy("id_cliente").select("now.*").collect()
    assert [(r.recency_days, r.frequency, r.products) for r in now] == [(30, 2, 3), (365, 1, 0), (0, 1, 0)]


def test_trend_matches_least_squares_with_zero_months(spark):
    shop = load_shop(spark, sf("sf0.001"))
    units = models.monthly_units(shop).collect()
    last = max(r["month"] for r in units)
    got = {r["product_id"]: r for r in models.demand_forecast(shop, window=6).collect()}
    for pid, row in got.items():
        series = np.zeros(6)
        for r in units:
            if r["produto_id"] == pid:
                k = (r["month"].year * 12 + r["month"].month) - (last.year * 12 + last.month) + 5
                if 0 <= k < 6:
                    series[k] += r["units"]
        slope, _ = np.polyfit(np.arange(6), series, 1)
        assert abs(row["trend_per_month"] - slope) < 1e-3
        assert abs(row["forecast_units"] - max(0.0, series.mean())) < 0.01

"""Predictive jobs: churn propensity and monthly demand forecasts.

Both are built from distributed aggregates. The churn model is a Spark ML
pipeline (features assembled and scaled, logistic regression fitted with
distributed gradient sums). The demand forecast fits a least-squares trend
per product in closed form from per-product sums, so months without sales
need no generated rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import line_value, month_of
from shoplens.model import STATUS_CANCELLED
from shoplens.plans import common
from shoplens.session import staged
from shoplens.sources.tables import Shop

FEATURES = ("recency_days", "frequency", "monetary", "tenure_days", "reviews", "mean_score", "products")


def latest_order(shop: Shop) -> Column:
    """The time of the latest order, as a constant: a subquery in its place can't be shipped with the fitted model's rows."""
    found = shop["pedido"].agg(F.max("dt_pedido").alias("at"))
    return F.lit(found.select(F.col("at").cast("string")).first()[0]).cast(found.schema["at"].dataType)


def purchases(shop: Shop) -> DataFrame:
    """``(id_cliente, at, produto_id, leads, value)``: per dated order one row for each of its products, at least one.

    The one that ``leads`` carries the order's value, NULL for cancelled orders and those of unknown status.
    """
    live = (common.statuses(shop).where(F.col("descricao") != STATUS_CANCELLED)
            .select(F.col("id_status").alias("status_id"), F.lit(True).alias("live")).distinct())
    ords = (common.orders(shop, ("id_pedido", "cliente_id", "status_id", "dt_pedido")).where("dt_pedido is not null")
            .join(live, "status_id", "left").select("id_pedido", "cliente_id", "dt_pedido", "live"))
    lines = common.lines(shop).select(F.col("pedido_id").alias("id_pedido"), "produto_id", line_value().alias("value"))
    per = lines.groupBy("id_pedido").agg(F.sum("value").alias("value"), F.collect_set("produto_id").alias("goods"))
    rows = (ords.join(per, "id_pedido", "left")
            .select("cliente_id", "dt_pedido", F.when(F.col("live"), F.col("value")).alias("value"), F.posexplode_outer("goods").alias("i", "produto_id")))
    leads = F.coalesce("i", F.lit(0)) == 0
    return rows.select(F.col("cliente_id").alias("id_cliente"), F.col("dt_pedido").alias("at"), "produto_id", leads.alias("leads"),
                       F.when(leads, F.col("value")).alias("value"))


def behaviour(shop: Shop, dates: dict[str, Column]) -> DataFrame:
    """Behaviour of every distinct customer up to each of ``dates`` (inclusive), as one struct per date, named by its key.

    Recency and tenure are in days; customers who never ordered get a
    recency of their tenure (or 0) and zero counts. All dates share one pass over the orders.
    """
    custs = common.distinct_by(shop["tb_cliente"].select("id_cliente", "dt_cadastro", "status"), ["id_cliente"])
    goods, orders, reviews = [F.min("at").alias("first")], [], []
    for d, as_of in dates.items():
        seen = F.col("at") <= as_of
        goods += [F.max(F.when(seen, F.col("at"))).alias(f"last_{d}"), F.count_if(seen & F.col("leads")).alias(f"orders_{d}"),
                  F.sum(F.when(seen, F.col("value"))).alias(f"value_{d}")]
        orders += [F.max(f"last_{d}").alias(f"last_{d}"), F.sum(f"orders_{d}").alias(f"orders_{d}"), F.sum(f"value_{d}").alias(f"value_{d}"),
                   F.count_if(F.col("produto_id").isNotNull() & (F.col("first") <= as_of)).alias(f"products_{d}")]
        score = F.when(F.col("dt_avaliacao").isNull() | (F.col("dt_avaliacao") <= as_of), F.struct("nota"))
        reviews += [F.count(score).alias(f"reviews_{d}"), F.avg(score["nota"]).alias(f"score_{d}")]
    # Dealt by customer once, for both groupings.
    per = purchases(shop).repartition("id_cliente").groupBy("id_cliente", "produto_id").agg(*goods).groupBy("id_cliente").agg(*orders)
    revs = shop["avaliacao_produto"].groupBy(F.col("cliente_id").alias("id_cliente")).agg(*reviews)
    structs = []
    for d, as_of in dates.items():
        day, last = as_of.cast("date"), F.col(f"last_{d}")
        tenure = F.greatest(F.coalesce(F.datediff(day, F.col("dt_cadastro").cast("date")), F.lit(0)), F.lit(0))
        counts = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in (f"orders_{d}", f"value_{d}", f"reviews_{d}", f"score_{d}", f"products_{d}")]
        features = [F.coalesce(F.datediff(day, last.cast("date")), tenure).cast("double"), *counts[:2], tenure.cast("double"), *counts[2:]]
        structs.append(F.struct(last.alias("last_order_at"), *[c.alias(name) for c, name in zip(features, FEATURES)]).alias(d))
    return custs.join(per, "id_cliente", "left").join(revs, "id_cliente", "left").select("id_cliente", "status", *structs)


def customer_features(shop: Shop, as_of: Column) -> DataFrame:
    """``behaviour`` up to one date, with a column per feature."""
    return behaviour(shop, {"then": as_of}).select("id_cliente", "status", "then.*")


def behaviour_then_and_now(shop: Shop, months: int = 6) -> DataFrame:
    """``behaviour`` up to the latest order (``now``) and ``months`` months before it (``then``), written once as fitting reads it many times."""
    latest = latest_order(shop)
    return staged(behaviour(shop, {"then": latest - F.expr(f"INTERVAL {int(months)} MONTHS"), "now": latest}), "customer-behaviour")


def churn_training_set(shop: Shop, months: int = 6, known: DataFrame | None = None) -> DataFrame:
    """Active customers with an order before the cutoff, labelled 1 if they did not order after it.

    The cutoff is ``months`` months before the latest order in the data, so
    every label looks ``months`` months ahead. ``known`` is their ``behaviour_then_and_now``.
    """
    known = known if known is not None else behaviour_then_and_now(shop, months)
    again = F.col("now.last_order_at") > F.col("then.last_order_at")
    return (known.where((F.col("status") == "A") & F.col("then.last_order_at").isNotNull())
            .select("id_cliente", "status", "then.*", F.when(again, 0.0).otherwise(1.0).alias("label")))


def churn_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    return Pipeline(stages=[assembler, scaler, LogisticRegression(maxIter=50, regParam=0.01)])


def churn_propensity(shop: Shop, months: int = 6) -> DataFrame:
    """Probability that each customer places no order in the next ``months`` months.

    The model learns from the customers' behaviour up to the cutoff and
    whether they ordered in the following months, then scores every
    customer with their behaviour up to the latest order in the data.
    """
    known = behaviour_then_and_now(shop, months)
    model = churn_pipeline().fit(churn_training_set(shop, months, known))
    scored = model.transform(known.select("id_cliente", "status", "now.*"))
    return scored.select(F.col("id_cliente").alias("customer_id"), F.col("status"),
                         *[F.col(c) for c in FEATURES],
                         vector_to_array("probability")[1].alias("churn_probability"),
                         (F.col("prediction") == 1.0).alias("predicted_churn"))


def monthly_units(shop: Shop) -> DataFrame:
    """Units per product and order month over distinct lines of non-cancelled orders."""
    ords = (common.orders_in(shop, exclude=[STATUS_CANCELLED], cols=("id_pedido", "dt_pedido"))
            .where(F.col("dt_pedido").isNotNull())
            .select(F.col("id_pedido").alias("pedido_id"), month_of("dt_pedido").alias("month")))
    return (common.lines(shop, ("id_item", "pedido_id", "produto_id", "quantidade")).join(ords, "pedido_id")
            .groupBy("produto_id", "month").agg(F.sum("quantidade").cast("bigint").alias("units")))


def demand_forecast(shop: Shop, window: int = 12, last_month: Column | None = None) -> DataFrame:
    """Next month's units per product: the monthly mean over ``window`` months, with the trend beside it.

    Monthly sales of one product are too few for a trend to beat the mean, so
    the trend only informs. Every product ever sold has a row, with zeros if
    it had no sale in the window.

    Months are numbered 0..window-1 ending at ``last_month`` (default: the
    latest order month). With zeros for months without sales, the trend's
    sums Σy and Σxy only need the months that had sales, while n, Σx and Σx²
    are constants, so the fit is one aggregate per product.
    """
    units = monthly_units(shop)
    last = last_month if last_month is not None else units.select(F.max("month")).scalar()
    x = (F.year(F.col("month")) * 12 + F.month(F.col("month"))) - (F.year(last) * 12 + F.month(last)) + (window - 1)
    recent = units.withColumn("x", x).where(F.col("x") < window)
    recent = recent.withColumn("units", F.when(F.col("x") >= 0, F.col("units")).otherwise(0))
    n = float(window)
    sx = sum(range(window))
    sxx = sum(i * i for i in range(window))
    per = recent.groupBy("produto_id").agg(
        F.sum("units").cast("double").alias("sy"), F.sum(F.col("x") * F.col("units")).cast("double").alias("sxy"),
        F.sum(F.when(F.col("x") == window - 1, F.col("units")).otherwise(0)).alias("units_last_month"),
        F.sum(F.when(F.col("x") >= window - 3, F.col("units")).otherwise(0)).alias("_u3"))
    denom = n * sxx - sx * sx
    slope = (F.lit(n) * F.col("sxy") - F.lit(float(sx)) * F.col("sy")) / F.lit(float(denom))
    mean = F.greatest(F.col("sy") / F.lit(n), F.lit(0.0))
    return per.select(F.col("produto_id").alias("product_id"), F.add_months(last, 1).alias("forecast_month"),
                      F.col("units_last_month").cast("bigint").alias("units_last_month"),
                      F.round(F.col("_u3") / 3.0, 2).alias("mean_3m"),
                      F.round(slope, 4).alias("trend_per_month"), F.round(mean, 2).alias("forecast_units"))

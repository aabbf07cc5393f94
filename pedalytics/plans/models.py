"""Learned and forecast views: customer spend clusters, store sales
forecasts and a work-order cost-overrun classifier.

Features are built with DataFrame aggregations; fitting uses Spark ML,
whose estimators run as distributed passes over the feature table (each
k-means or logistic-regression iteration is one map-reduce over all rows).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window, functions as F

from pedalytics.functions.periods import days_between, quarter_index
from pedalytics.operators.lineage import checkpointed
from pedalytics.operators.versions import current_orders, routing_steps
from pedalytics.plans.common import customer_stores, in_store, not_excluded
from pedalytics.sources.tables import Tables, report

# Names of the spend segments, from the lowest to the highest mean spend.
SEGMENT_NAMES = ("Dormant", "Occasional", "Regular", "Top spender")


def customer_rfm(tables: Tables) -> DataFrame:
    """Recency (days before the day after the last order in the data), frequency and spend per customer."""
    orders = current_orders(tables).filter(not_excluded())
    per_customer = checkpointed(orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("sub_total"), F.lit(0)).cast("decimal(29,4)").alias("monetary"),
    ))
    as_of = per_customer.agg(F.date_add(F.max("last_order_date").cast("date"), 1)).scalar()
    return per_customer.withColumn("recency_days", F.datediff(as_of, F.col("last_order_date").cast("date")))


# Quantile cut points of the 1-5 scores (quintiles).
SCORE_CUTS = (0.2, 0.4, 0.6, 0.8)


def _score(value, cuts, higher_is_better: bool = True):
    """1-5 score of ``value`` against four ascending cut points."""
    below = sum(F.when(value > cuts[i], 1).otherwise(0) for i in range(len(SCORE_CUTS)))
    score = below + 1
    return (score if higher_is_better else F.lit(len(SCORE_CUTS) + 2) - score).cast("int")


@report
def customer_rfm_scores(tables: Tables, accuracy: int = 10_000) -> DataFrame:
    """Recency, frequency and spend per customer with 1-5 quintile scores and a combined RFM code.

    Quintile cut points come from approximate percentiles (mergeable
    Greenwald-Khanna sketches, rank error at most n / ``accuracy``), so no
    global sort or unpartitioned ranking window is needed. Recent, frequent
    and high-spending customers score 5.
    """
    rfm = customer_rfm(tables)
    cuts = rfm.agg(
        F.percentile_approx("recency_days", list(SCORE_CUTS), accuracy).alias("r"),
        F.percentile_approx("frequency", list(SCORE_CUTS), accuracy).alias("f"),
        F.percentile_approx("monetary", list(SCORE_CUTS), accuracy).alias("m"),
    )
    r_cuts, f_cuts, m_cuts = (cuts.select(c).scalar() for c in ("r", "f", "m"))
    scored = rfm.select(
        "customer_id", "recency_days", "frequency", "monetary",
        _score(F.col("recency_days"), r_cuts, higher_is_better=False).alias("r_score"),
        _score(F.col("frequency"), f_cuts).alias("f_score"),
        _score(F.col("monetary"), m_cuts).alias("m_score"),
    )
    return scored.withColumn(
        "rfm_code", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


@report
def customer_spend_clusters(tables: Tables, k: int = len(SEGMENT_NAMES), seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster customers on log-scaled, standardized recency, frequency and spend (k-means).

    Clusters are numbered 0..k-1 by ascending mean spend and, for the
    default ``k``, named from :data:`SEGMENT_NAMES`.
    """
    rfm = customer_rfm(tables)
    features = rfm.select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.log1p(F.col("recency_days").cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("m"),
    ).persist()  # shared by the scaler pass and every k-means iteration; released after fitting
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="raw_cluster"),
    ])
    model = pipeline.fit(features)
    features.unpersist()
    assigned = model.transform(features)
    ranks = assigned.groupBy("raw_cluster").agg(F.avg("m").alias("_mean_m"))
    ranks = ranks.withColumn("cluster", (F.row_number().over(Window.orderBy("_mean_m", "raw_cluster")) - 1).cast("int"))
    names = F.array(*[F.lit(n) for n in SEGMENT_NAMES]) if k == len(SEGMENT_NAMES) else None
    out = assigned.join(F.broadcast(ranks.select("raw_cluster", "cluster")), "raw_cluster")
    segment = names[F.col("cluster")] if names is not None else F.concat(F.lit("Cluster "), F.col("cluster").cast("string"))
    return out.select("customer_id", "recency_days", "frequency", "monetary", "cluster", segment.alias("segment"))


def store_quarterly_sales(tables: Tables) -> DataFrame:
    """In-store sales per store and quarter, zero-filled from the store's first quarter to the last quarter in the data."""
    orders = current_orders(tables).filter(in_store() & not_excluded(keep_null=False))
    per_customer = orders.groupBy(
        "customer_id", quarter_index(F.year("order_date"), F.quarter("order_date")).alias("qi")
    ).agg(F.sum("total_due").alias("sales"))
    per_customer = checkpointed(per_customer)
    per_store = (
        per_customer.join(customer_stores(tables), "customer_id")
        .groupBy("store_id", "qi")
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    )
    last_qi = per_customer.agg(F.max("qi")).scalar()
    spans = per_store.groupBy("store_id").agg(F.min("qi").alias("first_qi"))
    grid = spans.select("store_id", F.explode(F.sequence("first_qi", last_qi)).alias("qi"))
    return grid.join(per_store, ["store_id", "qi"], "left").withColumn("sales", F.coalesce("sales", F.lit(0)).cast("double"))


@report
def store_sales_forecast(tables: Tables) -> DataFrame:
    """Next quarter's in-store sales per store from a least-squares trend over its quarterly history.

    Quarters without orders count as zero between a store's first quarter
    and the last quarter in the data. With a single quarter of history
    the forecast is that quarter's sales; forecasts are floored at zero.
    """
    history = checkpointed(store_quarterly_sales(tables))
    target = history.agg(F.max("qi") + 1).scalar()
    fit = history.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("history_quarters"),
        F.avg("sales").alias("mean_quarter_sales"),
        F.max_by("sales", "qi").alias("last_quarter_sales"),
        F.regr_slope("sales", "qi").alias("trend_per_quarter"),
        F.regr_intercept("sales", "qi").alias("_intercept"),
    )
    trend = F.col("_intercept") + F.col("trend_per_quarter") * target
    forecast = F.when(F.col("history_quarters") >= 2, trend).otherwise(F.col("mean_quarter_sales"))
    names = customer_stores(tables).select("store_id", "store_name").distinct()
    return fit.join(names, "store_id", "left").select(
        "store_id", "store_name", "history_quarters", "last_quarter_sales", "mean_quarter_sales",
        F.coalesce("trend_per_quarter", F.lit(0.0)).alias("trend_per_quarter"),
        F.floor(target / 4).cast("int").alias("forecast_year"),
        (target % 4 + 1).cast("int").alias("forecast_quarter"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_sales"),
    )


OVERRUN_FEATURES = [
    "order_qty", "steps", "locations", "planned_total", "hours_total", "scheduled_days",
    "start_month", "standard_cost", "list_price", "days_to_manufacture",
]


def work_order_features(tables: Tables) -> DataFrame:
    """One row per work order with steps: features, closed flag and overrun label (closed orders only)."""
    steps = routing_steps(tables, "location_id", "planned_cost", "actual_cost", "actual_resource_hrs")
    per_order = steps.groupBy("work_order_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_distinct("location_id").alias("locations"),
        F.sum("planned_cost").cast("double").alias("planned_total"),
        F.sum("actual_resource_hrs").cast("double").alias("hours_total"),
        F.sum(F.when(F.col("actual_cost").isNotNull(), F.col("actual_cost") - F.col("planned_cost"))).alias("_over"),
    )
    orders = tables["work_order"].select("work_order_id", "product_id", "order_qty", "start_date", "due_date", "end_date")
    products = tables["product"].select(
        "product_id", F.col("standard_cost").cast("double").alias("standard_cost"),
        F.col("list_price").cast("double").alias("list_price"), "days_to_manufacture",
    )
    joined = per_order.join(orders, "work_order_id").join(products, "product_id", "left")
    return joined.select(
        "work_order_id", "product_id",
        F.col("order_qty").cast("double").alias("order_qty"),
        F.col("steps").cast("double").alias("steps"),
        F.col("locations").cast("double").alias("locations"),
        F.coalesce("planned_total", F.lit(0.0)).alias("planned_total"),
        F.coalesce("hours_total", F.lit(0.0)).alias("hours_total"),
        days_between("start_date", "due_date").cast("double").alias("scheduled_days"),
        F.month("start_date").cast("double").alias("start_month"),
        F.coalesce("standard_cost", F.lit(0.0)).alias("standard_cost"),
        F.coalesce("list_price", F.lit(0.0)).alias("list_price"),
        F.coalesce(F.col("days_to_manufacture").cast("double"), F.lit(0.0)).alias("days_to_manufacture"),
        F.col("end_date").isNotNull().alias("closed"),
        F.when(F.col("end_date").isNotNull(), (F.coalesce("_over", F.lit(0)) > 0).cast("double")).alias("label"),
    )


def _overrun_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=OVERRUN_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def evaluate_overrun_model(features: DataFrame, seed: int = 11, test_fraction: float = 0.2) -> tuple[float, float]:
    """Held-out area under the ROC curve and accuracy of the overrun classifier on closed orders."""
    labeled = features.filter(F.col("closed"))
    train, test = labeled.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    scored = _overrun_pipeline().fit(train).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return auc, accuracy


@report
def work_order_overrun_model(tables: Tables) -> DataFrame:
    """Train on all closed work orders, then score open ones with their overrun probability."""
    features = work_order_features(tables).persist()  # shared by the scaler pass and every solver iteration
    model = _overrun_pipeline().fit(features.filter(F.col("closed")))
    features.unpersist()
    scored = model.transform(features.filter(~F.col("closed")))
    return scored.select(
        "work_order_id", "product_id",
        vector_to_array("probability")[1].alias("overrun_probability"),
        (F.col("prediction") == 1.0).alias("predicted_overrun"),
    )

import numpy as np
from pyspark.sql import functions as F

from pedalytics.plans import customers, models, stores
from pedalytics.sources import Tables


def test_spend_clusters_cover_customers_and_rank_by_spend(spark, sf001):
    t = Tables(spark, sf001)
    clusters = models.customer_spend_clusters(t)
    summary = customers.customer_lifetime_summary(t)
    assert clusters.count() == summary.count()
    assert clusters.select("customer_id").distinct().count() == clusters.count()
    means = clusters.groupBy("cluster").agg(F.avg(F.log1p(F.col("monetary").cast("double"))).alias("m")).orderBy("cluster").collect()
    assert [r["cluster"] for r in means] == list(range(len(models.SEGMENT_NAMES)))
    values = [r["m"] for r in means]
    assert values == sorted(values)


def test_forecast_is_least_squares_trend(spark, sf001):
    t = Tables(spark, sf001)
    history = models.store_quarterly_sales(t).toPandas()
    target = history["qi"].max() + 1
    got = {r["store_id"]: r for r in models.store_sales_forecast(t).collect()}
    assert set(got) == set(history["store_id"])
    for store_id, g in history.groupby("store_id"):
        if len(g) >= 2:
            slope, intercept = np.polyfit(g["qi"].astype(float), g["sales"].astype(float), 1)
            expected = max(intercept + slope * target, 0.0)
        else:
            expected = max(float(g["sales"].iloc[0]), 0.0)
        assert abs(got[store_id]["forecast_sales"] - expected) <= 1e-6 * max(1.0, abs(expected))


def test_quarterly_history_adds_up_to_yearly_sales(spark, sf001):
    t = Tables(spark, sf001)
    hist = models.store_quarterly_sales(t).groupBy("store_id").agg(F.sum("sales").alias("s"))
    yearly = stores.store_sales_by_year(t).groupBy("store_id").agg(F.sum("sales").cast("double").alias("s"))
    a = {r[0]: r[1] for r in hist.collect()}
    b = {r[0]: r[1] for r in yearly.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-4 for k in a)


def test_overrun_model_beats_chance_on_held_out_orders(spark, sf001):
    t = Tables(spark, sf001)
    auc, accuracy = models.evaluate_overrun_model(models.work_order_features(t))
    assert auc > 0.55
    assert 0.0 <= accuracy <= 1.0
    scored = models.work_order_overrun_model(t)
    open_with_steps = models.work_order_features(t).filter(~F.col("closed")).count()
    assert scored.count() == open_with_steps
    assert scored.filter((F.col("overrun_probability") < 0) | (F.col("overrun_probability") > 1)).count() == 0


def test_rfm_scores_follow_quintiles(spark, sf001):
    t = Tables(spark, sf001)
    scores = models.customer_rfm_scores(t).toPandas()
    assert len(scores) == customers.customer_lifetime_summary(t).count()
    for col, score, higher in [("frequency", "f_score", True), ("monetary", "m_score", True), ("recency_days", "r_score", False)]:
        values = scores[col].astype(float)
        cuts = np.quantile(values, [0.2, 0.4, 0.6, 0.8], method="inverted_cdf")
        expected = 1 + sum((values > c).astype(int) for c in cuts)
        if not higher:
            expected = 6 - expected
        assert (scores[score] == expected).all()
    assert set(scores["rfm_code"].str.len()) == {3}

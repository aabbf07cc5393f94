import os
import tempfile
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pedalytics.plans import history, production, stores
from pedalytics.streaming import jobs
from tests.conftest import assert_same_rows, spark_rows


def _split_extract(src_dir, name, dst_root, parts, upto=None):
    """Copy one extract into a folder of ``parts`` files in arrival order (optionally only the first ``upto``)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    now = time.time() - 1000
    for i in range(parts if upto is None else upto):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
            os.utime(path, (now + i, now + i))
    return folder


def _static_copy(src_dir, dst_root, names):
    for name in names:
        os.symlink(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst_root, f"{name}.parquet"))


def test_current_orders_stream_matches_batch(spark, sf0001):
    got = jobs.streaming_current_orders(spark, sf0001)
    assert_same_rows(spark_rows(got), spark_rows(history.current_orders(spark, sf0001)))


def test_current_orders_resume_in_pieces(spark, sf001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    _split_extract(sf001, "order_header", src, 4, upto=2)
    jobs.run_until_done(jobs.start_current_orders(spark, src, work, max_files_per_trigger=1))
    _split_extract(sf001, "order_header", src, 4)
    jobs.run_until_done(jobs.start_current_orders(spark, src, work, max_files_per_trigger=1))
    # a re-run over the same input changes nothing
    jobs.run_until_done(jobs.start_current_orders(spark, src, work, max_files_per_trigger=1))
    got = history.stored_current_orders(spark, f"{work}/current_orders")
    assert_same_rows(spark_rows(got), spark_rows(history.current_orders(spark, sf001)))


def test_store_sales_stream_with_restart(spark, sf001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    _static_copy(sf001, src, ["sales_customer", "retail_store"])
    _split_extract(sf001, "order_header", src, 3, upto=1)
    jobs.run_until_done(jobs.start_store_sales(spark, src, work, max_files_per_trigger=1))
    _split_extract(sf001, "order_header", src, 3)
    jobs.run_until_done(jobs.start_store_sales(spark, src, work, max_files_per_trigger=1))
    got = jobs.read_store_sales(spark, src, work)
    assert_same_rows(spark_rows(got), spark_rows(stores.store_sales_by_year(spark, sf001)))


def test_web_segments_stream_matches_batch(spark, sf001):
    from pedalytics.plans import customers

    src = tempfile.mkdtemp(prefix="stream-src-")
    _static_copy(sf001, src, ["sales_customer", "person"])
    _split_extract(sf001, "order_header", src, 4, upto=3)
    work = tempfile.mkdtemp(prefix="stream-work-")
    jobs.run_until_done(jobs.start_web_segments(spark, src, work, max_files_per_trigger=1))
    _split_extract(sf001, "order_header", src, 4)
    jobs.run_until_done(jobs.start_web_segments(spark, src, work, max_files_per_trigger=1))
    got = jobs.read_web_tiers(spark, work)
    assert_same_rows(spark_rows(got), spark_rows(customers.web_customer_tiers_by_quarter(spark, sf001)))


def test_scrap_losses_stream_matches_batch(spark, sf001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    _static_copy(sf001, src, ["product"])
    _split_extract(sf001, "work_order", src, 4, upto=2)
    work = tempfile.mkdtemp(prefix="stream-work-")
    jobs.run_until_done(jobs.start_scrap_losses(spark, src, work, max_files_per_trigger=1))
    _split_extract(sf001, "work_order", src, 4)
    jobs.run_until_done(jobs.start_scrap_losses(spark, src, work, max_files_per_trigger=1))
    got = jobs.read_scrap_losses(spark, work)
    assert_same_rows(spark_rows(got), spark_rows(production.scrap_losses_by_reason_year(spark, sf001)))


def test_line_dedup_stream_writes_each_line_once(spark, sf001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    _split_extract(sf001, "order_detail", src, 4, upto=2)
    jobs.run_until_done(jobs.start_line_dedup(spark, src, work, max_files_per_trigger=1))
    _split_extract(sf001, "order_detail", src, 4)
    jobs.run_until_done(jobs.start_line_dedup(spark, src, work, max_files_per_trigger=1))
    got = spark.read.parquet(f"{work}/lines")
    expected = spark.read.parquet(os.path.join(sf001, "order_detail.parquet")).distinct()
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_routing_hours_stream_matches_batch(spark, sf001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    _split_extract(sf001, "work_order_routing", src, 4, upto=2)
    work = tempfile.mkdtemp(prefix="stream-work-")
    jobs.run_until_done(jobs.start_routing_hours(spark, src, work, max_files_per_trigger=1))
    _split_extract(sf001, "work_order_routing", src, 4)
    jobs.run_until_done(jobs.start_routing_hours(spark, src, work, max_files_per_trigger=1))
    got = jobs.read_location_hours(spark, work)
    assert_same_rows(spark_rows(got), spark_rows(production.location_monthly_hours(spark, sf001)))


def test_daily_territory_sales_match_latest_revisions_of_closed_days(spark, sf001):
    import datetime as dt

    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.streaming_daily_territory_sales(spark, sf001).collect()}
    current = history.current_orders(spark, sf001)
    kept = F.col("status").isNull() | ~F.col("status").isin(4, 6)
    expected = {
        (r[0], r[1]): (r[2], r[3])
        for r in current.groupBy("territory_id", F.col("order_date").cast("date").cast("timestamp_ntz").alias("day"))
        .agg(F.count(F.when(kept, 1)), F.sum(F.when(kept, F.col("total_due"))).cast("decimal(29,4)"))
        .collect()
    }
    watermark = current.agg(F.max("order_date")).first()[0] - dt.timedelta(days=30)
    assert got
    for key, value in got.items():
        assert expected[key] == value
    closed = {k for k in expected if k[1] + dt.timedelta(days=1) < watermark}
    assert closed <= set(got)


def test_daily_territory_sales_ignore_session_time_zone(spark, sf0001):
    utc = sorted(map(str, jobs.streaming_daily_territory_sales(spark, sf0001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(map(str, jobs.streaming_daily_territory_sales(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other and utc


def test_store_and_web_streams_on_odd_rows_in_pieces(spark, odd_dir):
    from pedalytics.plans import customers

    src = tempfile.mkdtemp(prefix="stream-src-")
    _static_copy(odd_dir, src, ["sales_customer", "retail_store", "person"])
    _split_extract(odd_dir, "order_header", src, 5)
    store_work = tempfile.mkdtemp(prefix="stream-work-")
    web_work = tempfile.mkdtemp(prefix="stream-work-")
    jobs.run_until_done(jobs.start_store_sales(spark, src, store_work, max_files_per_trigger=2))
    jobs.run_until_done(jobs.start_web_segments(spark, src, web_work, max_files_per_trigger=2))
    assert_same_rows(spark_rows(jobs.read_store_sales(spark, src, store_work)), spark_rows(stores.store_sales_by_year(spark, odd_dir)))
    assert_same_rows(spark_rows(jobs.read_web_tiers(spark, web_work)), spark_rows(customers.web_customer_tiers_by_quarter(spark, odd_dir)))


def test_replayed_routing_batches_count_once(spark, monkeypatch):
    import datetime as dt
    from decimal import Decimal as D

    import pytest

    month = dt.datetime(2013, 1, 1)
    schema = "work_order_id long, operation_sequence int, location_id long, month timestamp_ntz, actual_resource_hrs decimal(19,4)"
    steps = lambda *rows: spark.createDataFrame([(order, step, 7, month, D(hours)) for order, step, hours in rows], schema)
    work = tempfile.mkdtemp(prefix="stream-work-")
    state = lambda: [tuple(r) for r in jobs.read_location_hours(spark, work).collect()]

    first, second = steps((1, 1, "2"), (1, 2, "3"), (2, 1, "4")), steps((1, 3, "1"), (3, 1, "5"))
    jobs.add_routing_steps(first, 0, work)
    assert state() == [(7, month, 3, 2, D("9"))]

    append, calls = jobs.append_new, []

    def fail_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("made-up failure for the test")
        append(*args)

    monkeypatch.setattr(jobs, "append_new", fail_second)
    with pytest.raises(RuntimeError):  # the steps are stored, what they add is not
        jobs.add_routing_steps(second, 1, work)
    for _ in range(2):
        jobs.add_routing_steps(second, 1, work)
        assert state() == [(7, month, 5, 3, D("15"))]

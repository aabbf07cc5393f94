from pedalytics.llm.batches import BATCH_ROWS, in_small_batches


def test_batches_are_lowered_but_never_raised(spark):
    docs = spark.range(3)
    before = spark.conf.get(BATCH_ROWS)
    try:
        for now, after in (("10000", "1000"), ("0", "1000"), ("50", "50")):  # 0 stands for no limit
            spark.conf.set(BATCH_ROWS, now)
            assert in_small_batches(docs) is docs
            assert spark.conf.get(BATCH_ROWS) == after
    finally:
        spark.conf.set(BATCH_ROWS, before)

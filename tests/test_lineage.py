import glob
import os

from pedalytics.operators.lineage import checkpointed
from pedalytics.session import checkpoint_root


def test_intermediates_go_under_the_session_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())
    df = checkpointed(spark.createDataFrame([(1, "x")], "k long, v string"), "lineage_test")
    assert sorted(map(tuple, df.collect())) == [(1, "x")]
    assert glob.glob(os.path.join(root.replace("file:", ""), "pedalytics", "intermediate", "lineage_test", "*"))

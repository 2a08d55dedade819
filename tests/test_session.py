"""What cutting a plan's lineage leaves behind."""

import os
import tempfile
import time
from glob import glob

from pyspark.sql import functions as F

from flowlens.session import materialize


def shuffle_files(spark):
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
    return set(glob(f"{folder}/**/blockmgr-*/*/shuffle_*.data", recursive=True))


def test_a_checkpoint_leaves_no_shuffle_files(spark):
    groups = lambda: spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
    before = shuffle_files(spark)
    groups().collect()
    assert shuffle_files(spark) - before  # a plain query keeps them
    before = shuffle_files(spark)
    pinned = materialize(groups(), keep_in_memory=False)
    for _ in range(50):  # they go in the background
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert pinned.count() == 100

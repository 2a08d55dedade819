"""Splits and samples driven by a salted hash of each row's key.

The draw of a row depends only on its key and the salt, so a split or sample
is the same on every rerun, every cluster size and after any repartitioning,
and a task retried after an executor loss redraws exactly the same rows.  The
"seed free" variants take a fresh random salt: rows are still drawn
independently, but each call gives a different split.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.hashing import sample_salt, split_salt, unit_hash


def fresh_seed() -> int:
    return random.SystemRandom().randrange(1, 2**31)


def hash_split(df: DataFrame, key: str, seed: int = 42, train_fraction: float = 0.7,
               salt: str | None = None) -> DataFrame:
    """Add ``u`` and ``is_train`` (``u < train_fraction``)."""
    u = unit_hash(key, salt if salt is not None else split_salt(seed))
    return df.withColumn("u", u).withColumn("is_train", F.col("u") < F.lit(train_fraction))


def random_split(df: DataFrame, key: str, train_fraction: float = 0.7) -> DataFrame:
    """Add ``is_train`` drawn independently per row with a fresh random salt."""
    salt = f"random-split:{fresh_seed()}:"
    return df.withColumn("is_train", unit_hash(key, salt) < F.lit(train_fraction))


def hash_sample(df: DataFrame, key: str, fraction: float = 0.05, seed: int = 42,
                salt: str | None = None) -> DataFrame:
    """Rows with ``v = u(key, salt) < fraction``; ``v`` is kept."""
    v = unit_hash(key, salt if salt is not None else sample_salt(seed))
    return df.withColumn("v", v).where(F.col("v") < F.lit(fraction))


def random_sample(df: DataFrame, key: str, fraction: float = 0.05) -> DataFrame:
    """Bernoulli sample without replacement with a fresh random salt."""
    salt = f"random-sample:{fresh_seed()}:"
    return df.where(unit_hash(key, salt) < F.lit(fraction))

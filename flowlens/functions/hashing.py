"""Reproducible per-row randomness from a salted hash of a key.

``u(key, salt)`` is the first 8 hex digits of ``md5(salt || decimal(key))`` read
as an unsigned 32-bit integer and divided by 2^32, so it lies in [0, 1).  It
depends only on the key and the salt, never on partitioning, file order or task
retries, which makes splits and samples stable across reruns and cluster sizes.
Different salts give independent draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(key: Column | str, salt: str) -> Column:
    """u(key, salt) in [0, 1) as described in the module docstring."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), key_col.cast("string")))
    as_int = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return as_int / F.lit(TWO_POW_32)


def split_salt(seed: int) -> str:
    """Salt of the training/test split for ``seed``."""
    return f"split:{seed}:"


def sample_salt(seed: int) -> str:
    """Salt of the assignment sample for ``seed``."""
    return f"sample:{seed}:"


def kmeans_salt(seed: int) -> str:
    """Salt that orders rows when picking k-means starting centres."""
    return f"kmeans:{seed}:"

"""Stable train / held-out assignment.

A row is held out when the first 8 hex digits of ``md5('<seed>:' || key)``,
read as an integer, modulo 100 are at least ``train_percent``. The rule
depends only on the key, so it does not change with partitioning, row order
or reruns, and repeated keys always land in the same part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def hash_bucket(key: Column, seed: int = 1234, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 of ``key`` under the md5 rule."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets


def split_of(key: Column, seed: int = 1234, train_percent: int = 80) -> Column:
    """``'train'`` or ``'test'`` for each key."""
    return F.when(hash_bucket(key, seed) >= train_percent, F.lit(TEST)).otherwise(F.lit(TRAIN))

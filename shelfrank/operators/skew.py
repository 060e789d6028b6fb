"""Data skew handling: salt hot keys so that no task receives a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import long_array
from shelfrank.runtime import fits_broadcast, shuffle_partitions

SAMPLE_FRACTION = 0.02
# A key with fewer sampled rows than this is too small to cause a straggler task.
MIN_HOT_KEY_SAMPLES = 20
# Each salt bucket holds at most this fraction of an average task's rows, so the load balances across tasks.
SALT_BUCKET_TASK_SHARE = 0.125


def estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets for each row's key: 1 unless a sample of `df` shows that the key is hot.

    Only a bounded number of keys can exceed a fixed share of the rows, so the amount of data collected to the
    driver depends only on the number of tasks.
    """
    total_buckets = math.ceil(
        shuffle_partitions(df.sparkSession) / SALT_BUCKET_TASK_SHARE
    )
    key_hash = F.xxhash64(*keys)
    counts_df = (
        df.select(key_hash.alias("digest"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("digest")
        .count()
    )
    bucket_size = F.greatest(
        counts_df.agg(F.sum("count")).scalar() / total_buckets,
        F.lit(MIN_HOT_KEY_SAMPLES),
    )
    hot_keys_df = counts_df.select(
        "digest", F.ceil(F.col("count") / bucket_size).alias("pieces")
    ).filter(F.col("pieces") > 1)
    # Spark map lookups are linear scans, so put the most frequent keys first.
    hot_keys = dict(sorted(hot_keys_df.collect(), key=lambda row: -row.pieces))
    if not hot_keys:
        return F.lit(1)
    buckets_by_hash = F.map_from_arrays(
        long_array(hot_keys), long_array(hot_keys.values())
    )
    return F.when(key_hash.isin(*hot_keys), buckets_by_hash[key_hash]).otherwise(1)


def lookup(
    facts: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a null-safe inner or left join of `facts` to `details`, which must have at most a few rows per key.

    If either side is under Spark's broadcast threshold, this is a plain join. Otherwise the rows of each hot key
    are salted by their `spread_by` columns, and `details` rows are replicated only for those keys. Hot keys are
    detected by sampling `facts`; pass `keys_like` to sample a DataFrame that is cheaper to read instead.
    """
    join_keys = list(keys)
    if not (fits_broadcast(details) or fits_broadcast(facts)):
        num_buckets = estimate_salt_buckets(
            facts if keys_like is None else keys_like, keys
        )
        facts = facts.withColumn("salt", F.pmod(F.xxhash64(*spread_by), num_buckets))
        details = details.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        join_keys.append("salt")

    key_aliases = {key: f"detail_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return facts.join(
        details.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop("salt", *key_aliases.values())

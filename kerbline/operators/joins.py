"""Skew-tolerant joins and duplicate key checks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from kerbline.functions.text import quoted
from kerbline.operators.execution import materialise, get_shuffle_partitions

# Eight keys per 64-bit word gives the Bloom filter a false positive rate of about 1 in 30.
_KEYS_PER_FILTER_WORD = 8
_MAX_FILTER_WORDS = 2**21


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large table to a lookup table derived from a large dataset.

    Spark cannot estimate the size of such a lookup, so it would shuffle ``rows`` even for a handful of keys, and it
    does not split skewed partitions in a join that directly follows an aggregate. Materialising the lookup first
    solves both: it is broadcast if its files are under ``spark.sql.autoBroadcastJoinThreshold``, and
    otherwise uses a shuffle join whose skewed partitions adaptive query execution (AQE) can split.
    """
    return rows.join(materialise(lookup), list(keys), how)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe inner or left join, spreading each hot key's rows across buckets by the ``salt`` column.

    A key gets one salt bucket per partition's worth of rows, and its lookup rows are replicated to each bucket. Unlike
    AQE, this also splits keys whose rows are small in bytes but expensive once joined. ``sizes`` optionally supplies a
    precomputed ``row_count`` per key. The inputs are read more than once, so they should be materialised.
    """
    if sizes is None:
        sizes = rows.groupBy(key).agg(count("*").alias("row_count"))
    total_rows, max_key_rows = (
        sizes.agg(F.sum("row_count"), F.max("row_count")).fillna(0).first()
    )
    bucket_size = math.ceil(total_rows / get_shuffle_partitions(rows.sparkSession))
    if max_key_rows <= bucket_size:
        return join_null_safe(rows, lookup, [key], how)

    # Each hot key exceeds the average partition size, so the broadcast has fewer keys than there are partitions.
    hot_keys = broadcast(
        sizes.select(key, ceil(col("row_count") / bucket_size).alias("_lanes")).filter(
            "_lanes > 1"
        )
    )
    extra_buckets = explode(sequence(lit(1), col("_lanes") - 1))
    replicas = materialise(
        join_null_safe(lookup, hot_keys, [key])
        .withColumn("_lane", extra_buckets)
        .drop("_lanes")
    )
    bucket = coalesce(pmod(xxhash64(salt), "_lanes"), lit(0))
    salted_rows = (
        join_null_safe(rows, hot_keys, [key], "left")
        .withColumn("_lane", bucket)
        .drop("_lanes")
    )
    salted_lookup = lookup.withColumn("_lane", lit(0)).unionByName(replicas)
    return join_null_safe(salted_rows, salted_lookup, [key, "_lane"], how).drop("_lane")


def join_group_summary(
    rows: DataFrame, summary: DataFrame, key: str, salt: str
) -> DataFrame:
    """Join rows to a per-group ``summary``, which must include ``row_count``. Unmatched groups are dropped."""
    summary = materialise(summary)
    return join_salted(rows, summary, key, salt, sizes=summary)


def _will_be_broadcast(lookup: DataFrame) -> bool:
    """Whether the planner's estimate of its size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold()


def join_skipping_null_keys(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Perform a left or anti join in which rows that cannot match, including null keys, bypass the shuffle.

    A broadcastable lookup is joined in a single pass. Otherwise a Bloom filter on its keys selects candidate rows,
    and only those are joined. The filter size is capped: a larger lookup causes more false positives but gives the
    same result. This path reads both inputs more than once, so they should be scans of materialised tables.
    """
    # This coalesce merges no partitions. It keeps the probe out of a wide projection's generated method,
    # which would otherwise exceed the JIT size limit.
    rows = rows.coalesce(2**31 - 1)
    if _will_be_broadcast(lookup):
        return rows.join(lookup, key, how)

    num_words = min(lookup.count() // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
    key_hash = f"xxhash64(string({quoted(key)}))"
    # The low 24 bits of the hash select four bits within a word; the remaining bits select the word.
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    word_index = when(
        isnotnull(key), expr(f"shiftrightunsigned({key_hash}, 24) % {num_words}")
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )

    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched = (
        probed.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )
    return candidates.join(lookup, key, how).unionByName(
        unmatched, allowMissingColumns=True
    )


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring rows with a null in any key column."""
    key_counts = (
        rows.select(*keys).dropna().groupBy(*keys).agg(count("*").alias("row_count"))
    )
    return key_counts.filter(col("row_count") > 1)


def count_versions_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the total (``row_count``) and distinct (``distinct_versions``) number of rows for each key."""
    versions = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    return versions.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_versions")
    )

"""Joins between a large, possibly skewed fact table and a lookup table with one row per key."""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from claimloom.functions.quoting import quote_identifier
from claimloom.workspace import materialize_and_aggregate

# Spark compares compressed file sizes with its broadcast threshold. This module estimates
# in-memory sizes, which may be this many times larger.
COMPRESSION_FACTOR = 4
MAX_BROADCAST_BYTES = 256 * 2**20
# Fraction of rows sampled to detect skewed keys. Affects load balancing, never the result.
HOT_KEY_SAMPLE = 0.01
# Salt buckets are hash-partitioned, so they must be small to keep the partitions balanced.
SALT_BUCKETS_PER_PARTITION = 8

_SALT = "_salt"


class Lookup:
    """A lookup table with one row per key, materialized and sized to choose a join strategy.

    Up to a size limit derived from `spark.sql.autoBroadcastJoinThreshold`, it is broadcast to avoid
    shuffling the fact table. Above the limit, both sides are shuffled and skewed keys are salted.
    """

    def __init__(
        self,
        df: DataFrame,
        on: Sequence[str],
        known_stats: tuple[int, int] | None = None,
    ):
        """Materialize `df` unless its `size_stats` result is supplied as `known_stats`."""
        self.on = list(on)
        self.rows, stats = (
            (df, known_stats)
            if known_stats
            else materialize_and_aggregate(df, size_stats(df))
        )
        self.row_count, size_bytes = stats
        self.is_small = size_bytes <= _broadcast_limit(df.sparkSession)

    def join(
        self, facts: DataFrame, how: str = "left", keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Join `facts` (the left side) to this table: `inner`, `left`, `semi` or `anti`.

        If `facts` is expensive to compute, pass `keys_from` to sample it for skewed keys instead.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.on, how)
        salt_buckets = find_skewed_keys(
            facts if keys_from is None else keys_from, self.on
        )
        return salted_join(facts, self.rows, self.on, how, salt_buckets)


def size_stats(df: DataFrame) -> Column:
    """Return an aggregate expression for the row count and estimated in-memory size in bytes."""
    return F.expr(f"struct(count(*), coalesce(sum({_row_size_sql(df.schema)}), 0))")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to a single-use `Lookup`."""
    return Lookup(lookup, on).join(facts, how)


def find_skewed_keys(facts: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each skewed key's hash to its number of salt buckets.

    A key is skewed if it fills over half an average shuffle partition, so there are fewer such keys
    than twice the number of shuffle partitions.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = (
        facts.select(*on)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .select(F.xxhash64(*on).alias("key"))
    )
    top_counts = dict(
        sampled.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .take(2 * num_partitions + 1)
    )
    sample_size = top_counts.pop(None, 0)
    loads = {
        key: row_count * num_partitions / sample_size
        for key, row_count in top_counts.items()
    }
    return {
        key: math.ceil(load * SALT_BUCKETS_PER_PARTITION)
        for key, load in loads.items()
        if load > 0.5
    }


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    salt_buckets: Mapping[int, int],
) -> DataFrame:
    """Join with the keys from `find_skewed_keys` salted, replicating their lookup rows per bucket.

    The salt is derived from a fact row's input partition ID, so duplicate rows are distributed too
    and a retried task assigns its rows to the same buckets.
    """
    if not salt_buckets:
        return facts.join(lookup, list(on), how)
    # Cast the join keys to the fact table's types so that both sides produce the same hash.
    fact_types = dict(facts.dtypes)
    key_hash_sql = f"xxhash64({', '.join(f'CAST({quote_identifier(name)} AS {fact_types[name]})' for name in on)})"
    skewed_hashes = ", ".join(f"{key_hash}L" for key_hash in salt_buckets)
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_buckets.items()
    )
    num_buckets = F.expr(
        f"if({key_hash_sql} IN ({skewed_hashes}), map({map_entries})[{key_hash_sql}], 1)"
    )
    salted_facts = facts.withColumn(_SALT, F.spark_partition_id() % num_buckets)
    replicated_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_facts.join(replicated_lookup, [*on, _SALT], how).drop(_SALT)


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL that estimates a row's in-memory size, which can be 100x its compressed size."""
    terms = [f"{16 * len(schema)}L"]
    for field in schema:
        name = prefix + quote_identifier(field.name)
        match field.dataType:
            case StringType() | BinaryType():
                terms.append(f"coalesce(octet_length({name}), 0)")
            case StructType():
                terms.append(_row_size_sql(field.dataType, f"{name}."))
            case ArrayType() | MapType():
                terms.append(f"coalesce(4L * octet_length(string({name})), 0)")
    return " + ".join(terms)


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold = int(number) * 1024 ** ["", *"kmgtp"].index(unit)
    return min(threshold * COMPRESSION_FACTOR, MAX_BROADCAST_BYTES)

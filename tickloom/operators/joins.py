"""Skew-resistant joins, and a Bloom prefilter that reduces the data shuffled by a join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES = 16 << 20
SIEVE_SLOTS = 1 << 22
_REPLICATION_FACTOR = 16


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bloom_prefilter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``keys`` occur in ``build_side``, plus possible false positives, without shuffling ``rows``.

    Uses a single-hash Bloom filter, so at most ``SIEVE_SLOTS`` bits are broadcast however large ``build_side`` is.
    Pass ``how="left_anti"`` to return the complement.
    """
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(SIEVE_SLOTS)).cast("int")
    word_index = F.shiftright(bit_index, 6)
    bit_offset = bit_index % 64
    index_column = unique_column_name(rows, "sieve_word")
    bits_column = unique_column_name(rows, "sieve_marks")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
    bitmap = build_side.groupBy(word_index.alias(index_column)).agg(
        F.bit_or(bit_mask).alias(bits_column)
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col(index_column)) & (F.bit_get(bits_column, bit_offset) == 1),
        how,
    )


def _is_broadcastable(table: DataFrame) -> bool:
    (size_bytes,) = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return (size_bytes or 0) <= BROADCAST_BYTES


def replicated_join(
    rows: DataFrame, table: DataFrame, key: str, spread: Column
) -> DataFrame:
    """Inner join ``rows`` to a much smaller ``table``, scanning ``rows`` once.

    The table is broadcast if its size is at most ``BROADCAST_BYTES``. Otherwise it is replicated, and ``rows`` is
    Bloom-filtered and salted with the hash of ``spread`` to distribute each join key across the replicas.
    """
    if _is_broadcastable(table):
        return rows.join(F.broadcast(table), key)
    salt = unique_column_name(rows, "salt")
    # Spark's size estimate ignores the replication, so force a sort-merge join to prevent a broadcast.
    replicated = table.withColumn(
        salt, F.explode(F.sequence(F.lit(0), F.lit(_REPLICATION_FACTOR - 1)))
    ).hint("merge")
    salted = bloom_prefilter(rows, table, [key]).withColumn(
        salt, F.pmod(F.hash(spread), F.lit(_REPLICATION_FACTOR))
    )
    return salted.join(replicated, [key, salt]).drop(salt)


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread: Column, how: str = "inner"
) -> DataFrame:
    """Join to a ``table`` of any size with few rows per join key. The keys of ``rows`` are scanned twice.

    Salting with the hash of ``spread`` distributes each key across all partitions. Table rows are replicated only
    for the salt values that occur with their key.
    """
    salt = unique_column_name(rows, "salt")
    salted = rows.withColumn(
        salt, F.pmod(F.xxhash64(spread), F.lit(shuffle_partitions(rows.sparkSession)))
    )
    replicated = salted.select(key, salt).distinct().join(table, key)
    return salted.join(replicated, [key, salt], how).drop(salt)


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, spread: Column
) -> DataFrame:
    """Inner join to ``table``, using a broadcast join if it fits in ``BROADCAST_BYTES`` and a salted join otherwise."""
    if _is_broadcastable(table):
        return rows.join(F.broadcast(table), key)
    return salted_join(rows, table, key, spread)

"""Allocate exact block quotas to shards with a tree of multivariate hypergeometric draws, using DataFrame functions.

The root holds every source's quota and all shards. Each node samples a proportional share of its blocks without
replacement for half of its shards and assigns the remainder to the other half. This is equivalent to randomly
permuting all blocks and splitting them into equal shards, but operates only on counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import bind_once

_LEVELS_PER_STAGE = 6
# By Hoeffding's bound, a sample deviates from its mean by this multiple of sqrt(draws) with probability below 1e-21.
_MAX_STDDEVS = 5


def _uniform(*seeds: Column) -> Column:
    """Return a uniform value in the open interval (0, 1), determined only by ``seeds``."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2**52


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` among ``total`` items are picked in ``draws`` draws without replacement.

    Each outcome's probability is computed from the previous one, and the Gumbel-max trick selects an outcome using
    noise derived from ``seed``.
    """
    mean = draws * (successes / total)
    max_deviation = _MAX_STDDEVS * F.sqrt(F.least(successes, draws))
    low = F.greatest(F.lit(0), draws + successes - total, F.floor(mean - max_deviation))
    high = F.least(successes, draws, F.ceil(mean + max_deviation))

    def build_state(
        log_weight: Column, count: Column, best: Column | None = None
    ) -> Column:
        candidate = F.struct(
            (log_weight - F.log(-F.log(_uniform(seed, count)))).alias("score"),
            count.alias("count"),
        )
        return F.struct(
            log_weight.alias("log_weight"),
            (candidate if best is None else F.greatest(best, candidate)).alias("best"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        ratio = (
            (successes - count + 1)
            / count
            * (draws - count + 1)
            / (total - successes - draws + count)
        )
        return F.when(
            count > low,
            build_state(acc["log_weight"] + F.log(ratio), count, acc["best"]),
        ).otherwise(acc)

    return F.aggregate(
        F.sequence(low, high), build_state(F.lit(0.0), low), update_state
    )["best"]["count"]


def _sample_multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number drawn from each category in turn, conditional on the previous categories."""

    def build_state(
        remaining_total: Column, remaining_draws: Column, drawn: Column
    ) -> Column:
        return F.struct(
            remaining_total.alias("left"),
            remaining_draws.alias("wanted"),
            drawn.alias("drawn"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        sample = sample_hypergeometric(
            acc["left"], count, acc["wanted"], F.xxhash64(seed, F.size(acc["drawn"]))
        )
        return bind_once(
            sample,
            lambda n: build_state(
                acc["left"] - count, acc["wanted"] - n, F.array_append(acc["drawn"], n)
            ),
        )

    return F.aggregate(
        counts, build_state(total, draws, F.array().cast("array<bigint>")), update_state
    )["drawn"]


def _split_node(seed: int) -> Column:
    """Split a node into two children. The left child gets the start of each pool's slot range."""
    shard = F.col("shard")
    num_shards = F.col("shards")
    quotas = F.col("quotas")
    left_shards = F.shiftright(num_shards, 1)
    total = F.aggregate(
        quotas["quota"], F.lit(0).cast("bigint"), lambda acc, quota: acc + quota
    )
    left_total = F.call_function("div", total * left_shards, num_shards)

    def build_child(first_shard: Column, shard_count: Column, ranges: Column) -> Column:
        non_empty = F.filter(ranges, lambda entry: entry["quota"] > 0)
        return F.struct(
            first_shard.alias("shard"),
            shard_count.alias("shards"),
            non_empty.alias("quotas"),
        )

    def slice_range(entry: Column, offset: Column, quota: Column) -> Column:
        return F.struct(
            entry["pool"].alias("pool"),
            (entry["slot"] + offset).alias("slot"),
            quota.alias("quota"),
        )

    def build_children(drawn: Column) -> Column:
        left = F.zip_with(
            quotas, drawn, lambda entry, n: slice_range(entry, F.lit(0), n)
        )
        right = F.zip_with(
            quotas, drawn, lambda entry, n: slice_range(entry, n, entry["quota"] - n)
        )
        return F.array(
            build_child(shard, left_shards, left),
            build_child(shard + left_shards, num_shards - left_shards, right),
        )

    node_seed = F.xxhash64(F.lit(seed), shard, num_shards)
    return bind_once(
        _sample_multivariate_hypergeometric(
            quotas["quota"], total, left_total, node_seed
        ),
        build_children,
    )


def assign_slots_to_shards(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to every ``slot`` in ``[0, quota)`` for each ``pool`` of blocks.

    Shard sizes differ by at most one slot. Each tree node is a single row with one entry per pool.
    """
    entry = F.struct(
        "pool",
        F.lit(0).cast("bigint").alias("slot"),
        F.col("quota").cast("bigint").alias("quota"),
    )
    root = quotas.filter(F.col("quota") > 0).agg(
        F.sort_array(F.collect_list(entry)).alias("quotas")
    )
    nodes = root.withColumns({"shard": F.lit(0), "shards": F.lit(num_shards)})
    children = _split_node(seed)
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(children)).filter(F.size("quotas") > 0)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    slots = F.explode(F.sequence("slot", F.col("slot") + F.col("quota") - 1))
    return nodes.select("shard", F.inline("quotas")).select(
        "pool", slots.alias("slot"), "shard"
    )

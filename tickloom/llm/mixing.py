"""Mix data sources to target weights using only built-in DataFrame functions.

Each source's documents are hashed into blocks, and its target is converted to an exact block quota. A splitting tree
divides the quotas among the output shards, each shard takes a disjoint range of every source's permuted blocks, and
documents are shuffled within each shard. All randomness is hash-based, so reruns and task retries are deterministic.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.llm.frames import words
from tickloom.llm.splitting_tree import assign_slots_to_shards
from tickloom.operators.joins import lookup_join
from tickloom.operators.series import Series
from tickloom.sources.scratch import materialize

BUDGET = 1.5
MAX_EPOCHS = 2
WEIGHT_CYCLE = (5, 2, 1)
BLOCK_DOCS = 64
SHARD_SIZE, MIN_SHARDS = 500_000, 64
_BLOCKS_PER_RUN = 256
# Maximum quotas per tree node. With more sources than this, several are concatenated into one pooled quota.
_MAX_QUOTAS = 1_024
# Prime, so multiplying by it is a permutation modulo any smaller number.
_STRIDE = 2**31 - 1


def word_count() -> Column:
    """Return the standard document size measure: the number of words in ``text``, or 0 for null."""
    return F.size(words(F.col("text"))).cast("bigint")


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Compute the ``documents`` count and total ``source_size`` per ``source``. Null is its own source."""
    total = F.coalesce(F.sum(size), F.lit(0))
    return docs.groupBy("source").agg(
        F.count("*").alias("documents"), total.alias("source_size")
    )


def _with_source_number(sources: DataFrame) -> DataFrame:
    """Add a zero-based ``source_no`` in code point order, nulls last. Large inputs use a distributed sort."""
    single_series = materialize(sources.withColumn("series", F.lit(0)))
    numbered = Series.measure(
        single_series, "series", [F.asc_nulls_last("source")]
    ).numbered(single_series)
    return numbered.select(*sources.columns, (F.col("row_no") - 1).alias("source_no"))


def with_cycling_weights(
    sources: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign ``weight`` round-robin from ``cycle``, with sources in code point order and nulls last."""
    weight = F.lit([float(value) for value in cycle])[
        (F.col("source_no") % len(cycle)).cast("int")
    ]
    return _with_source_number(sources).withColumn("weight", weight).drop("source_no")


def with_targets(
    sources: DataFrame, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Add ``target`` to ``source_sizes`` output: each source's share, by ``weight``, of ``budget`` times total size.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight until all
    fit. A null, zero or negative weight gives a target of 0. Budget that no source can fill is left unallocated.
    """
    sources = materialize(sources)
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    # Water-filling: the target size per unit of weight increases as sources reach their caps.
    size_per_weight = 0.0
    while True:
        is_capped = cap <= weight * size_per_weight
        remaining = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_size_per_weight,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.withColumn("target", F.least(cap, weight * size_per_weight))
        size_per_weight = next_size_per_weight


def _plan_source_layout(sources: DataFrame, block_docs: int) -> DataFrame:
    """Compute each source's index, number of ``blocks``, full ``epochs`` and target remainder (``rest``)."""
    epochs = F.floor(F.col("target") / F.col("source_size"))
    return _with_source_number(sources.filter("target > 0 AND source_size > 0")).select(
        F.struct("source").alias("origin"),
        "source_no",
        F.ceil(F.col("documents") / block_docs).alias("blocks"),
        epochs.alias("epochs"),
        (F.col("target") - epochs * F.col("source_size")).alias("rest"),
        "target",
    )


def _with_block_hash(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``lot``, a hash of the document ID and size that determines the document's block.

    Rows of a skewed ID (including null) too large for one task are numbered by a distributed sort, and the row
    number salts the hash. Input order only breaks ties between identical rows, so the result stays deterministic.
    """
    hash_cols = ("row.doc_id", "size", F.lit(seed))
    keyed = docs.withColumn("id_hash", F.xxhash64("row.doc_id"))
    id_groups = Series.measure(
        keyed, "id_hash", ["origin", "size", "row_hash", "place"]
    )
    if id_groups.is_long is None:
        return docs.withColumn("lot", F.xxhash64(*hash_cols))
    tiebreakers = {
        "row_hash": F.xxhash64(F.to_json("row")),
        "place": F.monotonically_increasing_id(),
    }
    skewed = id_groups.numbered(
        materialize(keyed.filter(id_groups.is_long).withColumns(tiebreakers))
    )
    non_skewed = keyed.filter(~id_groups.is_long).select(
        *docs.columns, F.xxhash64(*hash_cols).alias("lot")
    )
    return non_skewed.union(
        skewed.select(*docs.columns, F.xxhash64(*hash_cols, "row_no"))
    )


def _preceding_size(window: WindowSpec) -> Column:
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        "size"
    )


def _compute_block_budgets(docs: DataFrame, layout: DataFrame) -> DataFrame:
    """Compute each block's ``allowance``: the source's target remainder minus the size of all preceding blocks.

    The prefix sum is computed within runs of blocks and then across runs, so no task processes all of a large source.
    """
    run = F.floor(F.col("block") / _BLOCKS_PER_RUN).alias("run")
    blocks = materialize(
        docs.groupBy("source_no", run, "block").agg(F.sum("size").alias("size"))
    )
    runs = (
        blocks.groupBy("source_no", "run")
        .agg(F.sum("size").alias("size"))
        .join(layout, "source_no")
    )
    remaining = F.col("rest") - _preceding_size(
        Window.partitionBy("source_no").orderBy("run")
    )
    run_budgets = runs.select(
        "source_no", "run", "blocks", "epochs", remaining.alias("rest")
    )
    block_budget = F.col("rest") - _preceding_size(
        Window.partitionBy("source_no", "run").orderBy("block")
    )
    joined = blocks.join(run_budgets, ["source_no", "run"])
    return materialize(
        joined.select(
            "source_no", "block", "blocks", "epochs", block_budget.alias("allowance")
        )
    )


def _assign_block_shards(block_budgets: DataFrame, shards: int, seed: int) -> DataFrame:
    """Return each sampled block's ``draws``: structs of epoch, shard and, for the partial epoch, allowance."""
    epoch = F.col("epoch")
    draws = (
        block_budgets.withColumn("epoch", F.explode(F.sequence(F.lit(0), "epochs")))
        .filter("epoch < epochs OR allowance > 0")
        .withColumn("draw", epoch * F.col("blocks") + F.col("block"))
    )
    by_pool = Window.partitionBy("pool")
    quotas = materialize(
        draws.groupBy("source_no", (F.col("source_no") % _MAX_QUOTAS).alias("pool"))
        .agg((F.max("draw") + 1).alias("size"))
        .withColumns(
            {
                "earlier": _preceding_size(by_pool.orderBy("source_no")),
                "quota": F.sum("size").over(by_pool),
            }
        )
    )
    slot = F.pmod(
        (F.col("earlier") + F.col("draw")) * _STRIDE + F.hash("pool", F.lit(seed)),
        "quota",
    )
    permuted = lookup_join(draws, quotas, "source_no", F.col("block")).withColumn(
        "slot", slot
    )
    slots = materialize(
        assign_slots_to_shards(
            quotas.filter("earlier = 0").select("pool", "quota"), shards, seed
        )
    )
    assigned = permuted.join(slots, ["pool", "slot"])
    draw = F.struct(
        "epoch",
        "shard",
        F.when(epoch == F.col("epochs"), F.col("allowance")).alias("allowance"),
    )
    return assigned.groupBy("source_no", "block").agg(
        F.collect_list(draw).alias("draws")
    )


def mix_sources(
    docs: DataFrame,
    sources: DataFrame,
    size: Column,
    shards: int | None = None,
    block_docs: int = BLOCK_DOCS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled occurrence of a document (``doc_id``, ``source``), adding ``epoch`` and ``shard``.

    ``sources`` must come from ``with_targets`` with the same ``size``. Each source contributes all its documents in
    every full epoch and a random sample in the final partial epoch, ending within half a document of its target.
    Documents are never truncated. Sources with no target or zero size produce no rows, as does empty input. Null sizes
    count as 0, null ``doc_id`` values are allowed, and duplicate rows count as separate documents. Existing columns
    are preserved unless they share an output name.

    Each shard's rows are contiguous within one partition and randomly ordered. ``shards`` defaults to one per
    ``SHARD_SIZE`` of total target size, and at least ``MIN_SHARDS``. The shard count doesn't affect what is sampled.
    """
    layout = materialize(_plan_source_layout(sources, block_docs))
    shards = shards or max(
        MIN_SHARDS,
        math.ceil((layout.agg(F.sum("target")).first()[0] or 0) / SHARD_SIZE),
    )
    sized = docs.select(
        F.struct("*").dropFields("epoch", "shard").alias("row"),
        F.struct("source").alias("origin"),
        F.coalesce(size, F.lit(0)).alias("size"),
    )
    hashed = _with_block_hash(sized, seed)
    with_layout = lookup_join(
        hashed, layout.select("origin", "source_no", "blocks"), "origin", F.col("lot")
    )
    bucketed = with_layout.select(
        "row", "size", "lot", "source_no", F.pmod("lot", "blocks").alias("block")
    )

    assigned = bucketed.join(
        _assign_block_shards(_compute_block_budgets(bucketed, layout), shards, seed),
        ["source_no", "block"],
    )
    midpoint = (
        _preceding_size(Window.partitionBy("source_no", "block").orderBy("lot"))
        + F.col("size") / 2
    )
    candidates = assigned.withColumn("middle", midpoint).select(
        "row", "lot", "middle", F.inline("draws")
    )
    sampled = candidates.filter("allowance IS NULL OR middle < allowance")
    shuffled = sampled.repartition("shard").sortWithinPartitions(
        "shard", F.xxhash64("lot", "epoch")
    )
    return shuffled.select("row.*", "epoch", "shard")

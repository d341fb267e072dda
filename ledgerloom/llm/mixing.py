"""Mix sources to target weights with proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source is shuffled and split into blocks. For weight w, block j (zero-based) is released at slot ``floor(j / w)``
and is due before slot ``ceil((j + 1) / w)``. Every slot takes the released block with the earliest deadline. After
any number of slots t, each source's block count differs from w * t by less than one.

With integer weights, the schedule repeats with a period equal to their sum. ``build_fair_schedule`` computes one
period of any length, and every block's slot is derived from it. Only built-in Spark expressions are used.
"""

from collections.abc import Mapping
from fractions import Fraction
from math import gcd, lcm
from types import EllipsisType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerloom.llm.columns import quoted
from ledgerloom.llm.fair_schedule import (
    mul_div_ceil,
    build_fair_schedule,
    release_and_deadline,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import with_preceding_aggregates
from ledgerloom.sources.scratch import materialize

# Applies only to fractional weights. Integer weights can produce a period of any length.
MAX_PERIOD = 2**14
MAX_SOURCES = 2**10
MIXTURE_COLUMNS = (
    "slot",
    "block_offset",
    "block",
    "release",
    "deadline",
    "epoch",
    "target_weight",
)
_DOCUMENTS_PER_TASK = 2**11
_MAX_BROADCAST_SLOTS = 2**14

# A source name, None for rows with a null source, or ``...`` for all unlisted sources pooled together.
Source = str | None | EllipsisType
Weights = Mapping[Source, float]


def mix_sources(
    docs_df: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = 1,
    size: Column | None = None,
    total_size: int | None = None,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Sample and interleave rows so that each ``source`` keeps its share of ``weights`` throughout the mixture.

    Shares are measured in ``size``, such as a token count, or in rows by default. A block spans ``block_size`` of
    those units, and a row belongs to the block in which it starts. The mixture holds ``total_size``, rounded up to
    whole blocks, and makes at most ``max_epochs`` passes over a source; an exhausted source leaves its later slots
    empty. Without ``total_size``, the mixture ends just before the first slot that a source could not fill.

    Adds ``MIXTURE_COLUMNS``, replacing columns with the same names. ``sort_by_schedule`` sorts by ``slot`` and
    ``block_offset``. The order within a source depends on ``seed``, ``doc_id`` and ``text``, not on
    partitioning, and a source of any size is distributed across many tasks.

    ``weights`` is a mapping or, for any number of sources, a DataFrame with one row per ``source`` and an integer
    ``weight``. Sources without a positive weight are excluded. None matches rows with a null source, and the key
    ``...`` matches all sources not listed in a mapping. A size that is null or below 1 counts as 1. Null ids, null
    texts and duplicate rows get no special handling. Empty input produces empty output.
    """
    if block_size < 1 or max_epochs < 1:
        raise ValueError("block_size and max_epochs must be at least 1")
    if isinstance(weights, DataFrame):
        join_key = F.struct("source")
        lanes_df = _assign_lanes_by_weight(weights)
    else:
        shares = to_integer_shares(weights)
        join_key = _get_lane_index(list(shares), list(weights))
        lanes_df = _create_lanes(docs_df.sparkSession, shares)
    # Alias input columns individually to avoid name collisions and let Spark prune unused ones before the shuffle.
    passthrough_cols = {
        f"carried_{index}": name
        for index, name in enumerate(docs_df.drop(*MIXTURE_COLUMNS).columns)
    }
    keyed_df = docs_df.select(
        *(quoted(name).alias(alias) for alias, name in passthrough_cols.items()),
        join_key.alias("key"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.greatest(F.lit(1), F.lit(1) if size is None else size)
        .cast("long")
        .alias("size"),
    ).filter(F.col("key").isNotNull())
    source_sizes_df = keyed_df.groupBy("key").agg(F.sum("size").alias("supply"))
    sources_df = materialize(lanes_df.join(source_sizes_df, "key", "left"))
    period = sources_df.agg(F.sum("share")).first()[0] or 1

    if total_size is None:
        first_missing_block = F.expr(
            f"(coalesce(supply, 0) * {max_epochs} + {block_size - 1}) div {block_size}"
        )
        first_missing_df = sources_df.withColumn("block", first_missing_block)
        block_count = first_missing_df.agg(F.zeroifnull(F.sum("block"))).first()[0]
        schedule_df = _schedule_one_period(sources_df, period, block_count + 1)
        slot_count = (
            _with_slots(first_missing_df, schedule_df, period)
            .agg(F.zeroifnull(F.min("slot")))
            .first()[0]
        )
    else:
        slot_count = -(-total_size // block_size)
        schedule_df = _schedule_one_period(sources_df, period, slot_count)

    blocks_released = mul_div_ceil(slot_count, "share", period)
    last_epoch = F.least(
        F.lit(max_epochs - 1), F.floor(blocks_released * block_size / F.col("supply"))
    ).cast("int")
    offsets_df = with_preceding_aggregates(
        keyed_df,
        ["key"],
        ["draw"],
        total={"before": F.col("size")},
        rows_per_slice=_DOCUMENTS_PER_TASK,
    )
    blocks_df = (
        lookup_join(offsets_df, sources_df, ["key"], "inner")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("begins_at", F.col("epoch") * F.col("supply") + F.col("before"))
        .withColumn("block", F.expr(f"begins_at div {block_size}"))
        .filter(F.col("block") < blocks_released)
    )
    return (
        _with_slots(blocks_df, schedule_df, period)
        .withColumns(
            {
                "block_offset": F.col("begins_at") % block_size,
                **release_and_deadline("block", period),
                "target_weight": F.col("share") / period,
            }
        )
        .filter(F.col("slot") < slot_count)
        .select(
            *(F.col(alias).alias(name) for alias, name in passthrough_cols.items()),
            *MIXTURE_COLUMNS,
        )
    )


def sort_by_schedule(mixture_df: DataFrame, slot_count: int) -> DataFrame:
    """Sort a mixture of about ``slot_count`` slots. Slots fill evenly, so range partitioning needs no sampling pass."""
    max_partitions = int(
        mixture_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_count = min(slot_count // _DOCUMENTS_PER_TASK + 1, max_partitions)
    partition_id = F.expr(
        f"int(least(slot div {slot_count // partition_count + 1}, {partition_count - 1}))"
    )
    return mixture_df.repartitionById(
        partition_count, partition_id
    ).sortWithinPartitions("slot", "block_offset")


def compute_damped_weights(
    docs_df: DataFrame, exponent: float = 0.5
) -> tuple[DataFrame, int]:
    """Return a ``weight`` per ``source`` that downsamples large ones, and a ``total_size`` in rows they can fill.

    Sources up to the mean size are kept in full. A source r times the mean is reduced to ``r ** exponent`` times the
    mean. Each weight is a target row count and the mixture is one period, so it holds all those rows, one per slot.
    """
    source_sizes_df = materialize(
        docs_df.groupBy("source").agg(F.count("*").alias("size"))
    )
    mean_size = source_sizes_df.agg(F.avg("size")).first()[0] or 1.0
    target_rows = F.least(
        "size",
        F.round(mean_size * (F.col("size") / mean_size) ** exponent).cast("long"),
    )
    weights_df = source_sizes_df.select("source", target_rows.alias("weight"))
    return weights_df, weights_df.agg(F.zeroifnull(F.sum("weight"))).first()[0]


def to_integer_shares(weights: Weights) -> dict[Source, int]:
    """Reduce the positive weights to the smallest integers in the same ratio, with named sources first and sorted.

    Integer weights keep their exact ratio. Other weights are rounded, to a minimum of 1 each, if their shares would
    sum to more than ``MAX_PERIOD``.
    """
    if not all(0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    if len(weights) > MAX_SOURCES:
        raise ValueError(
            f"a mapping takes at most {MAX_SOURCES} weights; pass more as a DataFrame"
        )
    sources = sorted(
        filter(weights.get, weights),
        key=lambda source: (not isinstance(source, str), str(source)),
    )
    if all(isinstance(weights[source], int) for source in sources):
        divisor = gcd(*(weights[source] for source in sources))
        return {source: weights[source] // divisor for source in sources}
    total = sum(Fraction(weights[source]) for source in sources)
    proportions = [
        (Fraction(weights[source]) / total).limit_denominator(MAX_PERIOD**2)
        for source in sources
    ]
    period = lcm(*(proportion.denominator for proportion in proportions))
    scale = (
        period
        if period <= MAX_PERIOD and all(proportions)
        else MAX_PERIOD - len(proportions)
    )
    shares = [max(round(proportion * scale), 1) for proportion in proportions]
    return {source: share // gcd(*shares) for source, share in zip(sources, shares)}


def _get_lane_index(
    scheduled_sources: list[Source], listed_sources: list[Source]
) -> Column:
    """Return the index of each row's source in ``scheduled_sources``, or null if the source is excluded."""

    def lookup_lane(source: Source) -> int | None:
        key = source if source in listed_sources else ...
        return scheduled_sources.index(key) if key in scheduled_sources else None

    source_names = [source for source in listed_sources if isinstance(source, str)]
    lane_indices = F.lit(
        [lookup_lane(source) for source in (..., *source_names, None)]
    ).cast("array<int>")
    position = F.array_position(
        F.lit(source_names).cast("array<string>"), F.col("source")
    )
    return F.get(
        lane_indices, F.coalesce(position, F.lit(len(source_names) + 1)).cast("int")
    )


def _create_lanes(spark: SparkSession, shares: Mapping[Source, int]) -> DataFrame:
    """Create one ``lane`` per ``share``, numbered in order. The lane index also serves as the join ``key``."""
    shares_array = F.lit(list(shares.values())).cast("array<long>")
    lanes_df = spark.range(1, numPartitions=1).select(
        F.posexplode(shares_array).alias("lane", "share")
    )
    return lanes_df.withColumns(
        {"key": F.col("lane"), "peers": F.lit(1), "place": F.lit(0)}
    )


def _assign_lanes_by_weight(weights_df: DataFrame) -> DataFrame:
    """Return each source's ``key``, ``share``, ``lane`` and index (``place``) among its equal-weight ``peers``.

    Equal-weight sources share one lane round-robin. Each turn's scheduling window lies within that of the source's own
    block, so every source keeps its quota and error bound, while a period of n slots has under ``sqrt(2 * n)`` lanes.
    """
    if (
        not isinstance(weights_df.schema["weight"].dataType, IntegralType)
        or not weights_df.filter("weight < 0").isEmpty()
    ):
        raise ValueError("weights in a DataFrame must be integers and not negative")
    shares_df = weights_df.filter("weight > 0").select(
        "source", F.col("weight").cast("long").alias("share")
    )
    peer_counts_df = shares_df.groupBy("share").agg(F.count("*").alias("peers"))
    return (
        with_preceding_aggregates(
            shares_df, ["share"], ["source"], total={"place": F.lit(1)}
        )
        .join(F.broadcast(peer_counts_df), "share")
        .select(
            F.struct("source").alias("key"),
            "share",
            F.col("share").alias("lane"),
            "peers",
            "place",
        )
    )


def _schedule_one_period(
    sources_df: DataFrame, period: int, slot_count: int
) -> DataFrame:
    """Compute the ``slot`` of each ``lane`` and ``turn`` in the first period, up to ``slot_count`` slots."""
    lanes_df = sources_df.filter("place = 0").selectExpr(
        "lane", "share * peers AS share"
    )
    schedule_df = materialize(
        build_fair_schedule(lanes_df, period, min(period, slot_count))
    )
    # Broadcast short periods, which have too few join keys to distribute rows. A hash join avoids sorting the texts.
    return schedule_df.hint(
        "broadcast" if period <= _MAX_BROADCAST_SLOTS else "shuffle_hash"
    )


def _with_slots(blocks_df: DataFrame, schedule_df: DataFrame, period: int) -> DataFrame:
    joined_df = blocks_df.withColumn(
        "turn", F.expr("block % share * peers + place")
    ).join(schedule_df, ["lane", "turn"])
    return joined_df.withColumn("slot", F.expr(f"block div share * {period} + slot"))

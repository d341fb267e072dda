"""Earliest-deadline-first (EDF) schedules of any length, computed in parallel over slot ranges.

The only state a range needs from earlier slots is the set of blocks pending at its start. Each slot consumes one block,
so the backlog size follows from the release times alone. The backlog bounds how many released blocks can stay pending,
and within those bounds the ones with the latest deadlines do. The result therefore matches sequential scheduling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS_PER_RANGE = 2**9


def build_fair_schedule(
    lanes_df: DataFrame,
    period: int,
    slot_count: int,
    slots_per_range: int = SLOTS_PER_RANGE,
) -> DataFrame:
    """Assign each ``slot`` below ``slot_count`` a ``lane`` and a ``turn`` (the block index within that lane).

    ``lanes_df`` has one row per ``lane``, with a positive integer ``share``; the shares sum to ``period``. Deadline
    ties go to the lower lane. ``slots_per_range`` controls how the work is partitioned and never affects the result.
    """
    # Every lane has a block in every range, so ranges narrower than the lane count would inflate the row count.
    range_width = max(slots_per_range, lanes_df.count())
    range_end = F.least(F.col("start") + range_width, F.lit(slot_count))
    turns = F.sequence(
        mul_div_floor("start", "share", period),
        mul_div_ceil("end", "share", period) - 1,
    )
    blocks_df = (
        lanes_df.sparkSession.range(0, slot_count, range_width)
        .toDF("start")
        .withColumn("end", range_end)
        .crossJoin(F.broadcast(lanes_df))
        .select("*", F.posexplode(turns).alias("in_range", "turn"))
        .withColumns(release_and_deadline("turn", period))
    )
    released_df = blocks_df.filter("release >= start").withColumn(
        "earliest", F.col("release") - F.col("start")
    )
    pending_df = _get_pending_blocks(blocks_df).withColumn("earliest", F.lit(0))
    candidates_df = released_df.unionByName(
        pending_df, allowMissingColumns=True
    ).withColumn("places", range_end - F.col("start"))
    return _assign_first_fit(candidates_df, urgent_first=True).selectExpr(
        "lane", "turn", "start + place AS slot"
    )


def release_and_deadline(block_col: str, period: int) -> dict[str, Column]:
    """Return a block's ``release`` (inclusive) and ``deadline`` (exclusive) slots at weight ``share / period``."""
    return {
        "release": mul_div_floor(block_col, period, "share"),
        "deadline": mul_div_ceil(f"{block_col} + 1", period, "share"),
    }


def mul_div_floor(
    value: str | int, multiplier: str | int, divisor: str | int
) -> Column:
    """Compute ``value * multiplier / divisor`` rounded down. Exact even when the product exceeds 64 bits."""
    return F.expr(f"cast({value} AS decimal(19)) * {multiplier} div {divisor}")


def mul_div_ceil(value: str | int, multiplier: str | int, divisor: str | int) -> Column:
    """Like ``mul_div_floor``, but rounded up."""
    return F.expr(
        f"(cast({value} AS decimal(19)) * {multiplier} + {divisor} - 1) div {divisor}"
    )


def _get_pending_blocks(blocks_df: DataFrame) -> DataFrame:
    """Return the blocks pending at each range ``start``, given one row per block and range its window overlaps."""
    range_window = Window.partitionBy("start")
    later_releases_window = range_window.orderBy(F.desc("release")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    block_window = Window.partitionBy("lane", "turn").orderBy("start")
    already_due_count = F.sum(F.when(F.col("in_range") == 0, F.col("turn"))).over(
        range_window
    )
    prior_release_count = (
        already_due_count + F.rank().over(range_window.orderBy("release")) - 1
    )
    candidates_df = (
        blocks_df.withColumn(
            "backlog",
            F.when(
                F.col("release") >= F.col("start"),
                prior_release_count - F.col("release"),
            ),
        )
        .withColumn(
            "places", already_due_count + F.count("*").over(range_window) - F.col("end")
        )
        .withColumn(
            "least_backlog",
            F.least("places", F.min("backlog").over(later_releases_window)),
        )
        .filter(F.col("deadline") > F.col("end"))
        # If the backlog has dropped to n since a block's release, it can only occupy the last n queue positions.
        .withColumn(
            "earliest", F.col("places") - F.min("least_backlog").over(block_window)
        )
        .withColumn("start", F.col("end"))
    )
    return _assign_first_fit(candidates_df, urgent_first=False)


def _assign_first_fit(candidates_df: DataFrame, urgent_first: bool) -> DataFrame:
    """Assign blocks by deadline to each range's ``places`` positions, using the first free one from ``earliest`` on."""
    assignment_sql = """
        aggregate(
            transform(claims, (claim, number) -> named_struct('number', number, 'earliest', int(claim.earliest))),
            array_repeat(-1, places),
            (held, claim) -> transform(
                array(int(array_position(slice(held, claim.earliest + 1, places), -1))),
                free -> if(free = 0, held, concat(
                    slice(held, 1, claim.earliest + free - 1),
                    array(claim.number),
                    slice(held, claim.earliest + free + 1, places))))[0])"""
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("deadline", "lane", "turn", "earliest")),
        asc=urgent_first,
    )
    return (
        candidates_df.groupBy("start", F.col("places").cast("int").alias("places"))
        .agg(sorted_candidates.alias("claims"))
        .select(
            "start",
            F.posexplode(
                F.expr(f"transform({assignment_sql}, number -> claims[number])")
            ).alias("place", "by"),
        )
        .select("start", "place", "by.lane", "by.turn", "by.deadline")
    )

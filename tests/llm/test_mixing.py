from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.fair_schedule import build_fair_schedule, release_and_deadline
from ledgerloom.llm.mixing import (
    MAX_PERIOD,
    compute_damped_weights,
    sort_by_schedule,
    mix_sources,
    to_integer_shares,
)
from ledgerloom.llm.queries import build_damped_mixture


def create_corpus(spark, sizes):
    sources = F.lit(
        [source for source, size in sizes.items() for _ in range(size)]
    ).cast("array<string>")
    df = spark.range(1).select(F.posexplode(sources).alias("doc_id", "source"))
    return df.withColumn("text", F.repeat(F.lit("x"), F.col("doc_id") % 7))


def collect_in_order(mixture):
    return mixture.orderBy("slot", "block_offset").collect()


def reference_schedule(shares, block_counts):
    """Build an earliest-deadline-first schedule sequentially, stopping when the selected source is exhausted."""
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in sorted(shares.items())
    }
    schedule = []
    while True:
        released = [
            source
            for source in weights
            if floor(schedule.count(source) / weights[source]) <= len(schedule)
        ]
        next_source = min(
            released,
            key=lambda source: ceil((schedule.count(source) + 1) / weights[source]),
        )
        if schedule.count(next_source) == block_counts[next_source]:
            return schedule
        schedule.append(next_source)


def assert_sources_within_quota(rows, quotas):
    """Assert that each source meets its quota and stays within one block of its target share.

    A source's lag peaks just before one of its rows and its lead just after, so only those points are checked.
    """
    total, counts = sum(quotas.values()), Counter()
    assert Counter(row.source for row in rows) == quotas
    assert [row.slot for row in rows] == list(range(total)) and len(
        {row.doc_id for row in rows}
    ) == total
    for row in rows:
        weight = Fraction(quotas[row.source], total)
        block = counts[row.source]
        assert (
            abs(block - weight * row.slot) < 1
            and abs(block + 1 - weight * (row.slot + 1)) < 1
        )
        assert (row.block, row.release, row.deadline) == (
            block,
            floor(block / weight),
            ceil((block + 1) / weight),
        )
        assert row.target_weight == float(weight)
        counts[row.source] += 1


@pytest.mark.parametrize(
    "shares",
    [{"a": 5, "b": 3, "c": 2}, {"a": 17, **dict.fromkeys("bcdefg", 2), "h": 1}],
)
def test_every_prefix_is_within_one_block_of_target_weights(spark, shares):
    sizes = {source: 200 if source == "a" else 45 for source in shares}
    rows = collect_in_order(mix_sources(create_corpus(spark, sizes), shares))
    assert [row.source for row in rows] == reference_schedule(shares, sizes)
    assert [row.slot for row in rows] == list(range(len({row.doc_id for row in rows})))
    assert all(row.release <= row.slot < row.deadline for row in rows)
    counts = Counter()
    for prefix_len, row in enumerate(rows, 1):
        counts[row.source] += 1
        assert all(
            abs(
                counts[source]
                - Fraction(prefix_len * shares[source], sum(shares.values()))
            )
            < 1
            for source in shares
        )


def test_mixture_respects_sizes_and_epochs_regardless_of_partitioning(spark):
    docs = create_corpus(spark, {"big": 900, "small": 20, "unwanted": 5})

    def collect_mixture(df, seed):
        weights = {"big": 0.75, "small": 0.25, "unwanted": 0}
        return collect_in_order(
            mix_sources(
                df,
                weights,
                20,
                F.length("text"),
                total_size=800,
                max_epochs=4,
                seed=seed,
            )
        )

    rows = collect_mixture(docs, seed=1)
    for source, target in (("big", 600), ("small", 200)):
        assert (
            target
            <= sum(max(len(row.text), 1) for row in rows if row.source == source)
            < target + 6
        )
    assert {(row.source, row.epoch) for row in rows} == {
        ("big", 0),
        *(("small", epoch) for epoch in range(4)),
    }
    assert (
        rows
        == collect_mixture(docs.repartition(5), seed=1)
        != collect_mixture(docs, seed=2)
    )


def test_damping_downsamples_only_the_oversized_source(spark):
    docs = create_corpus(spark, {"hot": 640, "a": 100, "b": 58, None: 1, "tiny": 1})
    counts = Counter(row.source for row in build_damped_mixture(docs).collect())
    assert counts.pop("hot") == pytest.approx(320, abs=2) and counts == {
        "a": 100,
        "b": 58,
        None: 1,
        "tiny": 1,
    }


def test_long_tail_sources_keep_all_rows(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "'' AS text", "if(id < 2000, 'hot', string(id)) AS source"
    )
    rows = sort_by_schedule(build_damped_mixture(docs), 4100).collect()
    assert [row.slot for row in rows] == sorted({row.slot for row in rows})
    counts = Counter(row.source for row in rows)
    assert 55 <= counts.pop("hot") <= 57 and counts == dict.fromkeys(
        map(str, range(2000, 6000)), 1
    )


def test_damped_weights_fill_all_slots_and_hold_for_every_prefix(spark):
    sizes = {"hot": 1500, "a": 203, "b": 97, "c": 4, "d": 5, "e": 7}
    docs = create_corpus(spark, sizes)
    weights, total_size = compute_damped_weights(docs)
    shares = dict(weights.collect())
    assert (shares, total_size) == ({**sizes, "hot": 674}, 990)

    rows = collect_in_order(mix_sources(docs, weights, total_size=total_size))
    counts = Counter()
    assert [row.slot for row in rows] == list(range(total_size))
    for prefix_len, row in enumerate(rows, 1):
        counts[row.source] += 1
        assert all(
            abs(counts[source] - Fraction(prefix_len * share, 990)) < 1
            for source, share in shares.items()
        )


def test_small_sources_keep_all_rows_in_large_mixture(spark):
    source_expr = "CASE WHEN id < 1 THEN 'one' WHEN id < 20 THEN 'few' WHEN id < 6021 THEN 'a' WHEN id > 6029 THEN 'hot' END"
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'' AS text", f"{source_expr} AS source"
    )
    quotas = {
        "one": 1,
        "few": 19,
        "a": 6001,
        None: 9,
        "hot": round((8000 * 33_970) ** 0.5),
    }
    assert sum(quotas.values()) > MAX_PERIOD
    assert_sources_within_quota(build_damped_mixture(docs).collect(), quotas)


def test_per_source_quotas_and_deadlines_hold_with_many_sources(spark):
    source_expr = "if(id < 12000, concat('site', id % 300), string(id))"
    docs = spark.range(13_500).selectExpr(
        "id AS doc_id", "'' AS text", f"{source_expr} AS source"
    )
    quotas = {f"site{n}": round((7.5 * 40) ** 0.5) for n in range(300)} | {
        str(n): 1 for n in range(12_000, 13_500)
    }
    assert_sources_within_quota(build_damped_mixture(docs).collect(), quotas)


def test_weights_dataframe_excludes_unweighted_sources_and_rejects_fractions(spark):
    docs = create_corpus(
        spark, {None: 90, "a": 20, "b": 30, "unwanted": 5, "unnamed": 5}
    )
    weights = spark.sql(
        "VALUES (null, 3), ('a', 1), ('b', 1), ('unwanted', 0) AS weights(source, weight)"
    )
    rows = collect_in_order(mix_sources(docs, weights, total_size=100))
    assert_sources_within_quota(rows, {None: 60, "a": 20, "b": 20})
    with pytest.raises(ValueError):
        mix_sources(docs, weights.withColumn("weight", F.col("weight") / 5))


@pytest.mark.parametrize(
    "shares",
    [
        [7],
        [1, 1, 1, 2, 97, 131],
        [89, 55, 34, 21, 13, 8, 5, 3, 2, 1, 1],
        [3, 200, 1, 2],
    ],
)
def test_range_partitioned_schedule_matches_sequential_reference(spark, shares):
    lanes = spark.range(1).select(F.posexplode(F.lit(shares)).alias("lane", "share"))
    rows = (
        build_fair_schedule(lanes, sum(shares), sum(shares), slots_per_range=1)
        .orderBy("slot")
        .collect()
    )
    expected = reference_schedule(dict(enumerate(shares)), shares)
    assert rows == [
        (lane, expected[:slot].count(lane), slot) for slot, lane in enumerate(expected)
    ]


def test_release_and_deadline_are_exact_beyond_64_bits(spark):
    block = 10**11
    share = 3 * 10**11 + 1
    period = 10**12 + 7
    df = spark.range(1).withColumns({"block": F.lit(block), "share": F.lit(share)})
    window = df.select(*release_and_deadline("block", period).values()).first()
    assert window == (
        block * period // share,
        ceil(Fraction((block + 1) * period, share)),
    )


def test_large_integer_weights_are_not_rounded(spark):
    shares = {"a": 2 * 10**12 + 1, "b": 10**12}
    sizes = {"a": 30, "b": 30}
    assert to_integer_shares(shares) == shares
    rows = collect_in_order(mix_sources(create_corpus(spark, sizes), shares))
    assert [row.source for row in rows] == reference_schedule(shares, sizes)


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(spark):
    docs = create_corpus(spark, {None: 3, "a": 3}).withColumns(
        {
            "doc_id": F.lit(None).cast("long"),
            "text": F.lit(None).cast("string"),
            "slot": F.lit("x"),
            "lane": F.lit(9),
        }
    )
    rows = collect_in_order(mix_sources(docs, {"a": 1, None: 1}))
    assert [(row.slot, row.source, row.lane) for row in rows] == [
        (n, None if n % 2 else "a", 9) for n in range(6)
    ]
    weights, total_size = compute_damped_weights(docs.limit(0))
    assert (weights.collect(), total_size) == ([], 0) and build_damped_mixture(
        docs.limit(0)
    ).collect() == []


def test_converts_weights_to_integer_shares():
    assert to_integer_shares({"b": 0.3, "a": 0.5, None: 0.2, "c": 0}) == {
        "a": 5,
        "b": 3,
        None: 2,
    }
    assert to_integer_shares({"a": 1 / 3, "b": 2 / 3}) == {"a": 1, "b": 2}
    rounded = to_integer_shares({"a": 2**0.5, "b": 1, "c": 1e-12})
    assert sum(rounded.values()) <= MAX_PERIOD and rounded["c"] == 1
    assert rounded["a"] / rounded["b"] == pytest.approx(2**0.5, rel=1e-3)
    with pytest.raises(ValueError):
        to_integer_shares({"a": -1})

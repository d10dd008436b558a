"""Tests for the DataFrame operators against brute-force results, including skewed keys."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import make_dataframe
from toolcast.operators import ordered, slices
from toolcast.operators.asof import asof_join
from toolcast.operators.calendars import explode_dates
from toolcast.operators.evaluation import classification_report
from toolcast.operators.graph import connected_components, walk_to_roots
from toolcast.operators.joins import (
    MAX_BROADCAST_ROWS,
    DuplicateKeyError,
    lookup,
    update_from,
)
from toolcast.operators.trailing import count_distinct_per_quarter, with_trailing_sums
from toolcast.operators.wide import collect_labels, to_long, to_wide
from toolcast.periods import TRAINING_YEARS, Calendar, month_start
from toolcast.session import session_defaults


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_df(spark, num_rows):
    return spark.range(0, num_rows, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


@pytest.mark.parametrize("slice_rows", [1, 7, 10_000])
def test_scan_result_is_independent_of_slice_size(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", slice_rows)
    monkeypatch.setattr(slices, "SLICES_PER_TASK", 100)
    rng = random.Random(3)
    times = [
        datetime(2020, 3, 8, 2, 30) + timedelta(microseconds=offset)
        for offset in (0, 0, 0, 1, 999, 10**12)
    ]
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    values = [None] * 9 + [-3, 5, 8]
    rows = [
        (rng.choice(keys), rng.choice(times), row_id, rng.choice(values))
        for row_id in range(300)
    ]

    expected = {}
    for key in set(keys):
        group = sorted(row[1:] for row in rows if row[0] == key)
        for position, (_, row_id, _) in enumerate(group):
            prior_values = [
                value for _, _, value in group[:position] if value is not None
            ]
            next_row = (group[position + 1][2],) if position + 1 < len(group) else None
            expected[row_id] = (
                position,
                sum(prior_values),
                min(prior_values, default=None),
                prior_values[-1] if prior_values else None,
                next_row,
            )

    value = F.col("value")
    result = ordered.scan(
        make_dataframe(
            spark, "key string, at timestamp_ntz, id bigint, value int", rows
        ),
        ["key"],
        ["at", "id"],
        count=ordered.rows_before(),
        total=ordered.sum_before(value),
        least=ordered.min_before(value),
        last=ordered.last_before(value),
        following=ordered.next_row("value"),
    )
    assert {row.id: tuple(row[4:]) for row in result.collect()} == expected


def test_scan_splits_hot_key_with_identical_timestamps_across_partitions(
    spark, tiny_slices
):
    df = make_skewed_df(spark, 90_000).withColumn("at", F.lit(0))
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = ordered.scan(df, ["key"], ["at", "id"], before=ordered.rows_before())
        hot_key_rows = (
            result.withColumn("task", F.spark_partition_id())
            .where("key = 0")
            .toArrow()
            .to_pandas()
        )
    assert (hot_key_rows["before"] * 3 == hot_key_rows["id"]).all()
    assert hot_key_rows["task"].value_counts().max() < len(hot_key_rows) / 2


def test_scan_handles_max_slice_boundaries(spark, monkeypatch, tiny_slices):
    monkeypatch.setattr(slices, "SLICES_PER_TASK", slices.MAX_SLICE_BOUNDARIES)
    df = spark.range(400_000).withColumn("key", F.col("id") % 2)
    result = ordered.scan(
        df,
        ["key"],
        ["id"],
        before=ordered.rows_before(),
        last=ordered.last_before(F.col("id")),
    )
    assert (
        result.where("before = id DIV 2 AND coalesce(last + 2, key) = id").count()
        == 400_000
    )


def test_slice_boundaries_are_not_parsed_per_row(spark, tiny_slices):
    plan = get_executed_plan(
        ordered.scan(
            make_skewed_df(spark, 900), ["key"], ["id"], before=ordered.rows_before()
        )
    )
    assert "_slice" in plan
    assert "from_json" not in plan


def test_dense_index_continues_from_offset_without_global_window(spark, tiny_slices):
    rows = [
        (period, key)
        for period in (2020, 2023, 2014)
        for key in (5, -(2**62), 2**62, *range(10, 40))
    ]
    bucketed_df = slices.with_range_bucket(
        make_dataframe(spark, "year int, key bigint", rows), ["key"]
    )
    assert (
        bucketed_df.groupBy("band").count().agg(F.max("count")).first()[0]
        < len(rows) / 10
    )
    indexed_df = ordered.with_dense_index(
        bucketed_df, ["year", "band"], ["key"], after=2**40
    ).drop("band")
    assert sorted(indexed_df.collect()) == [
        (*row, 2**40 + position) for position, row in enumerate(sorted(rows), start=1)
    ]
    assert "SinglePartition" not in get_executed_plan(indexed_df)


def test_lookup_against_aggregate_allows_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    counts_df = spark.range(3_000).groupBy((F.col("id") % 1_000).alias("key")).count()
    with session_defaults(spark, skew_join_conf):
        joined_df = lookup(make_skewed_df(spark, 300_000), counts_df, ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.sum("count"), F.sum("id"))
        )


def test_update_overwrites_with_nulls_and_preserves_unmatched_rows(spark):
    target = make_dataframe(
        spark,
        "other int, key int, value string",
        [(10, 1, "old"), (20, 2, "old"), (30, 3, "old")],
    )
    updates = make_dataframe(
        spark, "key int, value string", [(1, "new"), (2, None), (4, "stray")]
    )
    assert sorted(update_from(target, updates, ["key"]).collect()) == [
        (10, 1, "new"),
        (20, 2, None),
        (30, 3, "old"),
    ]
    with pytest.raises(DuplicateKeyError):
        update_from(target, updates.union(updates), ["key"])


def test_updates_over_row_limit_are_not_broadcast_despite_small_size_estimate(spark):
    target = spark.range(10).withColumn("value", F.lit(0))
    updates = spark.range(MAX_BROADCAST_ROWS + 1).withColumn("value", F.lit(1))
    assert "Broadcast" not in get_executed_plan(update_from(target, updates, ["id"]))


def test_asof_join_matches_latest_strictly_earlier_event_and_breaks_ties_by_highest_id(
    spark, tiny_slices
):
    rng = random.Random(5)
    keys = ["hot"] * 4 + ["a", "b", None]
    times = [None, *range(8)]
    rows, events = (
        [(rng.choice(keys), rng.choice(times), row_id) for row_id in range(80)]
        for _ in range(2)
    )

    def find_expected_match(key, timestamp):
        if key is None or timestamp is None:
            return None
        return max(
            (
                event[1:]
                for event in events
                if event[0] == key and event[1] in range(timestamp)
            ),
            default=None,
        )

    schema = "key string, at int, id bigint"
    order_cols = ("at", "id")
    result = asof_join(
        make_dataframe(spark, schema, rows),
        make_dataframe(spark, schema, events),
        ["key"],
        order_cols,
        order_cols,
        "last",
    )
    assert {row.id: row.last for row in result.collect()} == {
        row_id: find_expected_match(key, timestamp) for key, timestamp, row_id in rows
    }


def test_explode_dates_excludes_start_and_includes_end(spark):
    date_ranges = [
        (1, date(2019, 1, 1), date(2021, 1, 1)),
        (2, date(2019, 1, 2), date(2019, 12, 31)),
    ]
    df = make_dataframe(
        spark,
        "id int, after date, through date",
        [*date_ranges, (3, date(2001, 5, 5), date(2014, 6, 1))],
    )
    exploded_df = explode_dates(df, TRAINING_YEARS, F.col("after"), F.col("through"))
    assert sorted((row.id, row.date_predict.year) for row in exploded_df.collect()) == [
        (1, 2020),
        (1, 2021),
        (3, 2014),
    ]


def test_trailing_sums_cover_days_1_to_359(spark):
    day = date(2020, 1, 1)
    events = [
        (1, day - timedelta(days=days_ago), 10**power)
        for power, days_ago in enumerate((-1, 0, 1, 359, 360))
    ]
    events = make_dataframe(
        spark,
        "key int, day date, amount int",
        [*events, (1, day - timedelta(days=5), None)],
    )
    snapshots = make_dataframe(spark, "key int, at date", [(1, day), (2, day)])
    result = with_trailing_sums(
        snapshots, "at", events, ["key"], {"total": F.col("amount")}
    )
    assert sorted(result.collect()) == [(1, day, 1100), (2, day, 0)]


def test_count_distinct_per_quarter_counts_each_member_once(spark):
    rng = random.Random(8)
    days = [date(2019, 1, 1) + timedelta(offset) for offset in range(800)]
    visits = [
        (rng.choice([1, 1, 2]), rng.choice([None, *range(25)]), rng.choice(days))
        for _ in range(400)
    ]
    calendar = Calendar(date(2019, 6, 1), date(2021, 5, 1))
    members = defaultdict(lambda: [set(), set(), set(), set()])
    for snapshot in (
        month_start(calendar.first, month_offset) for month_offset in range(24)
    ):
        for shop, member, day in visits:
            if 1 <= (snapshot - day).days <= 359:
                members[shop, snapshot][(snapshot - day).days // 90].add(member)

    result = count_distinct_per_quarter(
        make_dataframe(spark, "shop int, who int, day date", visits),
        ["shop"],
        "who",
        calendar,
        "q",
    )
    assert sorted(result.collect()) == sorted(
        (*key, *map(len, quarters)) for key, quarters in members.items()
    )


def test_pivot_round_trip_preserves_arbitrary_labels_and_amounts(spark):
    amounts = {
        "HT_WR_0": Decimal("1.50"),
        "HT_wr_0": Decimal(10**20),
        "a.`b' é": Decimal(-1),
        "%41": Decimal(2),
    }
    zero_amounts = {"HT_WR_0": Decimal(0)}
    df = spark.createDataFrame(
        [(1, amounts), (2, zero_amounts)], "id int, cells map<string,decimal(28,2)>"
    )
    wide_df = to_wide(df, ["id"], collect_labels(df))
    assert sorted(to_long(wide_df, ["id"], "label", "amount").collect()) == sorted(
        (1, *cell) for cell in amounts.items()
    )
    assert (
        to_wide(df.where("id = 2"), ["id"], ["HT_WR_0"]).dtypes[1]
        == ("HT_WR_0", "decimal(28,2)")
        in wide_df.dtypes
    )
    with session_defaults(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(
        ValueError, match="More than 3"
    ):
        collect_labels(df)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1_500, leaf) for leaf in range(1_000, 2_000)),
        (7, 7),
    ]
    roots = dict(
        connected_components(
            make_dataframe(spark, "a bigint, b bigint", edges * 2)
        ).collect()
    )
    assert roots == {
        **dict.fromkeys(range(101, 400), 100),
        **dict.fromkeys(range(1_001, 2_000), 1_000),
    }


def test_walk_to_roots_resolves_roots_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1 if node else None, 2) for node in range(200)]
    cycle_with_tail = [(500, 501, 1), (501, 502, 1), (502, 500, 1), (503, 500, 1)]
    result = walk_to_roots(
        make_dataframe(
            spark, "node int, parent int, total int", chain + cycle_with_tail
        ),
        ["total"],
    )
    expected = [(node, 0, 2 * node + 2) for node in range(200)] + [
        (node, None, None) for node in range(500, 504)
    ]
    assert sorted(result.collect()) == expected


def test_auc_counts_ties_as_half(spark):
    rng = random.Random(4)
    rows = [("both", rng.randrange(6), rng.randrange(2)) for _ in range(60)]
    positives, negatives = (
        [score for _, score, label in rows if label == target_label]
        for target_label in (1, 0)
    )
    u_statistic = sum(
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score in positives
        for neg_score in negatives
    )

    scored = make_dataframe(
        spark, "key string, score int, label int", [*rows, ("negatives", 1, 0)]
    )
    report = {
        row.key: row
        for row in classification_report(
            scored, ["key"], F.col("score"), "label", 3
        ).collect()
    }
    assert report["both"].auc == pytest.approx(
        u_statistic / len(positives) / len(negatives)
    )
    assert report["both"].tp == sum(score >= 3 for score in positives)
    assert (
        report["negatives"].accuracy,
        report["negatives"].f1,
        report["negatives"].auc,
    ) == (1, None, None)

"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.building import numbered, make_tool_row, write_tables
from tests.comparing import run_sql
from toolcast.plans.estimates import counts, serials, sql


def query_exact_rows(data_dir, statement):
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            counts.approx_shop_technicians, sql.EXACT_SHOP_TECHNICIANS, id="technicians"
        ),
        pytest.param(
            counts.approx_release_reach, sql.EXACT_RELEASE_REACH, id="devices"
        ),
    ],
)
def test_distinct_counts_are_within_tolerance_and_other_columns_are_exact(
    spark, data_dir, job, statement
):
    estimated = {row[:-1]: row[-1] for row in job(spark, data_dir).collect()}
    exact = {row[:-1]: row[-1] for row in query_exact_rows(data_dir, statement)}
    assert estimated == pytest.approx(exact, rel=0.05, abs=1)


def test_duplicates_do_not_change_estimate_for_shop_exceeding_sketch_capacity(
    spark, tmp_path
):
    order_rows = [
        make_tool_row(party, f"2023-0{1 + party % 5}-10") for party in range(60_000)
    ]

    def estimate_technicians(name, rows):
        result = counts.approx_shop_technicians(
            spark, write_tables(tmp_path / name, order_ledger=numbered(*rows))
        )
        return result.filter("date_predict = '2023-06-01'").first().technicians

    assert (
        estimate_technicians("once", order_rows)
        == estimate_technicians("repeated", order_rows[::-3] + order_rows)
        == pytest.approx(60_000, rel=0.05)
    )


def test_quantiles_are_observed_gaps_within_rank_tolerance(spark, data_dir):
    gaps_by_model = dict(query_exact_rows(data_dir, sql.SORTED_UPGRADE_GAPS))
    quantiles = sorted(counts.approx_upgrade_gap_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in quantiles] == list(
        product(sorted(gaps_by_model), (10, 25, 50, 75, 90, 99))
    )
    for model, percentile, count, days in quantiles:
        gaps = gaps_by_model[model]
        assert count == len(gaps)
        assert days in gaps
        tolerance = 0.01 * count + 1
        assert (
            bisect_left(gaps, days) + 1 - tolerance
            <= count * percentile / 100
            <= bisect_right(gaps, days) + tolerance
        )


def test_frequent_serials_are_reported_as_placeholders(spark, data_dir):
    exact = dict(query_exact_rows(data_dir, sql.TYPED_SERIAL_COUNTS))
    total = sum(exact.values())
    reported = serials.approx_placeholder_serials(spark, data_dir).collect()
    assert {row.serial_text for row in reported} >= {
        text for text, count in exact.items() if count >= 0.005 * total
    }
    for text, estimate, total_rows in reported:
        assert total_rows == total
        assert exact[text] >= 0.004 * total
        assert estimate == pytest.approx(exact[text], abs=0.001 * total)


def test_finds_frequent_values_when_cardinality_far_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    value = (
        F.when(bucket < 5, "frequent")
        .when(bucket < 8, "rarer")
        .otherwise(F.col("id").cast("string"))
    )
    (actual,) = serials.find_frequent_values(
        spark.range(0, 2_000_000, 1, 2).select(value.alias("text")), "text"
    ).collect()
    assert actual == ("frequent", pytest.approx(10_000, abs=400), 2_000_000)


def test_sketch_merge_parallelism_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "10000")
    plan = (
        serials.find_frequent_values(session.range(10), "id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SPARK_PARTITION_ID() % 100)" in plan


def test_sold_device_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    logged = query_exact_rows(data_dir, sql.LOGGED_SERIALS)
    sold, unsold = (
        {row[:2] for row in logged if row[2] == is_sold} for is_sold in (True, False)
    )
    matched = {
        tuple(row)
        for row in serials.approx_sold_device_filter(spark, data_dir).collect()
    }
    assert sold <= matched <= sold | unsold
    assert len(matched - sold) <= 0.02 * len(unsold) + 3


@pytest.mark.parametrize(
    "job",
    [
        counts.approx_shop_technicians,
        counts.approx_release_reach,
        counts.approx_upgrade_gap_quantiles,
        serials.approx_placeholder_serials,
        serials.approx_sold_device_filter,
    ],
)
def test_empty_tables_return_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []

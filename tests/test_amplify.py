"""Tests for random value generation and table amplification."""

import math
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, create_map, lit, raise_error, when

from quaywork.functions.draws import rand_range, register_random_functions
from quaywork.operators.amplify import (
    RandomColumnSpec,
    amplify_rows,
    amplify_resumably,
    amplify_table,
)
from quaywork.quotes import volume
from quaywork.schemas import SchemaMismatch
from quaywork.sinks import tables
from quaywork.sources.parquet import read_table
from quaywork.warehouse import stamps
from tests.support import assert_matches_sql, collect_sorted_tuples

LOW = RandomColumnSpec.lowest_id
HIGH = RandomColumnSpec.highest_id
WEEK_DATES = [date(2021, 1, 1) + timedelta(days) for days in range(7)]


def assert_uniform(values, choices):
    counts, prob = Counter(values), 1 / len(choices)
    assert counts.keys() <= set(choices)
    stddev = math.sqrt(counts.total() * prob * (1 - prob))
    assert all(
        abs(counts[choice] - counts.total() * prob) <= 5 * stddev for choice in choices
    )


def assert_uniform_ids(ids):
    assert all(id_str == str(int(id_str)) for id_str in ids)
    assert len(set(ids)) == len(ids)
    assert_uniform([id_str[-1] for id_str in ids], "0123456789")
    assert_uniform(
        [(int(id_str) - LOW) * 10 // (HIGH - LOW + 1) for id_str in ids], range(10)
    )


def test_rand_range_is_uniform_over_wide_range(spark):
    span = 3 * 2**61
    samples = spark.range(60_000).select(rand_range(-5, span - 6, col("id"))).collect()
    assert_uniform([(number + 5) * 3 // span for (number,) in samples], range(3))


def test_rand_range_bounds_are_inclusive_and_validated(spark):
    df = spark.range(100).select(
        rand_range(-1, 1, col("id")), rand_range(7, 7, col("id"))
    )
    assert collect_sorted_tuples(df.distinct()) == [(-1, 7), (0, 7), (1, 7)]
    with pytest.raises(ValueError):
        rand_range(2, 1, col("id"))


def test_random_sql_functions_accept_any_bounds_and_sample_independently(spark, work):
    register_random_functions(spark, work.dataset)
    range_fn = f"{work.dataset}.rand_range"
    date_fn = f"{work.dataset}.rand_date"
    rows = spark.sql(
        f"""SELECT {range_fn}({-(2**63)}, {2**63 - 1}) AS widest, {range_fn}(id, id) = id AS fixed,
                   {range_fn}(0, 1) * 2 + {range_fn}(0, 1) AS pair,
                   {date_fn}("2021-01-01", "2021-01-07") AS day,
                   coalesce({range_fn}(2, 1), {range_fn}(NULL, 1), {range_fn}(1, NULL)) AS no_number,
                   coalesce({date_fn}('2021-01-02', '2021-01-01'), {date_fn}(NULL, '2021-01-01')) AS no_day
            FROM range(5000)"""
    ).collect()
    assert_uniform([row.widest >> 62 for row in rows], range(-2, 2))
    assert_uniform([row.widest % 8 for row in rows], range(8))
    assert_uniform([row.pair for row in rows], range(4))
    assert_uniform([row.day for row in rows], WEEK_DATES)
    assert {(row.fixed, row.no_number, row.no_day) for row in rows} == {
        (True, None, None)
    }


def test_spot_checks_stay_within_each_jobs_bounds(spark, data_dir):
    rows = stamps.generate_spot_checks(spark, data_dir).collect()
    assert len(rows) == read_table(spark, data_dir, "risk_runs").count()
    assert_uniform_ids([row.drawn_id for row in rows])
    assert_uniform(
        [(row.drawn_date - row.run_date).days for row in rows if row.run_date], range(7)
    )
    for row in rows:
        if (row.planned_scenarios or 0) < 1:
            assert row.drawn_number is None
        else:
            assert 1 <= row.drawn_number <= row.planned_scenarios


def test_generates_random_scenario_dates_and_ids(spark, data_dir):
    source_df = read_table(spark, data_dir, "scenario_factors")
    assert_uniform(
        [day for _, day in stamps.generate_scenario_dates(spark, data_dir).collect()],
        WEEK_DATES,
    )
    ids_df = stamps.generate_scenario_ids(spark, data_dir)
    assert_uniform_ids([row.drawn_id for row in ids_df.collect()])
    assert collect_sorted_tuples(ids_df.drop("drawn_id")) == collect_sorted_tuples(
        stamps.generate_scenario_numbers(spark, data_dir)
    )
    result_df = stamps.add_scenario_dates_and_ids(spark, data_dir)
    assert result_df.columns == [
        RandomColumnSpec.date_column,
        RandomColumnSpec.id_column,
        *source_df.columns,
    ]
    assert_matches_sql(
        result_df.select(source_df.columns), "FROM scenario_factors", data_dir
    )


def test_amplified_quotes_are_twenty_copies_with_independent_random_values(
    spark, data_dir
):
    rows = volume.table_amplify(spark, data_dir).collect()
    source_df = read_table(spark, data_dir, "policy_quotes").select(
        "quote_id", "product", "premium"
    )
    assert Counter(row[2:] for row in rows) == Counter(
        collect_sorted_tuples(source_df) * 20
    )
    assert_uniform_ids([row.TransactionID for row in rows])
    pairs = [(day, digit) for day in WEEK_DATES for digit in "0123456789"]
    assert_uniform([(row[0], row.TransactionID[-1]) for row in rows], pairs)


def test_daily_table_counts_rows_per_product_and_day(spark, data_dir):
    quotes_df = read_table(spark, data_dir, "policy_quotes")
    product_counts = dict(quotes_df.groupBy("product").count().collect())
    rows = volume.amplify_daily_table(spark, data_dir).collect()
    assert len(rows) == 7 * len(product_counts)
    for product, count in product_counts.items():
        group = [row for row in rows if row.product == product]
        assert sorted(row[0] for row in group) == WEEK_DATES
        assert {row.product_rows for row in group} == {
            sum(row.row_count for row in group),
            20 * count,
        }
        tolerance = 1 + 1.75 * math.sqrt(20 * count)
        assert all(abs(row.row_count - 20 * count / 7) <= tolerance for row in group)


def test_amplify_rows_is_deterministic_per_seed_and_preserves_values(
    spark, awkward_dir
):
    def collect_reprs(df):
        return sorted(map(repr, df.collect()))

    quotes_df = read_table(spark, awkward_dir, "policy_quotes")
    quotes_df = quotes_df.withColumn("tags", create_map(lit("a"), "product"))
    result_df = amplify_rows(quotes_df, 2, seed=1)
    assert collect_reprs(result_df) == collect_reprs(
        amplify_rows(quotes_df.repartition(5), 2, seed=1)
    )
    assert collect_reprs(result_df) != collect_reprs(amplify_rows(quotes_df, 2, seed=2))
    assert collect_reprs(result_df.select(quotes_df.columns)) == collect_reprs(
        quotes_df.union(quotes_df)
    )


def test_amplify_rows_preserves_rows_with_colliding_hashes(spark):
    df = spark.createDataFrame([(1, None), (None, 1)], "a INT, b INT")
    assert collect_sorted_tuples(
        amplify_rows(df, 1, seed=1).select("a", "b")
    ) == collect_sorted_tuples(df)


def test_rejects_source_column_conflicting_with_generated_column(spark, work):
    source = work.store("source", spark.range(1).toDF("transactionid"))
    with pytest.raises(SchemaMismatch):
        amplify_table(spark, source, work.table("grown"))
    assert not tables.exists(spark, work.table("grown"))


def test_resumed_job_matches_uninterrupted_run(spark, work):
    source = work.store("source", spark.range(50))
    target = work.table("grown")
    fail_expr = when(
        (col("round_no") == 2) & (col("id") == 49), raise_error("made to fail")
    )

    def run_job(run_id):
        state_dir = work.path("state")
        amplify_resumably(
            spark, source, target, state_dir, 3, seed=5, audit_columns={"run": run_id}
        )

    with pytest.raises(Exception, match="made to fail"):
        run_job(fail_expr.otherwise(1))
    run_job(lit(2))
    run_job(lit(3))
    df = tables.read(spark, target)
    assert collect_sorted_tuples(df.groupBy("round_no", "run").count()) == [
        (1, 1, 50),
        (2, 2, 50),
        (3, 2, 50),
    ]
    assert collect_sorted_tuples(df.drop("round_no", "run")) == collect_sorted_tuples(
        amplify_rows(spark.range(50), 3, seed=5)
    )

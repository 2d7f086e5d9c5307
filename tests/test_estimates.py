"""Validate approximations and model outputs against exact results and held-out labels."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from quaywork.feed.messages import approx_distinct_messages
from quaywork.operators.profiling import find_hot_keys, profile_columns
from quaywork.operators.regression import fit_least_squares
from quaywork.quotes import scoring
from quaywork.risk import analysis
from quaywork.risk.crosschecks import valid_rows_sql
from quaywork.sinks import tables
from quaywork.sources.parquet import read_table
from tests.support import run_duckdb_query, collect_sorted_tuples


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    subquery = valid_rows_sql("scenario_pnl", distinct=False)
    sql = f"SELECT jobid, list(total_pl ORDER BY total_pl) AS totals FROM ({subquery}) GROUP BY jobid"
    totals_by_job = {
        row["jobid"]: row["totals"]
        for row in run_duckdb_query(sql, data_dir).to_pylist()
    }
    actual = collect_sorted_tuples(analysis.approx_pl_quantiles(spark, data_dir))
    expected_keys = [
        (job, per_mille)
        for job in sorted(totals_by_job)
        for per_mille in (1, 10, 50, 500)
    ]
    assert [row[:2] for row in actual] == expected_keys
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for job, per_mille, count, value in actual:
        min_rank = bisect_left(totals_by_job[job], value) + 1
        max_rank = bisect_right(totals_by_job[job], value)
        target_rank = count * per_mille / 1000
        tolerance = 1 + count / 2000
        assert count == len(totals_by_job[job]) and min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = """
    SELECT sub_name, published_at::DATE AS day,
           [count(*), count(DISTINCT message_id), count(DISTINCT payload)] AS counts
    FROM feed_messages GROUP BY sub_name, ROLLUP (day)
    """
    rows = run_duckdb_query(sql, data_dir).to_pylist()
    expected = {(row["sub_name"], row["day"]): row["counts"] for row in rows}
    actual = {
        row[:2]: row[2:] for row in approx_distinct_messages(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (deliveries, *estimates) in actual.items():
        assert deliveries == expected[key][0]
        assert estimates == pytest.approx(expected[key][1:], rel=0.05, abs=2)


@pytest.mark.parametrize("hot", ["id < 500", "id >= 49500", "id % 100 = 7"])
def test_detects_hot_key_at_threshold_in_high_cardinality_column(spark, hot):
    df = spark.range(50_000, numPartitions=5).selectExpr(f"IF({hot}, -1, id) AS key")
    assert collect_sorted_tuples(find_hot_keys(df, "key")) == [("-1", 500, 50_000)]


def test_empty_table_has_profile_and_no_hot_keys(spark):
    empty_df = spark.createDataFrame([], "a STRING, b ARRAY<INT>")
    assert collect_sorted_tuples(profile_columns(empty_df)) == [("a", 0, 0, 0, 0, None)]
    assert find_hot_keys(empty_df, "a").isEmpty()


def test_regression_matches_numpy(spark, data_dir):
    sql = f"""
    SELECT jobid, list([1, credit_shock, rate_shock, equity_shock, total_pl]) AS matrix
    FROM ({valid_rows_sql("scenario_pnl")}) JOIN scenario_factors USING (scenarioid)
    WHERE isfinite(credit_shock + rate_shock + equity_shock) GROUP BY jobid HAVING count(*) >= 30
    """
    rows = run_duckdb_query(sql, data_dir).to_pylist()
    matrices_by_job = {row["jobid"]: np.array(row["matrix"]) for row in rows}
    actual = collect_sorted_tuples(analysis.job_factor_regression(spark, data_dir))
    assert [row[0] for row in actual] == sorted(matrices_by_job)
    for job, count, *coefficients, r_squared in actual:
        x = matrices_by_job[job][:, :-1]
        y = matrices_by_job[job][:, -1]
        solution = np.linalg.lstsq(x, y)[0]
        assert count == len(y)
        assert coefficients == pytest.approx(solution, rel=1e-7, abs=1e-7)
        expected_r_squared = (
            1 - np.var(y - x @ solution) / np.var(y) if np.ptp(y) else None
        )
        assert r_squared == pytest.approx(expected_r_squared, abs=1e-9)


def test_rank_deficient_regression_returns_nulls(spark):
    df = spark.range(300).selectExpr(
        "id % 3 AS kind",
        "sin(id) AS a",
        "CASE kind WHEN 0 THEN 0.1 WHEN 1 THEN 3 * a + 0.7 ELSE cos(id) END AS b",
        "5 + 2 * a - b AS y",
    )
    constant, collinear, full_rank = collect_sorted_tuples(
        fit_least_squares(df, ["kind"], "y", ["a", "b"])
    )
    assert constant[2:] == collinear[2:] == (None,) * 4
    assert full_rank[2:] == pytest.approx((5, 2, -1, 1))


def test_scoring_meets_auc_and_calibration_thresholds_on_test_split(spark, sample_dir):
    scores_pdf = scoring.quote_purchase_scoring(spark, sample_dir).toPandas()
    quote_ids_df = (
        read_table(spark, sample_dir, "policy_quotes").select("quote_id").distinct()
    )
    assert sorted(scores_pdf.quote_id) == [
        quote_id for (quote_id,) in collect_sorted_tuples(quote_ids_df)
    ]
    assert ((scores_pdf.split == "unlabelled") == scores_pdf.purchased.isna()).all()
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    is_purchased = test_pdf.purchased.astype(bool)
    mean_negatives_outranked = (
        test_pdf.score.rank()[is_purchased].mean() - (is_purchased.sum() + 1) / 2
    )
    assert len(test_pdf) >= 300
    assert mean_negatives_outranked / (~is_purchased).sum() >= 0.8
    assert test_pdf.score.mean() == pytest.approx(is_purchased.mean(), abs=0.05)


def test_scoring_avoids_label_leakage_and_handles_edge_cases(spark, work, awkward_dir):
    quotes_df = read_table(spark, awkward_dir, "policy_quotes")
    is_test = col("quoted_at").cast("date") >= scoring.FIRST_TEST_DAY

    def compute_scores(name, label):
        labelled_df = quotes_df.withColumn("purchased", label)
        scoring.score_quotes(labelled_df, work.path(name), work.table(name))
        scores = collect_sorted_tuples(
            tables.read(spark, work.table(name)).select("quote_id", "score")
        )
        assert all(0 <= score <= 1 for _, score in scores)
        return scores

    purchased = col("purchased")
    assert compute_scores("given", purchased) == compute_scores(
        "flipped", purchased != is_test
    )
    assert {
        score for _, score in compute_scores("untrained", when(is_test, purchased))
    } == {0.5}

"""Per-job result statistics that scale to jobs of any size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, count, inline, lit, percentile_approx

from quaywork.functions.casts import is_finite
from quaywork.operators.regression import fit_least_squares
from quaywork.operators.skew import join_lookup
from quaywork.risk.results import filter_valid_results
from quaywork.sources.parquet import read_table

PER_MILLES = (1, 10, 50, 500)

# An approximate quantile's rank error is at most 1 / QUANTILE_ACCURACY of the job's row count.
QUANTILE_ACCURACY = 10_000

BETAS = {
    "credit_shock": "credit_beta",
    "rate_shock": "rate_beta",
    "equity_shock": "equity_beta",
}
MIN_RESULTS_FOR_FIT = 30


def approx_pl_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of each job's total P&L using mergeable sketches."""
    probabilities = [per_mille / 1000 for per_mille in PER_MILLES]
    by_job = filter_valid_results(read_table(spark, data_dir, "scenario_pnl")).groupBy(
        "jobid"
    )
    estimates = by_job.agg(
        count(lit(1)).alias("result_count"),
        percentile_approx("total_pl", probabilities, QUANTILE_ACCURACY).alias(
            "quantile_pl"
        ),
    )
    quantiles = arrays_zip(lit(list(PER_MILLES)).alias("per_mille"), "quantile_pl")
    return estimates.select("jobid", "result_count", inline(quantiles)).select(
        "jobid", "per_mille", "result_count", "quantile_pl"
    )


def job_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's sensitivity to credit, rate and equity shocks by least squares."""
    results = filter_valid_results(read_table(spark, data_dir, "scenario_pnl"))
    factors = read_table(spark, data_dir, "scenario_factors")
    for shock in BETAS:
        factors = factors.filter(is_finite(col(shock)))
    joined = join_lookup(
        results.distinct(), factors, ["scenarioid"], "inner", sample_from=results
    )
    fits = fit_least_squares(joined, ["jobid"], "total_pl", list(BETAS))
    return fits.filter(col("row_count") >= MIN_RESULTS_FOR_FIT).withColumnsRenamed(
        {"row_count": "result_count", **BETAS}
    )

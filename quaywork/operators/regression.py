"""Ordinary least squares regression for all groups of a table at once."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_pop, lit, try_divide, when

# A feature is collinear if the preceding features explain all but this fraction of its variance.
COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Regress `target` on `features` with an intercept, per group. Values must be non-null.

    Returns `row_count`, `intercept`, a coefficient column named after each feature and `r_squared`.
    All but the count are null if the fit is not unique; `r_squared` is also null if the target is
    constant. One partial aggregation reduces each group to its covariance matrix, regardless of
    group size. Gauss-Jordan elimination then runs as column expressions.
    """
    variables = [*features, target]
    target_idx = len(features)
    indices = range(len(variables))

    def cell(row: int, col: int) -> Column:
        return F.col(f"cell_{row}_{col}")

    def covariance(row: int, col: int) -> Column:
        # Merging partial means introduces rounding error, so detect constants by their range.
        first = variables[min(row, col)]
        second = variables[max(row, col)]
        both_vary = (F.min(first) < F.max(first)) & (F.min(second) < F.max(second))
        return when(both_vary, covar_pop(first, second)).otherwise(0.0)

    fits = df.groupBy(*keys).agg(
        count(lit(1)).alias("row_count"),
        *(avg(name).alias(f"mean_{i}") for i, name in enumerate(variables)),
        *(covariance(i, i).alias(f"variance_{i}") for i in indices),
        *(
            covariance(row, col).alias(f"cell_{row}_{col}")
            for row, col in product(indices, indices)
        ),
    )
    for step in range(target_idx):
        # A null pivot propagates to all subsequent results.
        residual_var = cell(step, step)
        pivot = when(
            residual_var > COLLINEARITY_TOLERANCE * F.col(f"variance_{step}"),
            residual_var,
        )
        updated_cells = {}
        for row, col in product(indices, indices[step + 1 :]):
            scaled = cell(step, col) / pivot
            value = scaled if row == step else cell(row, col) - cell(row, step) * scaled
            updated_cells[f"cell_{row}_{col}"] = value
        fits = fits.withColumns(updated_cells)

    mean_contribution = sum(
        cell(i, target_idx) * F.col(f"mean_{i}") for i in range(target_idx)
    )
    return fits.select(
        *keys,
        "row_count",
        (F.col(f"mean_{target_idx}") - mean_contribution).alias("intercept"),
        *(cell(i, target_idx).alias(name) for i, name in enumerate(features)),
        (
            1
            - try_divide(
                F.abs(cell(target_idx, target_idx)), F.col(f"variance_{target_idx}")
            )
        ).alias("r_squared"),
    )

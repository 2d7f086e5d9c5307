"""Train a purchase prediction model and score every quote with it.

The model is a logistic regression, saved as an intercept and a short list of weights. Training
and scoring share the same feature expressions to prevent training-serving skew.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    count_if,
    lit,
    log,
    log1p,
    lower,
    pmod,
    trim,
    when,
    xxhash64,
)

from quaywork import filesystem
from quaywork.operators.transforms import Transform, apply_transform
from quaywork.quotes.copies import SOURCE
from quaywork.sinks import tables
from quaywork.sources.parquet import read_table
from quaywork.sources.task_files import FileSystemResolver
from quaywork.workspace import Workspace, materialize

FIRST_TEST_DAY = "2021-01-11"
SCORE_SCHEMA = "quote_id BIGINT, split STRING, purchased BOOLEAN, score DOUBLE"

# Number of feature hashing buckets for products. Hashing handles unseen products automatically.
PRODUCT_SLOTS = 32

# L2 penalty in units of training rows: it stabilizes small samples and shrinks for large ones.
PRIOR_ROWS = 2.0


def features() -> Column:
    """Build an array of finite features, with indicators for missing or out-of-range values."""
    drivers = F.col("drivers")
    premium = F.col("premium")
    worth = F.col("vehicle.worth")
    built = F.col("vehicle.built")
    min_age = array_min(drivers["age"])
    max_claims = array_max(drivers["claims"])
    # Each feature is near 0 for a typical quote, so missing values are imputed with 0.
    base_features = [
        when(premium > 0, log(premium.cast("double") / 600)),
        when(worth.between(1, 1e9), log(worth / 10_000)),
        when(built.between(1900, 2100), (built - 2015) / 10),
        when(min_age.between(1, 120), log(min_age / 35)),
        min_age < 25,
        when(max_claims >= 0, log1p(max_claims)),
        log1p(array_size(drivers)),
        log1p(array_size("addons")),
    ]
    bucket = pmod(xxhash64(lower(trim("product"))), lit(PRODUCT_SLOTS))
    flags = [col.isNull() for col in base_features] + [
        bucket == i for i in range(PRODUCT_SLOTS)
    ]
    return array(
        *(coalesce(col.cast("double"), lit(0.0)) for col in base_features + flags)
    )


def build_examples(
    quotes: DataFrame, first_test_day: str = FIRST_TEST_DAY
) -> DataFrame:
    """Deduplicate quotes and derive `features` and `split` (`train`, `test` or `unlabelled`)."""
    split = (
        when(F.col("purchased").isNull(), "unlabelled")
        .when(F.col("quoted_at") < lit(first_test_day).cast("timestamp_ntz"), "train")
        .otherwise("test")
    )
    return quotes.dropDuplicates(["quote_id"]).select(
        "quote_id", split.alias("split"), "purchased", features().alias("features")
    )


def train_model(examples: DataFrame, model_path: str) -> None:
    """Fit on the `train` split from `build_examples` and save the model as a new JSON file."""
    train_df = examples.filter(F.col("split") == "train").select(
        array_to_vector("features").alias("features"),
        F.col("purchased").cast("double").alias("label"),
    )
    count, positives = train_df.agg(
        F.count(lit(1)), count_if(F.col("label") == 1)
    ).first()
    if 0 < positives < count:
        # Iteratively reweighted least squares takes a few passes; gradient methods take dozens.
        glm = GeneralizedLinearRegression(
            family="binomial", regParam=PRIOR_ROWS / count, tol=1e-4
        )
        fitted = glm.fit(train_df)
        intercept = fitted.intercept
        weights = fitted.coefficients.toArray()
    else:
        intercept = np.log((positives + 1) / (count - positives + 1))
        weights = []
    # Round away floating-point differences caused by nondeterministic task completion order.
    model = {"intercept": round(intercept, 8), "weights": np.round(weights, 8).tolist()}
    filesystem.write_text(examples.sparkSession, model_path, json.dumps(model))


class PurchaseScorer(Transform):
    """Replace `features` with `score`, the purchase probability predicted by a saved model."""

    def __init__(self, model_path: str) -> None:
        self._path = model_path
        self._model: dict | None = None

    def setup(self) -> None:
        with FileSystemResolver().open(self._path) as file:
            self._model = json.loads(file.read())

    def process_bundle(
        self, batch: pa.RecordBatch, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        log_odds = np.full(batch.num_rows, self._model["intercept"])
        if weights := self._model["weights"]:
            feature_matrix = (
                batch["features"].flatten().to_numpy().reshape(-1, len(weights))
            )
            log_odds += (feature_matrix * weights).sum(axis=1)
        score = pa.array((1 + np.tanh(log_odds / 2)) / 2)
        yield batch.append_column("score", score).select(schema.names)

    def teardown(self) -> None:
        self._model = None


def score_quotes(quotes: DataFrame, model_path: str, table: str) -> None:
    """Train on the `train` split, save the model and overwrite `table` with all quote scores."""
    model_path = filesystem.qualify_path(quotes.sparkSession, model_path)
    examples = materialize(build_examples(quotes))
    train_model(examples, model_path)
    tables.replace(
        apply_transform(examples, PurchaseScorer(model_path), SCORE_SCHEMA), table
    )


def quote_purchase_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's split, label and predicted purchase probability."""
    ws = Workspace.create(spark)
    score_quotes(
        read_table(spark, data_dir, SOURCE), ws.path("model.json"), ws.table("scores")
    )
    return tables.read(spark, ws.table("scores"))

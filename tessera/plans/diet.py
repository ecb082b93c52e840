"""Diet trial jobs: the feature matrix and a least-squares weight model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.models import least_squares
from tessera.sources import read_table

FEATURES = ["gender", "age", "height", "pre_weight", "diet"]
LABEL = "weight6weeks"


def diet_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Each participant's features as an array of doubles and the weight label; no row dropped."""
    trials = read_table(spark, root, "diet_trials")
    return trials.select(
        "person", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"), F.col(LABEL).alias("label")
    )


def diet_weight_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients of weight after six weeks on the complete participant rows."""
    trials = read_table(spark, root, "diet_trials")
    complete = trials.dropna(subset=FEATURES + [LABEL])
    model = least_squares(complete, FEATURES, LABEL)
    rows = model.summary.numInstances
    terms = [("intercept", float(model.intercept))] + list(zip(FEATURES, map(float, model.coefficients.toArray())))
    return spark.createDataFrame([(t, c, int(rows)) for t, c in terms], "term string, coefficient double, rows bigint")

"""Tabular models: ordinal codes, dominant-value pruning, least squares, chi-squared scores,
neighbour votes and the metrics that score them.

Fits are distributed aggregations that return only column-level state (dictionaries, sums,
coefficients) to the driver; scoring stays a lazy transform on the executors.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.aggregate import dominant_share
from tessera.operators.columns import quoted
from tessera.operators.ordering import number_rows


def _distinct_values(train: DataFrame, cols: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), quoted(c).cast("string").alias("value")) for c in cols])
    return train.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()


def ordinal_encode(train: DataFrame, df: DataFrame, cols: list[str]) -> DataFrame:
    """Code each of ``cols`` in ``df`` as 0..n-1 by the sorted distinct values of ``train``.

    Values are sorted in code-point order. Null becomes 0 and a value absent from ``train``
    becomes n. The values of all columns are numbered together on the cluster and written out;
    Spark knows the size of the files and picks each column's join by it.
    """
    dictionary = number_rows(_distinct_values(train, cols), [F.col("column_name").asc(), F.col("value").asc()], "place")
    sizes = dictionary.groupBy("column_name").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    found = {r["column_name"]: (r["first"], r["n"]) for r in sizes.collect()}  # one row per column
    out = df
    for c in cols:
        first, n = found.get(c, (0, 0))
        codes = dictionary.where(F.col("column_name") == c).select(F.col("value").alias("_value"), (F.col("place") - first).alias("_code"))
        code = F.when(quoted(c).isNull(), F.lit(0)).otherwise(F.coalesce("_code", F.lit(n)))
        out = out.join(codes, quoted(c).cast("string") == F.col("_value"), "left").withColumn(c, code.cast("int")).drop("_value", "_code")
    return out


def dominance(train: DataFrame, features: list[str], threshold: float = 0.9) -> DataFrame:
    """Per feature, the share of its most frequent value and whether it is above ``threshold``."""
    shares = dominant_share(train, features)
    return shares.withColumn("dropped", F.col("dominant_share") > threshold)


def pruned_features(train: DataFrame, features: list[str], threshold: float = 0.9) -> list[str]:
    """``features`` without those whose dominant share is strictly above ``threshold``."""
    dropped = {r["column_name"] for r in dominance(train, features, threshold).where("dropped").collect()}
    return [f for f in features if f not in dropped]


def least_squares(train: DataFrame, features: list[str], label: str):
    """Unpenalised least squares with an intercept (normal equations, one distributed pass)."""
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(
        train.select(*[quoted(f).cast("double").alias(f) for f in features], quoted(label).cast("double").alias("_label"))
    )
    model = LinearRegression(
        featuresCol="_features", labelCol="_label", solver="normal", regParam=0.0, elasticNetParam=0.0
    ).fit(assembled)
    return model


def predict_linear(model, df: DataFrame, features: list[str], name: str) -> DataFrame:
    """``df`` with the linear prediction as column ``name``, computed as a native expression."""
    terms = [F.lit(float(w)) * quoted(f).cast("double") for w, f in zip(model.coefficients.toArray(), features)]
    return df.withColumn(name, reduce(lambda a, b: a + b, terms, F.lit(float(model.intercept))))


def omission_errors(train: DataFrame, test: DataFrame, features: list[str], label: str) -> DataFrame:
    """Per feature, the mean squared test error of least squares fitted with and without it.

    Every model follows from the same means and covariances, so one pass over ``train`` serves all
    fits; only that matrix, one row and column per feature, reaches the driver. One pass over
    ``test`` measures all models. Returns ``feature, mse_without, mse_full``; errors are null if
    ``test`` is empty. A model without any feature predicts the mean of ``label`` in training.
    """
    if not features:
        return test.sparkSession.createDataFrame([], "feature string, mse_without double, mse_full double")
    values = [quoted(c).cast("double") for c in [*features, label]]
    size = len(values)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = train.agg(*[F.avg(v) for v in values], *[F.covar_pop(values[i], values[j]) for i, j in pairs]).first()
    sums = np.nan_to_num(np.array(found, dtype=float))
    means, covariance = sums[:size], np.zeros((size, size))
    for (i, j), value in zip(pairs, sums[size:]):
        covariance[i, j] = covariance[j, i] = value
    spread = np.sqrt(covariance.diagonal())
    scale = np.where(spread > 0, spread, 1.0)
    covariance /= np.outer(scale, scale)

    def squared_error(kept: list[int]) -> Column:
        weights = np.linalg.lstsq(covariance[np.ix_(kept, kept)], covariance[kept, -1], rcond=1e-12)[0] if kept else []
        terms = [F.lit(float(w * scale[-1] / scale[i])) * (values[i] - float(means[i])) for i, w in zip(kept, weights)]
        return F.pow(values[-1] - reduce(lambda a, b: a + b, terms, F.lit(float(means[-1]))), 2)

    every = list(range(len(features)))
    models = [every, *[[i for i in every if i != left_out] for left_out in every]]
    errors = test.agg(*[F.avg(squared_error(kept)).alias(f"_error{n}") for n, kept in enumerate(models)])
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f"_error{n}").alias("mse_without")) for n, f in enumerate(features, 1)]
    return errors.select(F.explode(F.array(*rows)).alias("row"), F.col("_error0").alias("mse_full")).select("row.*", "mse_full")


def chi2_scores(train: DataFrame, features: list[str], label: str, k: int = 8) -> DataFrame:
    """Chi-squared score of each non-negative feature against the classes of ``label``.

    For class c and feature f: O = sum of f over c's rows, E = (rows of c / rows) * sum of f.
    The score is the sum over classes of (O - E)^2 / E, null when f sums to 0. One
    aggregation per class yields a table of classes x features; the rest runs on that table.
    Ranks order scores descending (nulls last), ties going to the later feature; the first
    ``k`` are selected.
    """
    per_class = train.groupBy(quoted(label).alias("_class")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(quoted(f)).cast("double").alias(f"_s{i}") for i, f in enumerate(features)]
    )
    stacked = per_class.select(
        "_class",
        "_n",
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("_pos"), F.col(f"_s{i}").alias("_o")) for i, f in enumerate(features)])),
    )
    by_feature = Window.partitionBy("feature")
    expected = F.col("_n") / F.sum("_n").over(by_feature) * F.sum("_o").over(by_feature)
    terms = stacked.withColumn("_e", expected)
    scores = terms.groupBy("feature", "_pos").agg(
        F.sum(F.try_divide(F.pow(F.col("_o") - F.col("_e"), 2), F.when(F.col("_e") != 0, F.col("_e")))).alias("score"),
        F.sum("_o").alias("_total"),
    )
    scores = scores.withColumn("score", F.when(F.col("_total") != 0, F.col("score")))
    rank = Window.orderBy(F.col("score").desc_nulls_last(), F.col("_pos").desc())
    ranked = scores.withColumn("rank", F.row_number().over(rank))
    return ranked.select("feature", "score", "rank", (F.col("rank") <= min(k, len(features))).alias("selected"))


def majority_vote(neighbours: DataFrame) -> DataFrame:
    """Per test row, the label most neighbours hold; a tie goes to the smallest label."""
    votes = neighbours.groupBy("test_key", "train_label").agg(F.count(F.lit(1)).alias("_votes"))
    return votes.groupBy("test_key").agg(
        F.max_by("train_label", F.struct(F.col("_votes"), -F.col("train_label"))).alias("predicted")
    )


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Mean squared error, Pearson's r (null when either side is constant) and the row count."""
    y, p = quoted(label).cast("double"), quoted(prediction).cast("double")
    return df.agg(
        F.avg(F.pow(y - p, 2)).alias("mse"),
        F.try_divide(F.covar_pop(y, p), F.when((F.stddev_pop(y) * F.stddev_pop(p)) != 0, F.stddev_pop(y) * F.stddev_pop(p))).alias("pearson_r"),
        F.count(F.lit(1)).alias("test_rows"),
    )


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per (actual, predicted) pair over every label seen on either side, zeros included.

    The label grid comes from one aggregated row of label sets exploded twice, so it is the
    size of the label set squared and nothing else.
    """
    pairs = df.select(quoted(label).alias("actual"), quoted(prediction).alias("predicted"))
    counts = pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("sites"))
    labels = counts.agg(
        F.array_sort(F.array_distinct(F.array_compact(F.concat(F.collect_set("actual"), F.collect_set("predicted"))))).alias("_l")
    )
    grid = labels.select(F.explode("_l").alias("actual"), "_l").select("actual", F.explode("_l").alias("predicted"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("sites", F.lit(0)).alias("sites")
    )


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Per label precision and recall (0 when undefined) and overall accuracy, from confusion counts.

    Each confusion cell counts once as its actual label and once as its predicted label; one
    aggregation per label gives the hits and both denominators, and accuracy is a sum over
    the per-label rows (one per label).
    """
    hit = F.when(F.col("actual") == F.col("predicted"), F.col("sites")).otherwise(0)
    roles = confusion.select(
        F.inline(
            F.array(
                F.struct(F.col("actual").alias("rating"), hit.alias("_tp"), F.col("sites").alias("_actual"), F.lit(0).cast("bigint").alias("_pred")),
                F.struct(F.col("predicted").alias("rating"), F.lit(0).cast("bigint").alias("_tp"), F.lit(0).cast("bigint").alias("_actual"), F.col("sites").alias("_pred")),
            )
        )
    )
    per_label = roles.groupBy("rating").agg(F.sum("_tp").alias("_tp"), F.sum("_actual").alias("_actual"), F.sum("_pred").alias("_pred"))
    everything = Window.partitionBy()
    accuracy = F.try_divide(F.sum("_tp").over(everything).cast("double"), F.when(F.sum("_actual").over(everything) > 0, F.sum("_actual").over(everything)))
    return per_label.select(
        "rating",
        F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.when(F.col("_pred") > 0, F.col("_pred"))), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.when(F.col("_actual") > 0, F.col("_actual"))), F.lit(0.0)).alias("recall"),
        F.coalesce(accuracy, F.lit(0.0)).alias("accuracy"),
    )


def grouped_trend(df: DataFrame, by: str, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group: slope, intercept and rows used."""
    return df.where(quoted(by).isNotNull()).groupBy(quoted(by)).agg(
        F.regr_slope(quoted(y), quoted(x)).alias("slope"),
        F.regr_intercept(quoted(y), quoted(x)).alias("intercept"),
        F.regr_count(quoted(y), quoted(x)).alias("n"),
    )

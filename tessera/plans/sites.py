"""Cash-machine site models: encode, prune, regress revenue, classify rating, and report.

All fits use the ``train`` split and are applied to ``test``. Text features are coded by
their sorted training values (:func:`tessera.operators.models.ordinal_encode`); features
whose most frequent training value covers more than 90% of rows are pruned; revenue is fitted
by least squares; the rating is predicted by a 20-nearest-neighbour vote on the eight
features with the highest chi-squared scores.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.columns import quoted
from tessera.operators.models import (
    chi2_scores,
    classification_metrics,
    confusion_counts,
    dominance,
    grouped_trend,
    least_squares,
    majority_vote,
    omission_errors,
    ordinal_encode,
    predict_linear,
    pruned_features,
    regression_metrics,
)
from tessera.operators.neighbours import nearest_neighbours
from tessera.operators.ordering import number_rows, shuffle_rows
from tessera.session import output_dir, staged
from tessera.sources import read_table, write_ordered_delimited

TEXT_FEATURES = [
    "atm_zone",
    "school_around",
    "atm_placement",
    "atm_type",
    "atm_location_type",
    "atm_looks",
    "atm_attached_to",
    "day_type",
]
NOT_FEATURES = ["site_id", "split", "revenue", "rating"]
NOT_REVENUE_FEATURES = NOT_FEATURES + ["average_wait_time", "day_type"]
NEIGHBOURS = 20
SELECTED = 8


def _sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "atm_sites")


def encoded_sites(spark: SparkSession, root: str) -> DataFrame:
    """Both splits with text features coded by the sorted training values."""
    sites = _sites(spark, root)
    return ordinal_encode(sites.where(F.col("split") == "train"), sites, TEXT_FEATURES)


def _model_input(spark: SparkSession, root: str) -> DataFrame:
    """The encoded sites, written out: a model run reads them in several passes (pruning,
    scoring, fitting, searching), none of which should encode them again."""
    return staged(encoded_sites(spark, root), "encoded-sites")


def _features(df: DataFrame, excluded: list[str]) -> list[str]:
    return [c for c in df.columns if c not in excluded]


def atm_ordinal_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every site with its text features as integer codes fitted on the training split."""
    return encoded_sites(spark, root)


def atm_feature_dominance(spark: SparkSession, root: str) -> DataFrame:
    """Per feature, the training share of its most frequent code and whether it is pruned."""
    encoded = encoded_sites(spark, root)
    train = encoded.where(F.col("split") == "train")
    return dominance(train, _features(encoded, NOT_FEATURES))


def _split(encoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    return encoded.where(F.col("split") == "train"), encoded.where(F.col("split") == "test")


def revenue_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Test sites with ``revenue`` and the least-squares ``predicted_revenue``."""
    encoded = _model_input(spark, root)
    train, test = _split(encoded)
    features = pruned_features(train, _features(encoded, NOT_REVENUE_FEATURES))
    model = least_squares(train, features, "revenue")
    return predict_linear(model, test, features, "predicted_revenue")


def atm_revenue_prediction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predicted revenue of each test site, also written as delimited text in site order."""
    predictions = revenue_predictions(spark, root).select("site_id", "predicted_revenue")
    write_ordered_delimited(predictions, out or output_dir(spark, "atm_revenue_prediction", root, tables=["atm_sites"]), ["site_id"], ["predicted_revenue"])
    return predictions


def atm_revenue_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared error and Pearson's r of the revenue predictions on the test split."""
    return regression_metrics(revenue_predictions(spark, root), "revenue", "predicted_revenue")


def atm_revenue_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much each site feature helps to predict revenue: the test error with it and without it."""
    encoded = _model_input(spark, root)
    train, test = _split(encoded)
    return omission_errors(train, test, pruned_features(train, _features(encoded, NOT_REVENUE_FEATURES)), "revenue")


def _rating_features(encoded: DataFrame, train: DataFrame) -> list[str]:
    return pruned_features(train, _features(encoded, NOT_FEATURES))


def atm_chi2_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chi-squared score of each kept feature against the rating, and the eight selected."""
    encoded = encoded_sites(spark, root)
    train, _ = _split(encoded)
    return chi2_scores(train, _rating_features(encoded, train), "rating", SELECTED)


def _selected(encoded: DataFrame) -> list[str]:
    """The features that score highest against the rating in training, best first."""
    train, _ = _split(encoded)
    scores = chi2_scores(train, _rating_features(encoded, train), "rating", SELECTED)
    return [r["feature"] for r in scores.where("selected").orderBy("rank").collect()]


def rating_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest training sites of every test site on the selected features."""
    encoded = _model_input(spark, root)
    train, test = _split(encoded)
    return nearest_neighbours(train, test, _selected(encoded), "site_id", "rating", NEIGHBOURS)


def atm_rating_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Each test site's twenty nearest training sites by Manhattan distance."""
    found = rating_neighbours(spark, root)
    return found.select(
        F.col("test_key").alias("test_site_id"),
        F.col("neighbour_rank").cast("int").alias("neighbour_rank"),
        F.col("train_key").alias("train_site_id"),
        "distance",
        F.col("train_label").alias("train_rating"),
    )


def rating_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Test sites with ``rating`` and the neighbour vote ``predicted_rating``.

    Written out: the predictions feed a file, confusion counts and metrics, none of which
    should repeat the neighbour search.
    """
    votes = majority_vote(rating_neighbours(spark, root))
    test = _sites(spark, root).where(F.col("split") == "test").select("site_id", "rating")
    joined = test.join(votes.withColumnRenamed("test_key", "site_id"), "site_id", "left")
    return staged(joined.withColumnRenamed("predicted", "predicted_rating"), "predicted-ratings")


def atm_rating_prediction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predicted rating of each test site, also written as delimited text in site order."""
    predictions = rating_predictions(spark, root).select("site_id", "predicted_rating")
    write_ordered_delimited(predictions, out or output_dir(spark, "atm_rating_prediction", root, tables=["atm_sites"]), ["site_id"], ["predicted_rating"])
    return predictions


def atm_rating_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Test sites per (actual, predicted) rating, zeros included."""
    return confusion_counts(rating_predictions(spark, root), "rating", "predicted_rating")


def atm_rating_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-rating precision and recall and overall accuracy on the test split."""
    return classification_metrics(atm_rating_confusion(spark, root))


def atm_rating_tuning(
    spark: SparkSession, root: str, choices: tuple[int, ...] = (5, 10, 20, 40), folds: int = 5
) -> DataFrame:
    """Accuracy of the rating classifier for several numbers of neighbours, by cross-validation.

    Training sites are dealt to ``folds`` folds in order of their id. Encoding, pruning and
    feature selection are fitted anew without each fold, side by side. One search over all folds
    finds the most neighbours that any choice needs; smaller choices use the nearest of them.
    """
    train = number_rows(_sites(spark, root).where(F.col("split") == "train"), [F.col("site_id").asc()])

    def prepare(fold: int) -> DataFrame:
        split = F.when(F.col("position") % folds == fold, "test").otherwise("train")
        sites = train.withColumn("split", split).drop("position")
        encoded = staged(ordinal_encode(sites.where(F.col("split") == "train"), sites, TEXT_FEATURES), "encoded-sites")
        selected = _selected(encoded)
        # Where fewer features are left, the others make no difference.
        points = [(quoted(selected[i]) if i < len(selected) else F.lit(0)).cast("double").alias(f"feature{i}") for i in range(SELECTED)]
        return encoded.select(F.lit(fold).alias("fold"), "split", "site_id", "rating", *points)

    with ThreadPoolExecutor(folds) as pool:  # each fold runs several small jobs
        prepared = reduce(DataFrame.unionAll, pool.map(prepare, range(folds)))
    points = [f"feature{i}" for i in range(SELECTED)]
    nearest = staged(nearest_neighbours(*_split(prepared), points, "site_id", "rating", max(choices), "fold"), "nearest-sites")
    votes = [majority_vote(nearest.where(F.col("neighbour_rank") <= k)).withColumn("neighbours", F.lit(k)) for k in choices]
    actual = train.select(F.col("site_id").alias("test_key"), "rating")
    right = reduce(DataFrame.unionAll, votes).join(actual.hint("merge"), "test_key").groupBy("neighbours").agg(
        F.count_if(F.col("predicted") == F.col("rating")).alias("right")
    )
    scored = right.select(
        "neighbours", (F.col("right") / train.agg(F.count(F.lit(1))).scalar()).alias("accuracy"), train.agg(F.count(F.lit(1))).scalar().alias("sites")
    )
    rank = F.row_number().over(Window.orderBy(F.col("accuracy").desc(), F.col("neighbours").asc()))
    return scored.withColumn("best", rank == 1)


def atm_training_shuffle(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """The training sites in a random order that depends only on ``seed`` and their ids."""
    train = _sites(spark, root).where(F.col("split") == "train").select("site_id")
    return shuffle_rows(train, "site_id", seed, "position")


def atm_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of revenue on rating per attachment type, training sites only."""
    train = _sites(spark, root).where(F.col("split") == "train")
    return grouped_trend(train, "atm_attached_to", "rating", "revenue")


def atm_rating_by_shops(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating of training sites per number of shops around the machine."""
    train = _sites(spark, root).where((F.col("split") == "train") & F.col("number_of_shops_around_atm").isNotNull())
    return train.groupBy("number_of_shops_around_atm").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("sites")
    )

"""Ridge regression model that predicts an app's star rating from its listing and reviews."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import listing_fields
from storelens.functions.numbers import to_count
from storelens.functions.text import clean_key, trimmed
from storelens.models import evaluation
from storelens.models.evaluation import PRIOR_WEIGHT, clip, is_held_out, model_path
from storelens.operators import pricing, sentiment
from storelens.sinks.output import validate_output_path
from storelens.sources.files import Paths
from storelens.sources.tables import read_listings, read_reviews, get_table_path
from storelens.workspace import materialize, new_scratch_path

_CATEGORICAL_COLS = ["category", "audience"]
_NUMERIC_COLS = [
    "paid",
    "log_votes",
    "log_installs",
    "log_size",
    "updated",
    "warmth",
    "certainty",
]
_NUM_HASH_FEATURES = 512
_MIDDLE_RATING = 3.0

# Update dates are encoded as days since this date. The choice of date does not affect the fit.
_REFERENCE_DATE = date(2020, 1, 1)

# Pseudo-count of neutral reviews used to shrink mean polarity towards zero.
_NEUTRAL_PRIOR_COUNT = 5


def build_app_features(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per listed app with its highest ``rating`` and the model's features."""
    update_day = F.datediff(listing_fields.parse_date(), F.lit(_REFERENCE_DATE))
    listing_features = listings.groupBy(clean_key("app").alias("app")).agg(
        F.max(listing_fields.parse_stars()).alias("rating"),
        sentiment.min_category(),
        F.min(trimmed("content_rating")).alias("audience"),
        F.max(pricing.is_paid()).cast("double").alias("paid"),
        F.log1p(F.max(to_count(trimmed("reviews")))).alias("log_votes"),
        F.log1p(F.max(listing_fields.parse_installs(trimmed("installs")))).alias(
            "log_installs"
        ),
        F.log1p(F.max(listing_fields.parse_size())).alias("log_size"),
        F.max(update_day).cast("double").alias("updated"),
    )
    smoothed_count = F.col("valid_reviews") + _NEUTRAL_PRIOR_COUNT
    review_features = sentiment.compute_review_totals(reviews).select(
        "app",
        clip(F.col("total_polarity").cast("double") / smoothed_count, -1, 1).alias(
            "warmth"
        ),
        (F.col("valid_reviews") / smoothed_count).alias("certainty"),
    )
    return listing_features.join(review_features, "app", "left").fillna(
        0.0, ["warmth", "certainty"]
    )


def _train(train_df: DataFrame) -> PipelineModel:
    imputed_cols = [f"{name}_filled" for name in _NUMERIC_COLS]
    stages = [
        Imputer(inputCols=_NUMERIC_COLS, outputCols=imputed_cols),
        FeatureHasher(
            inputCols=_CATEGORICAL_COLS,
            outputCol="labels",
            numFeatures=_NUM_HASH_FEATURES,
        ),
        VectorAssembler(inputCols=[*imputed_cols, "labels"], outputCol="features"),
        LinearRegression(
            labelCol="rating", weightCol="weight", regParam=0.005, solver="normal"
        ),
    ]
    prior = {
        **dict.fromkeys(_NUMERIC_COLS, 0.0),
        "rating": _MIDDLE_RATING,
        "weight": PRIOR_WEIGHT,
    }
    prior_row = train_df.sparkSession.range(1, numPartitions=1).select(
        [F.lit(value).alias(name) for name, value in prior.items()]
    )
    weighted_df = train_df.withColumn("weight", F.lit(1.0))
    return Pipeline(stages=stages).fit(
        weighted_df.unionByName(prior_row, allowMissingColumns=True)
    )


def load_model(output_dir: str) -> PipelineModel:
    """Load the model that :func:`run_rating_imputation` saved under ``output_dir``."""
    return PipelineModel.load(model_path(output_dir))


def predict_ratings(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``predicted_rating``, clipped to [1, 5], to the output of :func:`build_app_features`."""
    rating = clip("prediction", 1, 5).alias("predicted_rating")
    return model.transform(features).select(*features.columns, rating)


def run_rating_imputation(
    spark: SparkSession, listings: Paths, reviews: Paths, output: str
) -> DataFrame:
    """Train and save the model, and return each listed app with its actual and predicted rating."""
    validate_output_path(spark, output)
    features = build_app_features(
        read_listings(spark, listings), read_reviews(spark, reviews)
    )
    apps = materialize(features.withColumn("held_out", is_held_out("app")))
    is_rated = F.col("rating").isNotNull()
    model = _train(apps.filter(is_rated & ~F.col("held_out")))
    model.save(model_path(output))

    scored_apps = predict_ratings(model, apps).select(
        "app", "rating", "held_out", "predicted_rating"
    )
    predictions = evaluation.write_predictions(scored_apps, output)
    eval_df = predictions.filter(is_rated).select(
        "held_out",
        F.col("predicted_rating").alias("predicted"),
        F.col("rating").alias("actual"),
        F.lit(1).alias("rows"),
        F.lit(0.0).alias("variance"),
    )
    evaluation.record_rmse(eval_df, output)
    return predictions


def query_app_rating_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a star rating for every listed app using a model trained on rated apps."""
    listings = get_table_path(data_dir, "apps")
    reviews = get_table_path(data_dir, "app_reviews")
    return run_rating_imputation(
        spark, listings, reviews, new_scratch_path(spark, "ratings")
    )

"""App segmentation by review volume, average polarity and negative review rate."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import sentiment
from storelens.sources.tables import read_table
from storelens.workspace import materialize


def segment_apps(reviews: DataFrame, n_segments: int = 8, seed: int = 1) -> DataFrame:
    """Return review metrics and a zero-based k-means ``segment`` for each app with a valid review.

    The features are mean polarity, negative review rate and log review count, each standardised
    across apps.
    """
    apps = materialize(
        sentiment.valid_reviews(reviews)
        .groupBy("app")
        .agg(*sentiment.polarity_aggs(), sentiment.negative_reviews())
        .select("app", "valid_reviews", "negative_reviews", sentiment.avg_polarity())
    )
    if apps.isEmpty():
        return apps.withColumn("segment", F.lit(0))
    feature_cols = {
        "warmth": F.col("avg_polarity").cast("double"),
        "negative_share": F.col("negative_reviews") / F.col("valid_reviews"),
        "volume": F.log("valid_reviews"),
    }
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        KMeans(k=n_segments, seed=seed, maxIter=200, tol=1e-3, predictionCol="segment"),
    ]
    features_df = apps.withColumns(feature_cols)
    model = Pipeline(stages=stages).fit(features_df)
    return model.transform(features_df).select(*apps.columns, "segment")


def query_app_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the reviewed apps into eight segments."""
    return segment_apps(read_table(spark, data_dir, "app_reviews"))

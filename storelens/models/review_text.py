"""Sentiment classification and polarity regression from review text alone.

Both are linear models over hashed tokens, so their size is independent of the vocabulary. Each
distinct text is one example, weighted by its row count, so duplicates are processed only once.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import evaluate_once
from storelens.functions.numbers import parse_polarity
from storelens.functions.text import WORD_PATTERN, review_text, words
from storelens.models import evaluation
from storelens.models.evaluation import PRIOR_WEIGHT, is_held_out, model_path
from storelens.sinks.output import validate_output_path
from storelens.sources.files import Paths
from storelens.sources.tables import read_reviews, get_table_path
from storelens.workspace import materialize, release, new_scratch_path

LABELS = ["Positive", "Negative", "Neutral"]

# Keep a negation and the following word in one token so that "not good" is a separate feature.
_TOKEN_PATTERN = rf"(?:(?i:not|no|never|{WORD_PATTERN}n't) )?{WORD_PATTERN}"

_NUM_FEATURES = 2**15
_TRAINING_PARAMS = {"weightCol": "weight", "regParam": 0.005, "maxIter": 10}


def _add_features(df: DataFrame, text_col: str) -> DataFrame:
    """Add hashed ``features``, L2-normalised so that long texts do not score higher."""
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol="_seen", numFeatures=_NUM_FEATURES, binary=True
    )
    hashed = hashing_tf.transform(
        df.withColumn("_tokens", words(text_col, _TOKEN_PATTERN))
    )
    scaled = Normalizer(inputCol="_seen", outputCol="features").transform(hashed)
    return scaled.drop("_tokens", "_seen")


def _aggregate_by_text(reviews: DataFrame, *aggs: Column) -> DataFrame:
    """Return one row per ``review_text`` with ``held_out``, features and the given aggregates."""
    texts = (
        reviews.withColumn("review_text", evaluate_once(review_text()))
        .filter(F.col("review_text").isNotNull())
        .groupBy("review_text")
        .agg(*aggs)
        .withColumn("held_out", is_held_out("review_text"))
    )
    return materialize(_add_features(texts, "review_text"))


def _build_training_set(examples: DataFrame, n_labels: int) -> DataFrame:
    """Return the training split plus an empty-text prior row per label in ``range(n_labels)``."""
    prior_df = examples.sparkSession.range(n_labels, numPartitions=1).select(
        F.lit("").alias("text"),
        F.col("id").alias("label"),
        F.lit(PRIOR_WEIGHT).alias("weight"),
    )
    columns = ["features", "label", "weight"]
    train_df = examples.filter(~F.col("held_out") & (F.col("weight") > 0)).select(
        columns
    )
    return train_df.union(_add_features(prior_df, "text").select(columns))


def _predicted_label() -> Column:
    return F.get(F.lit(LABELS), F.col("prediction").cast("int")).alias("predicted")


def _polarity() -> Column:
    return evaluation.clip("prediction", -1, 1).alias("predicted_polarity")


def predict_labels(output_dir: str, df: DataFrame, text_col: str) -> DataFrame:
    """Add the ``predicted`` label for a text column using the model saved in ``output_dir``."""
    model = LogisticRegressionModel.load(model_path(output_dir))
    return model.transform(_add_features(df, text_col)).select(
        *df.columns, _predicted_label()
    )


def predict_polarities(output_dir: str, df: DataFrame, text_col: str) -> DataFrame:
    """Add ``predicted_polarity`` for a text column using the model saved in ``output_dir``."""
    model = LinearRegressionModel.load(model_path(output_dir))
    return model.transform(_add_features(df, text_col)).select(*df.columns, _polarity())


def run_sentiment_classifier(
    spark: SparkSession, reviews: Paths, output: str
) -> DataFrame:
    """Train and save the classifier, and return each distinct text with its predicted label."""
    validate_output_path(spark, output)
    label_counts = F.array(
        *[F.count_if(F.col("sentiment") == label) for label in LABELS]
    )
    texts = _aggregate_by_text(
        read_reviews(spark, reviews), label_counts.alias("votes")
    )
    examples = texts.select("*", F.posexplode("votes").alias("label", "weight"))
    classifier = LogisticRegression(family="multinomial", **_TRAINING_PARAMS)
    model = classifier.fit(_build_training_set(examples, len(LABELS)))
    model.save(model_path(output))

    labelled = model.transform(texts).select(
        "review_text", "held_out", _predicted_label(), "votes"
    )
    predictions = evaluation.write_predictions(labelled, output)
    release(texts)
    actual = F.explode(F.map_from_arrays(F.lit(LABELS), "votes")).alias(
        "actual", "rows"
    )
    evaluation.record_accuracy(
        predictions.filter("held_out").select("predicted", actual), output
    )
    return predictions.drop("votes")


def run_polarity_regression(
    spark: SparkSession, reviews: Paths, output: str
) -> DataFrame:
    """Train and save the polarity model, and return each distinct text with its prediction.

    ``unscored_reviews`` counts the text's reviews whose missing polarity can now be imputed.
    """
    validate_output_path(spark, output)
    texts = _aggregate_by_text(
        read_reviews(spark, reviews).withColumn(
            "polarity", parse_polarity().cast("double")
        ),
        F.count_if(F.col("polarity").isNull()).alias("unscored_reviews"),
        F.count("polarity").alias("rows"),
        F.avg("polarity").alias("actual"),
        F.var_pop("polarity").alias("variance"),
    )
    # Out-of-range polarities still count as valid; clip them so outliers cannot skew the fit.
    label = evaluation.clip("actual", -1, 1)
    examples = texts.withColumns({"label": label, "weight": F.col("rows")})
    model = LinearRegression(**_TRAINING_PARAMS).fit(_build_training_set(examples, 1))
    model.save(model_path(output))

    scored = model.transform(texts).select(*texts.drop("features").columns, _polarity())
    predictions = evaluation.write_predictions(scored, output)
    release(texts)
    evaluation.record_rmse(
        predictions.withColumnRenamed("predicted_polarity", "predicted"), output
    )
    return predictions.select(
        "review_text", "held_out", "unscored_reviews", "predicted_polarity"
    )


def query_review_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled reviews and predict a sentiment label for every review text."""
    reviews = get_table_path(data_dir, "app_reviews")
    return run_sentiment_classifier(spark, reviews, new_scratch_path(spark, "labels"))


def query_review_polarity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the scored reviews and predict a polarity for every review text."""
    reviews = get_table_path(data_dir, "app_reviews")
    return run_polarity_regression(
        spark, reviews, new_scratch_path(spark, "polarities")
    )

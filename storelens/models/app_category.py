"""App category classification from the terms in app names and reviews.

The model is a pruned naive Bayes classifier stored as two tables: the category priors, and the
weights of terms that strongly predict a category (``clues``). Neither the vocabulary nor the
categories have to fit on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import clean_key, review_terms, words
from storelens.models import evaluation
from storelens.models.evaluation import is_held_out, model_path
from storelens.operators.sentiment import min_category
from storelens.operators.skew import lookup_join, with_group_totals
from storelens.sinks.output import validate_output_path, write_table
from storelens.sources.files import Paths
from storelens.sources.tables import read_listings, read_reviews, get_table_path
from storelens.workspace import materialize, release, new_scratch_path

# Keep a term for a category only if at least this count and fraction of the term's apps belong to
# it. The fraction caps the categories per term, which limits join fan-out during scoring.
_MIN_APPS, _MIN_SHARE = 2, 0.25

# Pseudocount, in apps, that shrinks each term's category distribution towards the priors.
_SMOOTHING = 2.0

# A term must multiply the odds of its category by at least this factor to be kept.
_MIN_ODDS_RATIO = 4.0


@dataclass(frozen=True)
class CategoryModel:
    """The ``prior`` of each category and the ``evidence`` weight of each predictive term."""

    priors: DataFrame
    clues: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> CategoryModel:
        """Load the model from the output directory of :func:`run_category_classifier`."""
        return cls(
            *(
                spark.read.parquet(model_path(output_dir, part))
                for part in ("priors", "clues")
            )
        )

    def predict(self, apps: DataFrame, terms: DataFrame) -> DataFrame:
        """Add each app's ``predicted`` category, using the output of :func:`count_app_terms`.

        Apps with no predictive terms fall back to the most frequent category.
        """
        majority_class = self.priors.orderBy(F.desc("prior"), "category").first()
        fallback = F.lit(majority_class.category if majority_class else None)
        score = F.log("prior") + F.sum(F.col("mentions") * F.col("evidence"))
        top_categories = (
            lookup_join(terms, self.clues, ["term"])
            .groupBy("app", "category", "prior")
            .agg(F.round(score, 6).alias("score"))
            .groupBy("app")
            .agg(F.max(F.struct("score", "category")).category.alias("predicted"))
        )
        predicted = F.coalesce("predicted", fallback)
        return apps.join(top_categories, "app", "left").withColumn(
            "predicted", predicted
        )


def count_app_terms(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count the ``mentions`` of each ``term`` in each app's name and reviews."""
    name_tokens = apps.select("app", F.explode(words("app")).alias("term"))
    review_tokens = reviews.select(
        clean_key("app").alias("app"), F.explode(review_terms()).alias("term")
    )
    return (
        name_tokens.unionByName(review_tokens)
        .groupBy("app", "term")
        .agg(F.count("*").alias("mentions"))
    )


def _train(train_df: DataFrame, terms: DataFrame, output: str) -> CategoryModel:
    category_shares = train_df.groupBy("category").agg(
        (F.count("*") / train_df.count()).alias("prior")
    )
    priors = write_table(category_shares, model_path(output, "priors"))
    counts = lookup_join(terms, train_df, ["app"]).groupBy("term", "category").count()
    doc_freq_aggs = [F.sum("count").alias("reach")]
    frequent_terms = with_group_totals(
        counts, ["term"], doc_freq_aggs, spread_by="category"
    ).filter(
        (F.col("count") >= _MIN_APPS) & (F.col("count") >= _MIN_SHARE * F.col("reach"))
    )
    prior = F.col("prior")
    posterior = (F.col("count") + _SMOOTHING * prior) / (F.col("reach") + _SMOOTHING)
    term_weights = (
        lookup_join(frequent_terms, priors, ["category"])
        .filter(posterior * (1 - prior) >= _MIN_ODDS_RATIO * prior * (1 - posterior))
        .select("term", "category", "prior", F.log(posterior / prior).alias("evidence"))
    )
    return CategoryModel(priors, write_table(term_weights, model_path(output, "clues")))


def run_category_classifier(
    spark: SparkSession, listings: Paths, reviews: Paths, output: str
) -> DataFrame:
    """Train and save the model, and return each app with its known and predicted category."""
    validate_output_path(spark, output)
    reviews_df = read_reviews(spark, reviews)
    apps = materialize(
        read_listings(spark, listings)
        .select("app", "category")
        .unionByName(reviews_df.select("app").distinct(), allowMissingColumns=True)
        .groupBy(clean_key("app").alias("app"))
        .agg(min_category())
        .filter(F.col("app") != "")
        .withColumn("held_out", is_held_out("app"))
    )
    terms = materialize(count_app_terms(apps, reviews_df))
    has_category = F.col("category").isNotNull()
    model = _train(apps.filter(has_category & ~F.col("held_out")), terms, output)

    predictions = evaluation.write_predictions(model.predict(apps, terms), output)
    release(apps, terms)
    held_out = predictions.filter(has_category & F.col("held_out"))
    evaluation.record_accuracy(
        held_out.withColumns({"actual": F.col("category"), "rows": F.lit(1)}), output
    )
    return predictions


def query_app_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every listed or reviewed app from its name and reviews."""
    listings = get_table_path(data_dir, "apps")
    reviews = get_table_path(data_dir, "app_reviews")
    return run_category_classifier(
        spark, listings, reviews, new_scratch_path(spark, "categories")
    )

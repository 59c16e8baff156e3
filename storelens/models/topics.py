"""Clustering-based topic modelling of reviews, with a topic distribution per category.

A single review is too short to capture term co-occurrence, so reviews are pooled (Hong and Davison,
"Empirical Study of Topic Modeling in Twitter", 2010): each app gets one document for positive
reviews, one for negative reviews and one for the rest. Documents are clustered by cosine similarity
(Dhillon and Modha, "Concept Decompositions for Large Sparse Text Data Using Clustering", 2001).
Random initialization would split some topics and miss others, so the fit uses more clusters than
topics and merges them afterwards.

Every iteration uses all documents. Feature hashing keeps the model size fixed, and the model is
used only to assign documents to topics. The original terms are then assigned topics from the
documents they occur in. That mapping is a DataFrame, so the vocabulary size is unbounded.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.functions.text import has_terms, review_terms
from storelens.operators import sentiment
from storelens.operators.ranking import top_per_group
from storelens.operators.skew import lookup_join, lookup_join_by_frequency
from storelens.operators.term_counts import NO_TERM, count_terms
from storelens.session import get_parallelism
from storelens.sources.tables import read_tables
from storelens.workspace import materialize, release

_DOCUMENT_KEYS = ["app", "tone"]
_HASH_BUCKETS = 1 << 12
_CLUSTERS_PER_TOPIC = 5
_MAX_ITERATIONS = 10
_TERMS_IN_LABEL = 6

# Terms below this fraction of the top term's weight add little and are left out of a topic's label.
_MIN_WEIGHT_IN_LABEL = 0.1

# Clusters whose centroids have at least this cosine similarity are merged into one topic.
_MERGE_SIMILARITY_THRESHOLD = 0.3

# Minimum document frequency: a term must occur in several documents to be useful for clustering.
_MIN_DOCUMENTS_PER_TERM = 3

# Terms whose topic distribution shifts less than this are background terms. On this scale, 0 means
# matching the corpus-wide distribution and 1 means occurring in a single topic.
_MIN_SHIFT = 0.4


def _count_document_terms(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute ``mentions`` and polarity totals per document and term, with the app's ``category``.

    Stop words are removed. A document with only stop words still gets a ``NO_TERM`` row.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    tokenized = sentiment.parse_reviews(reviews.filter(has_terms())).select(
        "app",
        F.zeroifnull(F.signum("polarity")).cast("int").alias("tone"),
        "polarity",
        F.filter(review_terms(), lambda term: ~term.isin(stop_words)).alias("terms"),
    )
    review_counts = tokenized.groupBy("app").agg(F.count("*").alias("n_reviews"))
    apps = materialize(
        review_counts.join(sentiment.resolve_app_categories(listings), "app", "left")
    )
    aggs = [F.count("*").alias("mentions"), *sentiment.polarity_aggs()]
    term_counts = count_terms(tokenized, apps, ["tone", "category"], aggs)
    release(apps)
    return term_counts


def _compute_term_weights(term_counts: DataFrame) -> DataFrame:
    """Compute the TF-IDF ``weight`` of each term in each document.

    Each document is scaled to an L2 norm of ``log(1 + mentions)``, its sample weight in the fit.
    A single mention still counts, but neither many apps with one-line reviews nor the most
    reviewed app can dominate the topics.

    The result is partitioned by document, so per-document steps need no further shuffle.
    """
    n_documents = term_counts.select(_DOCUMENT_KEYS).distinct().count()
    in_vocabulary = (F.col("count") >= _MIN_DOCUMENTS_PER_TERM) & (
        F.col("term") != NO_TERM
    )
    doc_freqs = materialize(term_counts.groupBy("term").count().filter(in_vocabulary))
    tf_idf = F.sqrt("mentions") * F.log((n_documents + 1) / F.col("count"))
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS)
    scale = F.log1p(F.sum("mentions").over(doc_window)) / F.sqrt(
        F.sum(tf_idf * tf_idf).over(doc_window)
    )
    return (
        lookup_join_by_frequency(term_counts, doc_freqs, "term", "count")
        .repartition(get_parallelism(term_counts.sparkSession), *_DOCUMENT_KEYS)
        .select(*_DOCUMENT_KEYS, "term", (tf_idf * scale).alias("weight"))
    )


def _to_sparse_vector(entries: Column) -> Column:
    """Convert sorted (``bucket``, ``weight``) pairs to an MLlib vector without a Python UDF."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(_HASH_BUCKETS),
        "indices": entries["bucket"],
        "values": entries["weight"],
    }
    udt_struct = F.struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(udt_struct)), StructType().add("vector", VectorUDT())
    ).vector


def _merge_clusters_into_topics(cluster_sums: np.ndarray, topics: int) -> list[int]:
    """Map each cluster to a topic, given its centroid scaled by its total document weight.

    Projects out the component common to all clusters, then merges the most similar pair until no
    pair reaches the threshold. Topics are numbered by descending norm, and any excess clusters are
    pooled into the last topic.
    """
    mean_direction = cluster_sums.sum(0) / np.linalg.norm(cluster_sums.sum(0))
    cluster_sums, groups = cluster_sums - np.outer(
        cluster_sums @ mean_direction, mean_direction
    ), np.arange(len(cluster_sums))
    while True:
        norms = np.linalg.norm(cluster_sums, axis=1)
        unit_vectors = cluster_sums / np.where(norms > 0, norms, 1)[:, None]
        similarities = np.triu(unit_vectors @ unit_vectors.T, 1)
        target, source = np.unravel_index(similarities.argmax(), similarities.shape)
        if similarities[target, source] < _MERGE_SIMILARITY_THRESHOLD:
            ranks = np.argsort(np.argsort(-norms, kind="stable"))
            return np.minimum(ranks[groups], topics - 1).tolist()
        cluster_sums[target], cluster_sums[source] = (
            cluster_sums[target] + cluster_sums[source],
            0,
        )
        groups[groups == source] = target


def _assign_document_topics(weights: DataFrame, topics: int, seed: int) -> DataFrame:
    """Return each document's sample weight (``say``) and ``topic``. Hashing bounds the row size."""
    entries = F.sort_array(F.collect_list(F.struct("bucket", "weight"))).alias(
        "entries"
    )
    documents = materialize(
        weights.groupBy(
            *_DOCUMENT_KEYS, F.pmod(F.hash("term"), _HASH_BUCKETS).alias("bucket")
        )
        .agg(F.sum("weight").alias("weight"))
        .groupBy(_DOCUMENT_KEYS)
        .agg(entries, F.sqrt(F.sum(F.pow("weight", 2))).alias("say"))
        .select(
            *_DOCUMENT_KEYS,
            "say",
            _to_sparse_vector(F.col("entries")).alias("features"),
        )
    )
    if documents.isEmpty():
        return documents.select(*_DOCUMENT_KEYS, "say", F.lit(0).alias("topic"))
    # The block solver fails when there are fewer distinct documents than clusters.
    kmeans = KMeans(
        k=_CLUSTERS_PER_TOPIC * topics, seed=seed, maxIter=_MAX_ITERATIONS, solver="row"
    )
    model = kmeans.setDistanceMeasure("cosine").setWeightCol("say").fit(documents)
    assignments = materialize(model.transform(documents).drop("features"))
    release(documents)
    centroids = np.array(model.clusterCenters())
    weight_by_cluster = dict(assignments.groupBy("prediction").sum("say").collect())
    cluster_weights = np.array(
        [weight_by_cluster.get(cluster, 0.0) for cluster in range(len(centroids))]
    )
    topic = F.get(
        F.lit(
            _merge_clusters_into_topics(centroids * cluster_weights[:, None], topics)
        ),
        "prediction",
    )
    return assignments.select(*_DOCUMENT_KEYS, "say", topic.alias("topic"))


def _assign_term_topics(weights: DataFrame, documents: DataFrame) -> DataFrame:
    """Map each non-background ``term`` to its most overrepresented ``topic``, with its ``weight``."""
    total_weight = documents.agg(F.sum("say")).first()[0] or 1.0
    topic_shares = documents.groupBy("topic").agg(
        (F.sum("say") / total_weight).alias("size")
    )
    term_topic_weights = (
        weights.join(documents, _DOCUMENT_KEYS)
        .groupBy("term", "topic")
        .agg(F.sum("weight").alias("weight"))
    )
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("term"))
    best_topic = F.max(F.struct("excess", "topic", "weight", "size")).alias("home")
    return (
        lookup_join(term_topic_weights, topic_shares, ["topic"])
        .withColumn("excess", F.greatest(share - F.col("size"), F.lit(0.0)))
        .groupBy("term")
        .agg(best_topic, F.sum("excess").alias("shift"))
        .filter(F.col("shift") >= _MIN_SHIFT * (1 - F.col("home.size")))
        .select("term", "home.topic", "home.weight")
    )


def _build_topic_labels(term_topics: DataFrame) -> DataFrame:
    top_terms = top_per_group(
        term_topics, ["topic"], [F.desc("weight"), "term"], _TERMS_IN_LABEL
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term", "weight")))
    min_weight = _MIN_WEIGHT_IN_LABEL * F.max("weight")
    label_terms = F.filter(sorted_terms, lambda entry: entry["weight"] >= min_weight)
    return top_terms.groupBy("topic").agg(
        F.array_join(label_terms["term"], ", ").alias("top_terms")
    )


def extract_review_topics(
    listings: DataFrame, reviews: DataFrame, topics: int = 32, seed: int = 1
) -> DataFrame:
    """Return one row per category and topic found in its reviews, labelled with ``top_terms``.

    A mention is one of the topic's terms in one review, so a review with only background terms
    contributes none. ``share`` is the topic's fraction of the category's mentions, and
    ``avg_polarity`` is the mean review polarity over the topic's mentions in that category.
    """
    term_counts = _count_document_terms(listings, reviews)
    weights = _compute_term_weights(term_counts)
    term_topics = materialize(
        _assign_term_topics(weights, _assign_document_topics(weights, topics, seed))
    )
    aggs = [F.sum("mentions").alias("mentions"), *sentiment.polarity_merge_aggs()]
    categorized = term_counts.filter(F.col("category").isNotNull())
    category_topics = (
        lookup_join(
            categorized.groupBy("category", "term").agg(*aggs), term_topics, ["term"]
        )
        .groupBy("category", "topic")
        .agg(*aggs)
        .join(_build_topic_labels(term_topics), "topic")
    )
    share = F.col("mentions") / F.sum("mentions").over(Window.partitionBy("category"))
    return category_topics.select(
        "category",
        "topic",
        "top_terms",
        "mentions",
        share.alias("share"),
        sentiment.avg_polarity(),
    )


def query_review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's distribution of review topics, with the mean polarity of each."""
    return extract_review_topics(*read_tables(spark, data_dir, "apps", "app_reviews"))

"""Evidence scores for detecting review manipulation, in natural log units.

Each detector takes one row per review, with ``app``, ``posted_at``, ``polarity``, ``wording`` (a
text hash) and ``n_words``, and compares every app with the rest of the store. When many texts or
periods are tested, the log of the number of tests is subtracted as a multiple-comparisons
correction, so large apps do not score higher than small ones by chance.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.times import DAY, HOUR, time_bucket_index
from storelens.operators.skew import lookup_join

# Legitimate apps vary, so a rate is anomalous only above this multiple of the expected rate.
_TOLERANCE = 3

# Window sizes for burst detection. Each is applied twice, offset by half a window.
_BURST_WINDOWS = (2 * HOUR, DAY)
# Overdispersion: the relative variance of organic traffic between periods, beyond sampling noise.
_TRAFFIC_VARIANCE = 0.5

# Two inter-arrival gaps are similar if they differ by less than this fraction of their sum. For
# Poisson arrivals of any rate, this is also the probability that consecutive gaps are similar.
_SIMILARITY_TOLERANCE = 0.04
_MIN_GAP_SECONDS = 30
# Gaps are computed within time buckets of this size, capping each sort at one row per second in it.
_GAP_SPAN = timedelta(days=28)

# A single polarity score may legitimately account for this fraction of an app's reviews.
_BASELINE_SCORE_SHARE = 0.25
_MAX_BASELINE_RATE = 0.9


def _binomial_log_likelihood_ratio(
    successes: Column, trials: Column, baseline: Column
) -> Column:
    """Return the binomial log-likelihood ratio if the rate exceeds ``baseline``, else 0."""
    rate = F.try_divide(successes, trials)
    failure_term = F.zeroifnull(
        (trials - successes) * F.log(F.try_divide(1 - rate, 1 - baseline))
    )
    return F.when(
        rate > baseline, successes * F.log(rate / baseline) + failure_term
    ).otherwise(0.0)


def _sum_corrected_evidence(evidence: Column, n_tests: Column) -> Column:
    return F.sum(F.greatest(evidence - F.log(n_tests), F.lit(0.0)))


def _score_repetition(
    reviews: DataFrame, value_cols: list[str], min_rate: Column, max_rate: Column
) -> DataFrame:
    """Count duplicate values per app (``repeats``) and score the excess over baseline (``evidence``).

    A value's baseline is derived from its rate in other apps, clamped to the given bounds.
    """
    non_null = reviews.filter(F.col(value_cols[0]).isNotNull())
    counts = non_null.groupBy("app", *value_cols).agg(F.count("*").alias("uses"))
    app_counts = non_null.groupBy("app").agg(F.count("*").alias("in_app"))
    store_counts = counts.groupBy(value_cols[0]).agg(F.sum("uses").alias("in_store"))
    occurrences = F.col("uses")
    trials = F.col("in_app")
    other_apps_rate = (F.col("in_store") - occurrences) / (
        non_null.count() - trials + 1
    )
    baseline = F.least(F.greatest(_TOLERANCE * other_apps_rate, min_rate), max_rate)
    evidence = _sum_corrected_evidence(
        _binomial_log_likelihood_ratio(occurrences - 1, trials - 1, baseline), trials
    )
    duplicates = lookup_join(
        lookup_join(counts.filter(occurrences > 1), store_counts, value_cols[:1]),
        app_counts,
        ["app"],
    )
    return duplicates.groupBy("app").agg(
        evidence.alias("evidence"), F.sum(occurrences - 1).alias("repeats")
    )


def repeated_wording(reviews: DataFrame) -> DataFrame:
    """Compute ``wording_evidence`` and ``repeated_reviews``. Longer texts get a lower baseline."""
    extra_words = F.least(F.col("n_words") - 1, F.lit(12))
    min_rate = 0.5 * F.pow(0.3, extra_words)
    max_rate = _MAX_BASELINE_RATE * F.pow(0.7, extra_words)
    scores = _score_repetition(reviews, ["wording", "n_words"], min_rate, max_rate)
    return scores.toDF("app", "wording_evidence", "repeated_reviews")


def uniform_scores(reviews: DataFrame) -> DataFrame:
    """Compute ``uniformity_evidence``, which scores an excess of identical polarity values."""
    rate_bounds = F.lit(_BASELINE_SCORE_SHARE), F.lit(_MAX_BASELINE_RATE)
    scores = _score_repetition(reviews, ["polarity"], *rate_bounds)
    return scores.select("app", F.col("evidence").alias("uniformity_evidence"))


def regular_gaps(reviews: DataFrame) -> DataFrame:
    """Compute ``regularity_evidence``, which scores near-constant review inter-arrival times."""
    epoch_seconds = F.unix_seconds("posted_at")
    bucket = time_bucket_index("posted_at", _GAP_SPAN)
    timestamps = (
        reviews.select("app", bucket.alias("span"), epoch_seconds.alias("second"))
        .dropna()
        .distinct()
    )
    window = Window.partitionBy("app", "span").orderBy("second")
    gap_before = F.col("second") - F.lag("second").over(window)
    gap_after = F.lead("second").over(window) - F.col("second")
    gap_sum = gap_before + gap_after
    is_similar = F.when(
        gap_sum >= 2 * _MIN_GAP_SECONDS,
        F.abs(gap_before - gap_after) < _SIMILARITY_TOLERANCE * gap_sum,
    )
    evidence = _binomial_log_likelihood_ratio(
        F.count_if("alike"), F.count("alike"), F.lit(_TOLERANCE * _SIMILARITY_TOLERANCE)
    )
    flagged = timestamps.withColumn("alike", is_similar)
    return flagged.groupBy("app").agg(evidence.alias("regularity_evidence"))


def _aggregate_by_period(hourly_totals: DataFrame, metric_cols: list[str]) -> DataFrame:
    """Roll up hourly totals into periods for each window size (``length``) and offset (``shift``)."""
    lengths = [length // HOUR for length in _BURST_WINDOWS]
    window_configs = [
        F.struct(F.lit(length).alias("length"), F.lit(offset).alias("shift"))
        for length in lengths
        for offset in (0, length // 2)
    ]
    period = F.floor((F.col("hour") + F.col("shift")) / F.col("length"))
    exploded = hourly_totals.select("*", F.inline(F.array(window_configs)))
    sum_aggs = [F.sum(name).alias(name) for name in metric_cols]
    return exploded.groupBy("app", "length", "shift", period).agg(*sum_aggs)


def storms(reviews: DataFrame) -> DataFrame:
    """Score review bursts: sum evidence over anomalous periods, then take the max across windowings.

    ``timing_evidence`` scores spikes in review volume. ``polarity_evidence`` scores shifts in mean
    polarity relative to the app's other reviews.
    """
    bucketed = reviews.withColumn("hour", time_bucket_index("posted_at", HOUR)).filter(
        "hour IS NOT NULL"
    )
    polarity = F.col("polarity").cast("double")
    n_hours, variance = bucketed.agg(
        F.max("hour") - F.min("hour") + 1, F.var_pop(polarity)
    ).first()
    metrics = {"n": F.count("*"), "scored": F.count(polarity), "sum": F.sum(polarity)}
    hourly_totals = bucketed.groupBy("app", "hour").agg(
        *[metrics[name].alias(name) for name in metrics]
    )
    app_totals = bucketed.groupBy("app").agg(
        *[metrics[name].alias(f"all_{name}") for name in metrics]
    )

    n_periods = F.greatest(F.lit(n_hours or 1) / F.col("length"), F.lit(1.0))
    surprisal = (
        _binomial_log_likelihood_ratio(F.col("n"), F.col("all_n"), 1 / n_periods)
        + F.log(math.tau * F.col("n")) / 2
    )
    timing_evidence = surprisal / (1 + _TRAFFIC_VARIANCE * F.col("all_n") / n_periods)
    n_scored = F.col("scored")
    n_other = F.col("all_scored") - F.col("scored")
    mean_diff = F.try_divide("sum", n_scored) - F.try_divide(
        F.col("all_sum") - F.col("sum"), n_other
    )
    # Polarity drifts naturally, so a variance floor keeps tiny shifts insignificant at any sample size.
    variance_factor = (
        F.try_divide(F.lit(1), n_scored) + F.try_divide(F.lit(1), n_other) + 0.01
    )
    polarity_evidence = F.try_divide(
        mean_diff * mean_diff, 2 * (variance or 0.0) * variance_factor
    )
    evidence = {
        "timing_evidence": timing_evidence,
        "polarity_evidence": polarity_evidence,
    }
    return (
        lookup_join(
            _aggregate_by_period(hourly_totals, list(metrics)), app_totals, ["app"]
        )
        .groupBy("app", "length", "shift")
        .agg(
            *[
                _sum_corrected_evidence(evidence[name], n_periods).alias(name)
                for name in evidence
            ]
        )
        .groupBy("app")
        .agg(*[F.max(name).alias(name) for name in evidence])
    )

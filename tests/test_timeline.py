"""Tests comparing as-of joins and validity intervals with a Python reference around midnight."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

from storelens.operators.timeline import as_of_join, build_validity_intervals
from tests.comparing import assert_rows

BOUNDARY_TIMESTAMPS = [
    datetime(1970, 1, 1) + timedelta(days=day, microseconds=offset)
    for day in (-1, 0, 1, 2, 9)
    for offset in (-1, 0, 1, 3_600_000_000)
]


def test_as_of_join_picks_latest_change_and_breaks_ties_by_max_value(spark):
    rng = random.Random(1)
    changes = [
        (rng.choice("ab"), rng.choice(BOUNDARY_TIMESTAMPS), rng.randrange(99))
        for _ in range(12)
    ]
    changes += [
        (app, ts, value + delta)
        for app, ts, value in changes[:3]
        for delta in (-1, 0, 1)
    ]
    rows = [
        (app, ts)
        for app in ("a", "a", "b", "c", None)
        for ts in [*BOUNDARY_TIMESTAMPS, None]
    ]

    def get_price_as_of(app, ts):
        prior_changes = [
            change for change in changes if ts and change[0] == app and change[1] <= ts
        ]
        return max(prior_changes)[2] if prior_changes else None

    joined_df = as_of_join(
        spark.createDataFrame(rows, "app string, at timestamp"),
        spark.createDataFrame(changes, "app string, at timestamp, price int"),
        "app",
        "at",
        "price",
    )
    assert_rows(joined_df, [(*row, get_price_as_of(*row)) for row in rows])


def test_validity_interval_spans_midnight_and_empty_days_until_state_changes(spark):
    rng = random.Random(2)
    observations = [
        (app, ts, rng.choice("xxy"))
        for app in "abcdef"
        for ts in rng.sample(BOUNDARY_TIMESTAMPS, 12)
    ]
    expected = []
    for app, timeline in groupby(sorted(observations), lambda row: row[0]):
        state_changes = [
            next(group) for _, group in groupby(timeline, lambda row: row[2])
        ]
        end_times = [ts for _, ts, _ in state_changes[1:]] + [None]
        expected += [
            (app, state, start, end)
            for (_, start, state), end in zip(state_changes, end_times)
        ]
    observations_df = spark.createDataFrame(
        observations, "app string, at timestamp, state string"
    )
    assert_rows(
        build_validity_intervals(observations_df, "app", "at", "state"), expected
    )

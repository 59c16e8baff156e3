"""Test the flight reports, and the fitted airline effects against NumPy least squares."""

from __future__ import annotations

import random

import numpy as np
import pytest

from storelens.jobs import flight_reports
from storelens.operators.two_way_effects import NotConvergedError, fit_two_way
from storelens.plans.flights import compute_airline_adjusted_delay
from tests.building import create_df, read_report_lines, write_lines

HEADER = "airport,airline,year,month,direction,n_flights,avg_delay,n_late"
FLIGHT_RETURN_LINES = [
    HEADER,
    "NORTH,ALPHA,2011,1,A,1,40.0,1",
    "NORTH,ALPHA,2011,2,A,3,20.0,1",
    'NORTH,"OMEGA, ""O""",2012,1,D,6,35.0,5',
    HEADER,
    "SOUTH,BETA,2011,1,D,100,10.0,49",
    # Synthetic malformed records, all of which must be excluded from the reports.
    "SOUTH,BETA,2011,1,A,5,1",
    'SOUTH,"BETA,2011,1,A,5,1.0,5',
    ",,2011,1,A,5,1.0,5",
    "SOUTH,BETA,2011,1,A,many,10.0,49",
    "SOUTH,BETA,2011,1,A,5,NaN,6",
]


def test_airport_delay_report_lines(spark, tmp_path, out):
    flight_reports.run_airport_delay(
        spark, write_lines(tmp_path / "in.csv", FLIGHT_RETURN_LINES), str(out)
    )
    assert read_report_lines(out) == ["NORTH\t25.0,35.0", "SOUTH\tNaN,10.0"]


def test_airline_late_share_report_lines(spark, tmp_path, out):
    path = write_lines(tmp_path / "in.csv", FLIGHT_RETURN_LINES)
    flight_reports.run_airline_late_share(spark, path, str(out))
    assert read_report_lines(out) == [
        '"OMEGA, ""O""",2012\t83.33333333333333',
        "ALPHA,2011\t50.0",
    ]


def fit_airline_effects(rows):
    """Fit airport-adjusted airline delays in one connected component by weighted least squares."""
    airlines, airports = (
        sorted({row[key] for row in rows}) for key in ("airline", "airport")
    )
    airline_dummies = np.array(
        [[row["airline"] == name for name in airlines] for row in rows]
    )
    airport_dummies = np.array(
        [[row["airport"] == name for name in airports] for row in rows]
    )
    weights, delays = np.array([(row["n_flights"], row["avg_delay"]) for row in rows]).T
    design = np.hstack([airline_dummies, airport_dummies]) * np.sqrt(weights)[:, None]
    solution = np.linalg.lstsq(design, delays * np.sqrt(weights))[0]
    airline_effects, airport_effects = np.split(solution, [len(airlines)])
    return dict(
        zip(
            airlines,
            airline_effects
            + np.average(airport_dummies @ airport_effects, weights=weights),
        )
    )


def test_adjusted_delays_match_least_squares_per_connected_component(spark):
    rng = random.Random(5)

    def make_flight_rows(routes):
        return [
            {"airline": airline, "airport": airport, "n_flights": rng.randint(1, 500)}
            | {"avg_delay": rng.uniform(-10, 60)}
            for airline, airport in routes
        ]

    components = [
        make_flight_rows(
            (f"A{rng.randrange(9)}", f"P{rng.randrange(5)}") for _ in range(60)
        ),
        make_flight_rows(
            (f"CHAIN{n}", f"LINK{n + step}") for n in range(6) for step in (0, 1)
        ),
        make_flight_rows([("SOLO", "ISLE")]),
        make_flight_rows(
            [("STUCK", "FOG"), ("STUCK", "MIST"), ("SPRY", "FOG"), ("SPRY", "MIST")]
        ),
    ]
    components[-1][0]["avg_delay"] = 1e9
    invalid = [
        components[0][0] | overrides
        for overrides in (
            {"airport": None},
            {"n_flights": 0},
            {"avg_delay": float("nan")},
        )
    ]
    flights = create_df(
        spark, "flights", [row for rows in [*components, invalid] for row in rows]
    )
    fitted = {
        row.airline: row.adjusted_delay
        for row in compute_airline_adjusted_delay(flights).collect()
    }
    expected = dict(
        item for rows in components for item in fit_airline_effects(rows).items()
    )
    assert fitted == pytest.approx(expected, rel=1e-5)


def test_fit_raises_when_not_converged(spark):
    cells = [
        (f"A{n}", f"P{n + step}", 1, float(n * n * step))
        for n in range(5)
        for step in (0, 1)
    ]
    schema = "subject string, setting string, weight bigint, value double"
    with pytest.raises(NotConvergedError):
        fit_two_way(create_df(spark, schema, cells), max_steps=1)


def test_empty_input_returns_no_adjusted_delays(spark):
    assert compute_airline_adjusted_delay(create_df(spark, "flights", [])).isEmpty()

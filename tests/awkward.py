"""An edge-case test dataset. All data is synthetic, including the corrupt records.

One hot-key app accounts for a third of all rows. Timestamps cluster around day, month and window
boundaries.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from storelens.sources.schemas import LISTING_HEADER, REVIEW_HEADER
from tests.building import csv_line, listing, review, utc

HOT_KEY_APP = "Busy"
LINE_SAFE_NAMES = [
    *[
        None,
        "",
        " ",
        "App",
        " Busy\t",
        "busy",
        "Snap, Crop",
        'The "Best" Lens',
        '"',
        'say "n',
    ],
    *[
        "Tab\tinside",
        "back\\slash",
        "Café 🌟",
        "\ufeffMarked",
        "ｚ wide",
        "🌟 Star",
        "Long " * 70,
    ],
]
NAMES = [*LINE_SAFE_NAMES, 'Two\n"lines"', "Carriage\rreturn"]
UNLISTED_NAMES = [
    "Bus",
    "Buzy",
    "BUSYX",
    "Cafe 🌟",
    "Café 🌙",
    "CAFÉ 🌟",
    "Nowhere",
    "x",
    "apP",
]
LISTING_VALUES = {
    "category": [
        "GAME",
        "GAME",
        " GAME ",
        "game",
        "",
        None,
        "ALL",
        'A, "B"',
        "TOOLS\t",
        "T\tAB",
    ],
    "rating": ["4.5", "1", "5.0", " 3.25 ", "5.01", "0.9", "NaN", "4,2", "4e0", None],
    "reviews": ["0", "7", "7", "007", " 12", "2.5k", "9" * 18, "9" * 19, "٣", "", None],
    "size": [
        "8.7M",
        "0.0005k",
        "1.2345k",
        " 3M ",
        "Varies",
        "1,200k",
        "9" * 17 + "M",
        "6k",
        None,
    ],
    "installs": ["10,000+", "0", "5+", " 50+", "many", "9" * 12, "9" * 13, "+", None],
    "type": ["Paid", "Paid", "Paid", "Free", "Free", " Paid ", "paid", "NaN", "", None],
    "price": [
        *[
            "$0.99",
            "$1.98",
            "$0.99",
            "$1.49",
            "$2.01",
            "0",
            "4.99",
            "$4.995",
            " $ 3 ",
            "2.49$",
        ],
        *["$399.99", "$1e1", "$-1.005", "$?", "$1,099.00", "$1e16", "", None],
    ],
    "content_rating": ["Everyone"] * 4
    + ["Everyone ", "everyone", "Everyone 10+", "ALL", "", None],
    "genres": ["Art", "Art;Music", " Music ;Art; Art", ";;", "a;A", "", None],
    "last_updated": [
        *[
            "March 9, 2024",
            " March 09, 2024 ",
            "February 29, 2024",
            "February 29, 2023",
        ],
        *["Mar 9, 2024", "march 9, 2024", "2024-03-09", "May 0, 2024", None],
    ],
    "current_ver": ["1.0", "2.0", "", None],
    "android_ver": ["8.0 and up", "8.0 and up", "8.0 and up", "", None],
}
POLARITIES = [
    *[
        "0.9",
        "1.0",
        "0.8",
        "0.5",
        "0.3",
        "0.295",
        " 0.6\t",
        "+.75",
        "5e-1",
        "1.",
        "0",
        "-0.0",
    ],
    *["-0.4", "-1", "2.5", "0.33333333333333331", "1.3877787807814457e-17", "-1e-30"],
    *["nan", "NaN", "Infinity", "0,5", "٠.٥", "1e9", "", None],
]
LONG_TEXTS = [f"{word} " * 70 for word in ("one", "two", "six", "ten")] + [
    "🌟" * 199,
    "🌟" * 200,
]
TEXTS = [
    *[
        "Good app",
        "good APP, good!",
        ' It\'s "great" ',
        "Crashes 24/7",
        "ÉCRAN écran 画面",
        "a\\",
    ],
    *["slow and ugly", "Slow; ADS", "123", "nan", " nan ", " ", "", None],
]
MALFORMED_LINES = [
    *["", " \t", ",,,,", "," * 12, '"'],
    *['Busy,"open,Positive,0.5,0.1', 'Busy,"a"b,Positive,0.5,0.1'],
    *[
        'Busy,7" tablet,Positive,0.5,0.1',
        "Busy,ok,Positive,0.5",
        "Busy,ok,Positive,0.5,0.1,",
    ],
    *[
        '"App",ok,Positive,0.5,0.1',
        'App,"x',
        LISTING_HEADER,
        REVIEW_HEADER,
        REVIEW_HEADER + " ",
    ],
]
BOUNDARY_DATES = [
    "1969-12-31",
    "2025-01-30",
    "2025-01-31",
    "2025-02-01",
    "2025-02-02",
    "2025-04-01",
]


class EdgeCaseDataset:
    """Deterministically generated rows for all six tables."""

    def __init__(self, seed: int = 7) -> None:
        self._random = random.Random(seed)
        self.tables = {
            "apps": self._listings(NAMES),
            "app_reviews": self._reviews(NAMES, 3000) + self._copied_reviews(),
            "store_lines": self._lines(),
            "review_feed": self._feed(),
            "app_updates": self._updates(),
            "flights": self._flights(),
        }

    def _name(self, names: list) -> str | None:
        return (
            HOT_KEY_APP if self._random.random() < 1 / 3 else self._random.choice(names)
        )

    def _with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.choices(rows, k=len(rows) // 5)
        self._random.shuffle(rows)
        return rows

    def _instant(self) -> datetime:
        minutes = 30 * self._random.randint(-7, 7)
        microseconds = self._random.choice([0, 0, 1, -1])
        offset = timedelta(minutes=minutes, microseconds=microseconds)
        return utc(self._random.choice(BOUNDARY_DATES)) + offset

    def _listing(self, app: str | None) -> dict:
        return listing(
            app, **{name: self._random.choice(v) for name, v in LISTING_VALUES.items()}
        )

    def _listings(self, names: list) -> list[dict]:
        apps = [self._name(names) for _ in range(200)] + [
            f"Quiet {n}" for n in range(150)
        ]
        return self._with_repeats(
            [*map(self._listing, apps), listing("Edge"), listing("Almost")]
        )

    def _reviews(self, names: list, count: int) -> list[dict]:
        choice = self._random.choice
        labels = ["Positive"] * 8 + ["Negative", "Neutral", "nan", "positive", None]
        rows = [
            review(
                self._name(names + UNLISTED_NAMES[:2]),
                choice(POLARITIES),
                choice(TEXTS),
            )
            | {
                "sentiment": choice(labels),
                "sentiment_subjectivity": choice(["0.5"] * 9 + [None]),
            }
            for _ in range(count)
        ]
        return rows + [review("Edge", "0.3")] * 150 + [review("Almost", "0.295")] * 50

    def _copied_reviews(self) -> list[dict]:
        apps = [
            *UNLISTED_NAMES,
            None,
            " ",
            HOT_KEY_APP,
            " Busy\t",
            "Bus",
            "x",
            "Quiet 1",
            "Quiet 2",
        ]
        return [review(app, "0.1", self._random.choice(LONG_TEXTS)) for app in apps]

    def _lines(self) -> list[dict]:
        records = self._listings(LINE_SAFE_NAMES) + self._reviews(LINE_SAFE_NAMES, 3000)
        lines = [*map(csv_line, records), *MALFORMED_LINES * 2]
        self._random.shuffle(lines)
        file_names = ["reviews.csv", "apps.csv", "a b+c.csv"]
        return [
            {"file_name": file_names[n % 3], "line_no": n // 3 + 1, "line": line}
            for n, line in enumerate([LISTING_HEADER] * 3 + lines)
        ]

    def _feed(self) -> list[dict]:
        negative_burst = [
            review("Stormy", self._random.choice(["-0.9", "-0.3", "0.3"]))
            for _ in range(200)
        ]
        rows = []
        for index, row in enumerate(self._reviews(NAMES, 1500) + negative_burst):
            event_time = self._instant()
            lag_seconds = self._random.choice([-5, 0, 3600, 3601, 10**6])
            posted_at = None if self._random.random() < 0.03 else event_time
            timestamps = {
                "posted_at": posted_at,
                "received_at": event_time + timedelta(seconds=lag_seconds),
            }
            rows.append(row | timestamps | {"review_id": index - 500})
        return self._with_repeats(rows)

    def _updates(self) -> list[dict]:
        rows = []
        for update_id in range(400):
            app = self._name([*NAMES[1:], "Newcomer", "Stormy", "Quiet 3"])
            is_delisted = self._random.random() < 0.2
            crawled_listing = self._random.choice(
                [listing(app), listing(app, price=None), self._listing(app)]
            )
            crawl_metadata = {
                "update_id": update_id,
                "crawled_at": self._instant(),
                "delisted": is_delisted,
            }
            rows.append(
                ({"app": app} if is_delisted else crawled_listing) | crawl_metadata
            )
        return self._with_repeats(rows)

    def _flights(self) -> list[dict]:
        column_values = {
            "airport": ["HUB", "HUB", "HUB ", "NORTH, FIELD", "hub", "", None],
            "airline": ["BIG", "BIG", "BIG ", 'AIR "Q", INC', "TINY", "ÉLAN", "", None],
            "year": [2018, 2019, 2020, 2021, 2023, 2024, None],
            "month": [1, 1, 2, 6, 12, 12, 13, 0, None],
            "direction": ["A", "A", "D", "D", "a", "?", None],
            "n_flights": [1, 2, 2, 4, 4, 6, 0, -1, None],
            "avg_delay": [
                -3.5,
                0.0,
                12.25,
                40.1,
                7.7,
                float("nan"),
                float("-inf"),
                None,
            ],
            "n_late": [0, 1, 1, 2, 3, 4, -1, None],
        }
        rows = [
            {name: self._random.choice(v) for name, v in column_values.items()}
            for _ in range(900)
        ]
        defaults = {
            "year": 2024,
            "month": 3,
            "direction": "D",
            "n_flights": 2,
            "n_late": 1,
        }
        isolated_cases = [
            ("ISLE", "SOLO", 5.0),
            ("FOG", "STUCK", 1e18),
            ("FOG", "SPRY", 1.5),
        ]
        for airport, airline, delay in isolated_cases:
            rows.append(
                defaults | {"airport": airport, "airline": airline, "avg_delay": delay}
            )
        return self._with_repeats(rows)

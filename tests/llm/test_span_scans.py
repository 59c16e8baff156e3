"""Test secret and PII scanning. All credentials, addresses and numbers here are synthetic."""

from __future__ import annotations

import random
import re
import string
import time

import pytest

from storelens.llm.pii import RECOGNIZERS, find_personal_data, redact_personal_data
from storelens.llm.queries import query_personal_data, query_secrets
from storelens.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    redact_secrets,
    train_randomness_model,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    PROSE,
    collect_ordered_by_id,
    documents,
    prose,
    sha256,
    write_tables,
)


def extract_digits(match):
    return [int(character) for character in match[0] if character.isdigit()]


def is_card(match):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        12 <= len(extract_digits(match)) <= 19
        and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
    )


REFERENCE_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_FRAGMENTS = (
    "Token|API_KEY|ſecret|passwd|=| = |:|\"|'|AKIA|Q7ZX81KM|0a1b2c3d4e5f|ab| |é|😀"
)
PII_FRAGMENTS = (
    "a|b.c|@|@x.y|.|.1|.25|.256|.0007|1.2.3|+1|+| |-|(555)|4111|11111111|42|0|é|٣"
)


@pytest.mark.parametrize(
    ("query", "rules", "scraps"),
    [
        (query_secrets, REFERENCE_SECRET_RULES, SECRET_FRAGMENTS),
        (query_personal_data, REFERENCE_PII_RULES, PII_FRAGMENTS),
    ],
    ids=["secrets", "personal_data"],
)
def test_reports_match_reference_regexes(spark, tmp_path, query, rules, scraps):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS[:6],
        *("".join(rng.choices(scraps.split("|"), k=60)) for _ in range(1500)),
    ]
    data_dir = write_tables(tmp_path, documents=documents(spark, texts))
    report = sorted(query(spark, data_dir).collect())
    for row, text in zip(report, texts, strict=True):
        spans = [
            (kind, *match.span())
            for kind, (pattern, validator) in rules.items()
            for match in filter(validator, re.finditer(pattern, text or ""))
        ]
        serialized = [
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert row.base_sha256 == sha256(",".join(serialized)), text
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in rules
        ] == serialized
        for kind in rules:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
    assert all(any(row[f"n_{kind}"] for row in report) for kind in rules)


@pytest.fixture(scope="module")
def randomness(spark):
    rng = random.Random(3)
    texts = [prose(lang, 200, rng) for lang in PROSE for _ in range(10)]
    return fit_randomness_model(documents(spark, texts))


def test_markov_models_distinguish_unseen_keys_from_unseen_identifiers(
    spark, randomness
):
    rng = random.Random(4)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
    ]
    keys = ["".join(rng.choices(rng.choice(alphabets), k=32)) for _ in range(100)]
    identifiers = [rng.choices(PROSE["en"].split(), k=6) for _ in range(50)]
    identifiers = [
        *map("_".join, identifiers),
        *("".join(map(str.title, words)) for words in identifiers),
    ]
    texts = [f"voilà {token}, c'est tout" for token in keys + identifiers]
    findings = collect_ordered_by_id(
        find_secrets(documents(spark, texts), randomness), "secrets"
    )
    spans = [[span[:3] for span in row.spans] for row in findings]
    assert spans[:100].count([("random", 6, 38)]) >= 97
    assert spans[100:] == [[]] * 100


def test_secrets_are_redacted(spark, randomness):
    texts = ["é password: hunter22 and Zx81KqP0vB7mWc4Ht9RyLd2N.", "token=short", None]
    redacted = redact_secrets(documents(spark, texts), randomness)
    assert collect_ordered_by_id(redacted, "text") == [
        "é [ASSIGN] and [RANDOM].",
        "token=short",
        None,
    ]


def test_model_trained_on_single_class_has_zero_log_ratios(spark):
    rows = [("Zx81KqP0vB7m", True), (None, False), ("", False), ("word", None)]
    model = train_randomness_model(
        spark.createDataFrame(rows, "token string, is_random boolean")
    )
    assert not model.log_ratios.any()


def test_pii_redaction_respects_validators_and_context(spark):
    cases = {
        "à jo.b@mail.example.org!": "à [EMAIL]!",
        "4111 1111 1111 1111": "[CARD]",
        "4111 1111 1111 1112": None,
        "GB82 WEST 1234 5698 7654 32": "[IBAN]",
        "BE68 5390 0754 7034 EUR": "[IBAN] EUR",
        "GB83WEST12345698765431": None,
        "call (202) 555-0143 now": "call [LOCAL_PHONE] now",
        "lot (202) 555-0143 now": None,
        "is 219-09-9999": "is [SSN]",
        "order 219-09-9999": None,
        "is 000-09-9999": None,
        "from 2001:db8::8a2e:7334 at 12:30:45": "from [IPV6] at 12:30:45",
        "10.0.0.256": None,
        "+1 (202) 555-0143 4111111111111111": "[PHONE_NUMBER] [CARD_NUMBER]",
    }
    redacted = collect_ordered_by_id(
        redact_personal_data(documents(spark, list(cases))), "text"
    )
    assert redacted == [expected or text for text, expected in cases.items()]


def test_context_words_adjust_confidence_score(spark):
    texts = ["client 10.1.2.3", "at 10.1.2.3", "version 10.1.2.3"]
    findings = collect_ordered_by_id(
        find_personal_data(documents(spark, texts)), "personal_data"
    )
    assert [row.spans[0].score for row in findings] == [0.9, 0.6, 0.3]


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "a@", "+1(", "A1:", "AB12 "])
def test_no_pattern_takes_quadratic_time(unit):
    text = unit * 100_000 + "@ .1.1.1"
    start_time = time.process_time()
    for recognizer in RECOGNIZERS:
        list(recognizer.spans(text))
    assert time.process_time() - start_time < 20

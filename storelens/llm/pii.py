"""Detection and redaction of personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their scores. Each pattern runs in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from storelens.llm.batches import (
    KeepColumns,
    annotate,
    as_valid_utf8,
    unique_column_name,
)
from storelens.llm.spans import (
    FINDINGS_SCHEMA,
    Span,
    apply_redaction,
    build_findings_array,
    find_matching_rows,
    merge_spans,
)

# Characters of context on each side of a span, and the score adjustment for a context match.
CONTEXT_WINDOW = 40
CONTEXT_WEIGHT = 0.3

# Positive context words for each PII kind, and negative ones that suggest a number is not PII.
_EMAIL_WORDS = "email mail contact courriel correo"
_IP_WORDS = "ip address host client server login"
_CARD_WORDS = "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
_PHONE_WORDS = "phone tel telephone mobile cell call fax telefon téléphone teléfono"
_BANK_WORDS = "iban account bank transfer konto compte cuenta"
_SSN_WORDS = "ssn social security taxpayer"
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build release isbn sku serial order tracking".split()
)


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def passes_luhn(value: str) -> bool:
    """Return whether the value has 12 to 19 digits and a valid Luhn check digit."""
    digits = _extract_digits(value)[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def passes_mod97(value: str) -> bool:
    """Return whether the value has a valid IBAN length and ISO 7064 check digits."""
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``hint`` is a cheap RE2 prefilter that must match whenever ``pattern`` does. ``score`` is the
    base score of a validated span, boosted by ``context`` words. ``always`` bypasses the score
    threshold. ``shorten`` retries an invalid match with trailing space-separated groups removed.
    """

    kind: str
    pattern: str
    hint: str
    validate: Callable[[str], bool]
    score: float
    context: str
    always: bool = False
    shorten: bool = False

    def _score(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(0, start - CONTEXT_WINDOW) : start]} {text[end : end + CONTEXT_WINDOW]}"
        words = set(regex.findall(r"\p{L}+", context_text.lower()))
        evidence = bool(words.intersection(self.context.split())) - bool(
            words & _NEGATIVE_CONTEXT_WORDS
        )
        return round(min(1.0, max(0.0, self.score + CONTEXT_WEIGHT * evidence)), 6)

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches that pass validation."""
        for match in regex.finditer(self.pattern, text):
            value, start = match[0], match.start()
            while value and not self.validate(value):
                value = value.rpartition(" ")[0] if self.shorten else ""
            if value:
                end = start + len(value)
                yield Span(self.kind, start, end, self._score(text, start, end))


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        validate=bool,
        score=0.9,
        context=_EMAIL_WORDS,
        always=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"\.[0-9]+\.[0-9]+\.[0-9]",
        validate=_is_ipv4,
        score=0.6,
        context=_IP_WORDS,
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]++)++",
        hint=r"[0-9](?:[ -]?[0-9]){11}",
        validate=passes_luhn,
        score=0.7,
        context=_CARD_WORDS,
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        validate=_is_phone,
        score=0.7,
        context=_PHONE_WORDS,
        always=True,
    ),
    # The next two handle numbers next to other digits, where the greedy patterns above overmatch.
    Recognizer(
        "card_number",
        r"(?<![0-9])[2-6](?:[0-9]{12,18}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        hint=r"[0-9](?:[ -]?[0-9]){12}",
        validate=passes_luhn,
        score=0.6,
        context=_CARD_WORDS,
    ),
    Recognizer(
        "phone_number",
        r"\+[0-9]{1,3}(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-]?[0-9]{2,4}+){2,4}?(?![0-9]|[.-][0-9])",
        hint=r"\+[0-9]",
        validate=_is_phone,
        score=0.6,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])",
        hint=r"[0-9]{3}[ .-]?[0-9]{3}",
        validate=_is_phone,
        score=0.3,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint=r"[A-Z]{2}[0-9]{2}",
        validate=passes_mod97,
        score=0.8,
        context=_BANK_WORDS,
        shorten=True,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=r"-[0-9]{2}-[0-9]{4}",
        validate=_is_ssn,
        score=0.5,
        context=_SSN_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        hint=r":[0-9A-Fa-f]{0,4}:",
        validate=_is_ipv6,
        score=0.6,
        context=_IP_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    min_score: float = 0.5,
    text_col: str = "text",
    output_col: str = "personal_data",
    keep: KeepColumns = None,
) -> DataFrame:
    """Scan each full text for PII and add the detected ``spans`` and the ``redacted`` text.

    Spans from ``always`` recognizers are all reported and may overlap. Other spans must reach
    ``min_score`` and not be contained in another span. Spans are sorted by start offset, then by
    recognizer order. A null, empty or PII-free text has no spans and a null ``redacted``.
    """
    prefilter_pattern = "|".join(recognizer.hint for recognizer in recognizers)

    def iter_findings(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        candidate_rows = find_matching_rows(texts, prefilter_pattern)
        candidate_texts = texts.take(pa.array(candidate_rows, pa.int64()))
        findings = [(text, [], []) for text in candidate_texts.to_pylist()]
        for recognizer in recognizers:
            for index in find_matching_rows(candidate_texts, recognizer.hint):
                text, base_spans, extra_spans = findings[index]
                if recognizer.always:
                    base_spans.extend(recognizer.spans(text))
                else:
                    extra_spans.extend(
                        span
                        for span in recognizer.spans(text)
                        if span.score >= min_score
                    )
        for row, (text, base_spans, extra_spans) in zip(candidate_rows, findings):
            yield row, text, merge_spans(base_spans, extra_spans)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return build_findings_array(len(texts), iter_findings(texts))

    return annotate(
        docs, [as_valid_utf8(text_col)], scan_batch, output_col, FINDINGS_SCHEMA, keep
    )


def redact_personal_data(
    docs: DataFrame, *, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Replace detected PII with placeholders such as ``[EMAIL]``, keeping all rows and columns."""
    findings_col = unique_column_name(docs, "personal_data")
    findings_df = find_personal_data(
        docs, min_score=min_score, text_col=text_col, output_col=findings_col
    )
    return apply_redaction(findings_df, text_col, findings_col)

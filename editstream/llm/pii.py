"""Detect and mask personally identifiable information (PII).

Each PII kind has a recognizer with three steps: a regex finds candidate spans, a validator (a
checksum where the format has one) confirms them, and nearby context words adjust the score.
"""

from __future__ import annotations

import ipaddress
import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from editstream.llm.batches import to_python_objects, configure_python_workers

CONTEXT_BEFORE = 40
CONTEXT_AFTER = 20
POSITIVE_CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2

# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

Span = tuple[str, int, int, float]
_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,score:double>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": "float64"}
)
_LETTERS_REGEX = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class PiiRecognizer:
    """A recognizer for one kind of PII.

    `trigger` is an RE2 pattern found in every match of `pattern`, used as a fast vectorized
    prefilter to skip most texts. `score` is a validated match's base score; `context` words raise it.
    """

    kind: str
    pattern: str
    trigger: str
    score: float
    context: str
    confirm: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                yield self.kind, *match.span(), self._score(text, *match.span())

    def _score(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(start - CONTEXT_BEFORE, 0) : start]} {text[end : end + CONTEXT_AFTER]}"
        words = set(_LETTERS_REGEX.findall(context_text.lower()))
        has_positive_context = not words.isdisjoint(self.context.split())
        has_negative_context = not words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
        return round(
            min(
                self.score
                + POSITIVE_CONTEXT_BONUS * has_positive_context
                - NEGATIVE_CONTEXT_PENALTY * has_negative_context,
                1.0,
            ),
            2,
        )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card_number(text: str) -> bool:
    """Return whether `text` has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    checksum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def is_iban(text: str) -> bool:
    """Return whether `text` has a valid IBAN length and passes the ISO 13616 mod-97 check."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(text: str) -> bool:
    """Return whether `text` passes the US ABA routing number checksum (digit weights 3, 7, 1)."""
    weighted_digits = zip(itertools.cycle((3, 7, 1)), _extract_digits(text))
    return sum(weight * digit for weight, digit in weighted_digits) % 10 == 0


def is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_public_ipv6(text: str) -> bool:
    try:
        return ipaddress.IPv6Address(text) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def looks_random(text: str) -> bool:
    return len(set(text)) >= 10 and 2 <= len(_extract_digits(text)) < len(text)


# (*SKIP) does not affect the matches. It avoids retrying a long failed run at every position.
BASE_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        trigger="@",
        score=0.85,
        context="contact email mail mailto write",
    ),
    PiiRecognizer(
        "ip",
        r"[0-9]+(*SKIP)(?:\.[0-9]+){3}",
        trigger=r"\.[0-9]+\.[0-9]",
        score=0.7,
        context="address client host ip login server",
        confirm=is_ipv4,
    ),
    PiiRecognizer(
        "card",
        r"[0-9]+(?:[ -][0-9]+)*",
        trigger=r"(?:[0-9][ -]?){13}",
        score=0.75,
        context="amex card credit debit mastercard payment visa",
        confirm=is_card_number,
    ),
    PiiRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=r"\+[0-9]",
        score=0.7,
        context="call cell fax mobile phone tel telephone",
        confirm=is_phone_number,
    ),
)

# Kinds with a base score below 0.5 are too ambiguous to report without a context word.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    PiiRecognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} (?![A-Z]+\b)[A-Z0-9]{1,4})\b",
        trigger=r"[A-Z]{2}[0-9]{2}",
        score=0.85,
        context="account bank iban transfer",
        confirm=is_iban,
    ),
    PiiRecognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        trigger=r":[0-9A-Fa-f]{0,4}:",
        score=0.7,
        context="address client host ip ipv server",
        confirm=is_public_ipv6,
    ),
    PiiRecognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger=r"-[0-9]{2}-[0-9]{4}",
        score=0.5,
        context="security social ssn taxpayer",
        confirm=is_social_security_number,
    ),
    PiiRecognizer(
        "routing",
        r"(?<![\w.+-])[0-9]{9}(?![\w-])",
        trigger=r"[0-9]{9}",
        score=0.3,
        context="aba bank routing",
        confirm=is_routing_number,
    ),
    PiiRecognizer(
        "local_phone",
        r"(?<![\w+.(-]|[0-9)] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}\b",
        trigger=r"[0-9]{3}[ .-]?[0-9]{3}",
        score=0.3,
        context="call cell fax mobile phone tel telephone",
        confirm=is_phone_number,
    ),
    PiiRecognizer(
        "secret",
        r"(?<![\w/+.-])[A-Za-z0-9_/+-]{20,}+(?![\w@])",
        trigger=r"[0-9][A-Za-z_/+-]*[0-9]",
        score=0.25,
        context="apikey bearer credential key password secret token",
        confirm=looks_random,
    ),
)


def detect_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add or replace a `spans` column with the kind, start, end and score of each PII match.

    Offsets are in code points, with an exclusive end. Spans are ordered by recognizer, then by start;
    different kinds may overlap. At the default `min_score`, context never suppresses a validated
    span of the four base kinds. Rows are processed independently, and null text has no spans.
    """
    configure_python_workers(docs.sparkSession)

    @arrow_udf(_SPANS_SCHEMA)
    def detect_pii_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_spans(texts, min_score, recognizers), pa.list_(_SPAN_ARROW_TYPE)
        )

    return docs.withColumn("spans", detect_pii_udf("text"))


def mask_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII match in `text` with a placeholder such as `<EMAIL>`. Null text stays null.

    Overlapping spans are merged and use the first span's placeholder. Other columns are unchanged.
    """
    configure_python_workers(docs.sparkSession)

    @arrow_udf("string")
    def mask_pii_udf(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(
            to_python_objects(texts), _detect_spans(texts, min_score, recognizers)
        )
        return pa.array(
            [
                _mask_spans(text, spans) if spans else text
                for text, spans in texts_with_spans
            ],
            "string",
        )

    return docs.withColumn("text", mask_pii_udf("text"))


def _detect_spans(
    texts: pa.Array, min_score: float, recognizers: Sequence[PiiRecognizer]
) -> list[list]:
    spans_by_row = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        is_candidate = pc.match_substring_regex(texts, recognizer.trigger)
        for row_index in pc.indices_nonzero(is_candidate).to_pylist():
            spans = recognizer.spans(texts[row_index].as_py())
            spans_by_row[row_index] += (span for span in spans if span[-1] >= min_score)
    return spans_by_row


def _mask_spans(text: str, spans: list[Span]) -> str:
    segments, masked_end = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= masked_end:
            segments += text[masked_end:start], f"<{kind.upper()}>"
        masked_end = max(masked_end, end)
    return "".join([*segments, text[masked_end:]])

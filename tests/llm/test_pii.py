"""PII tests. Every address, number and key is synthetic or a published example."""

import hashlib
import random
import re

import pytest

from editstream.llm.pii import detect_pii, mask_pii
from editstream.llm.queries import personal_data_spans
from tests.llm.support import to_sorted_tuples, documents, make_edge_case_rows


def is_luhn_valid(digits):
    return (
        sum(sum(map(int, str(int(d) << n % 2))) for n, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


def reference_spans(text):
    """Yield "kind:start:end" spans for the base PII kinds using simple reference regexes."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card" and 13 <= len(digits) <= 19 and is_luhn_valid(digits)
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield f"{kind}:{match.start()}:{match.end()}"


def collect_pii_spans(spark, texts):
    rows = detect_pii(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [
        [(s.kind, row.text[s.start : s.end], s.score) for s in row.spans]
        for row in rows
    ]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        *"@@....+- ()_é😀a1",
        "25",
        "0007",
        "300",
        "b.c",
        "4111 1111",
        "11111111",
        " order ",
    ]
    parts += ["+49 30", "1.2.3", "x@y.z", "4111111111111111"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(3000)]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = personal_data_spans(spark, str(tmp_path)).collect()
    for row in rows:
        expected = ",".join(reference_spans(texts[row.doc_id]))
        assert row.spans.startswith(expected)
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert row[1:5] == tuple(map(expected.count, ("email", "ip", "card", "phone")))
    assert all(sum(row[col_index] for row in rows) > 50 for col_index in range(1, 5))


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 0.75)],
        "Visa: 4111111111111111": [("card", "4111111111111111", 1.0)],
        "order 4111111111111111": [("card", "4111111111111111", 0.55)],
        "card 4111111111111112": [],
        "to GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.85)
        ],
        "BE68 5390 0754 7034 BIC": [("iban", "BE68 5390 0754 7034", 0.85)],
        "IBAN GB82WEST12345698765433": [],
        "SSN 078-05-1120": [("ssn", "078-05-1120", 0.85)],
        "SSN 666-05-1120": [],
        "routing 123456780": [("routing", "123456780", 0.65)],
        "about 123456780 stars": [],
        "call (202) 555-0143": [("local_phone", "(202) 555-0143", 0.65)],
        "scores 202 555 0143": [],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 1.0)],
        "from 2001:db8::8a2e:370:7334.": [("ipv6", "2001:db8::8a2e:370:7334", 0.7)],
        "at 12:30:45, add::face": [],
        'token = "0a1b2c3d4e5f60718293a4b5"': [
            ("secret", "0a1b2c3d4e5f60718293a4b5", 0.6)
        ],
        "commit 0a1b2c3d4e5f60718293a4b5": [],
    }
    assert dict(zip(cases, collect_pii_spans(spark, cases))) == cases


@pytest.mark.parametrize("unit", ["a", "7", "1 ", "a.", "+1"])
def test_detects_pii_after_long_repetitive_prefix(spark, unit):
    (spans,) = collect_pii_spans(
        spark, [unit * 300_000 + "; ann@example.org, 192.0.2.1"]
    )
    assert [text for _, text, _ in spans] == ["ann@example.org", "192.0.2.1"]


def test_masking_merges_overlaps(spark):
    text = "é ann@192.0.2.1 and 192.0.2.7, +1 202 555 0143."
    masked = mask_pii(documents(spark, [(1, text)])).first().text
    assert masked == "é <EMAIL> and <IP>, <PHONE>."


def test_edge_case_rows_and_empty_input_are_unchanged(odd_docs, no_docs):
    assert to_sorted_tuples(detect_pii(odd_docs).select("spans")) == [([],)] * len(
        make_edge_case_rows()
    )
    assert to_sorted_tuples(mask_pii(odd_docs)) == to_sorted_tuples(odd_docs)
    assert detect_pii(no_docs).collect() == mask_pii(no_docs).collect() == []

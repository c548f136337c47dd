"""Tests that anchor expansion matches the reference regexes exactly and also detects context-dependent PII.

All addresses, numbers and passwords in this file are synthetic.
"""

import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from monthwise.llm.pii import find_personal_data, redact_personal_data, scan_texts
from monthwise.llm.queries import BASE_KINDS, personal_data_report
from tests.llm.support import (
    get_physical_plan,
    make_random_text,
    deterministic_settings,
    table,
    add_conflicting_columns,
)


def extract_digits(match):
    return [int(char) for char in match if char in "0123456789"]


def is_luhn_valid(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *"@@..--  ++()aZ_é😀İ\n0",
    "1",
    "25",
    "255",
    "256",
    "007",
    "1.2.",
    "4242",
    "4242 4242",
    "+1 ",
    "x@y.z",
]


def find_pii_with_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_text(text):
    return next(scan_texts(pa.array([text])))


@deterministic_settings
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=20, max_size=80).map("".join))
def test_base_kinds_match_reference_regexes(text):
    assert [
        span for span in scan_text(text) if span.kind in BASE_KINDS
    ] == find_pii_with_regex(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c@d.e", [("email", "a@b.c")]),
        ("999.1.2.3.4 and 1.2.3.4.5", [("ip", "1.2.3.4")]),
        (
            "write to Kim [at] example [dot] org.",
            [("masked_email", "Kim [at] example [dot] org")],
        ),
        ("from 2001:DB8::8a2e:7334.", [("ipv6", "2001:DB8::8a2e:7334")]),
        ("Telephone: (555) 010-0199, thanks", [("local_phone", "(555) 010-0199")]),
        ("ftp://kim:not-a-secret@localhost/", [("url_login", "kim:not-a-secret")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 is mine",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        (
            "(see HTTPS://example.org/~kim/cv.html).",
            [("profile_url", "HTTPS://example.org/~kim/cv.html")],
        ),
        ("Kim\n12 Old Mill Road, flat 3", [("street_address", "12 Old Mill Road")]),
        (
            "2 miles down the road, 1.5 big lanes, 7 old streetcars, https://example.org/users/",
            [],
        ),
        ("SSN 123-45-6789", [("ssn", "123-45-6789")]),
        ("Account no. 1234-5678.", [("account", "1234-5678")]),
        ("IBAN GB83 WEST 1234 5698 7654 32, SSN 666-45-6789, ISSN 123-45-6789", []),
        (
            "At 10:30:15 std::vector v2.0.1 cost 1,234.50; see https://example.org/docs",
            [],
        ),
    ],
)
def test_span_boundaries_and_validation(text, expected):
    assert [(kind, text[start:end]) for kind, start, end in scan_text(text)] == expected


def test_report_matches_reference_regexes_on_corpus(spark, sample_dir):
    result = personal_data_report(spark, sample_dir)
    report = {row.doc_id: row for row in result.collect()}
    for document in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        spans, row = find_pii_with_regex(document["text"]), report[document["doc_id"]]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        ]
    assert "Exchange" not in get_physical_plan(result)


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(300_000, 1) + " " + "7" * 10_000 + ".1.1.1 a@b.c"
    docs = table(
        spark, [(None, "a@b.c"), (1, None), (2, ""), (3, long_text), (3, long_text)]
    )
    result = (
        find_personal_data(add_conflicting_columns(docs, "pii_spans"))
        .orderBy("doc_id")
        .collect()
    )
    trailing_spans = [("email", len(long_text) - 5, len(long_text))]
    assert [row.pii_spans for row in result] == [
        [("email", 0, 5)],
        [],
        [],
        trailing_spans,
        trailing_spans,
    ]
    assert find_personal_data(table(spark, [])).collect() == []


def test_invalid_utf8_byte_counts_as_one_character(spark):
    docs = spark.sql("SELECT concat(string(X'FF'), ' a@b.c') AS text")
    assert find_personal_data(docs).select("pii_spans").first()[0] == [("email", 2, 7)]


def test_overlapping_spans_are_redacted_together(spark):
    docs = table(spark, [(0, "é kim@10.0.0.1 or +1 555 010 0199!"), (1, None)])
    assert [row.text for row in redact_personal_data(docs).collect()] == [
        "é [EMAIL] or [PHONE]!",
        "",
    ]

"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds all anchors: at-signs, digits, URL schemes and keywords. Parsers run only at those
anchors, scanning left and right for the identifier's boundaries and validating it, so ordinary text costs one
table lookup per character. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator
from string import digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from monthwise.llm import pii_parsers as parsers
from monthwise.llm.batches import map_texts

# Parser and anchors for each kind of PII. This order breaks ties between spans with the same start offset.
KINDS: dict[str, tuple[parsers.Parser, tuple[str, ...]]] = {
    "email": (parsers.email, ("@",)),
    "ip": (parsers.ipv4, tuple(digits)),
    "card": (parsers.card, tuple(digits)),
    "phone": (parsers.phone, tuple(f"+{digit}" for digit in digits)),
    "masked_email": (parsers.masked_email, ("[at]", "(at)", " [at] ", " (at) ")),
    "ipv6": (parsers.ipv6, tuple(f"{digit}:" for digit in digits + "abcdef")),
    "local_phone": (
        parsers.local_phone,
        ("tel:", "sms:", "fax:", "phone:", "telephone:", "mobile:"),
    ),
    "url_login": (parsers.url_login, ("://",)),
    "profile_url": (parsers.profile_url, ("http://", "https://")),
    "street_address": (
        parsers.street_address,
        (" street", " avenue", " road", " boulevard", " lane"),
    ),
    "iban": (parsers.iban, ("iban",)),
    "ssn": (parsers.social_security, ("ssn", "social security number")),
    "account": (
        parsers.account,
        ("account number", "account no", "acct", "routing number"),
    ),
}
SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_personal_data(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``pii_spans`` with the kind, start and exclusive end (in code points) of every identifier in the text.

    Spans are sorted by start, then by ``KINDS`` order. Spans of the same kind are leftmost, non-overlapping matches,
    and substrings of a candidate that fails validation are not retried. Spans of different kinds may overlap. Null
    and empty texts have no spans, and texts are never truncated. All rows are preserved, including duplicates, and
    empty input gives empty output. Other columns pass through unchanged, but an existing ``pii_spans`` is overwritten.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(list(scan_texts(texts)), SPANS)

    return docs_df.withColumn("pii_spans", map_texts(text_col, find_spans, SPANS))


def redact_personal_data(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each span detected by :func:`find_personal_data` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts become empty strings.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_redact, texts.to_pylist(), scan_texts(texts))), pa.string()
        )

    return docs_df.withColumn(text_col, map_texts(text_col, redact_batch, pa.string()))


def scan_texts(texts: pa.Array) -> Iterator[list[Span]]:
    """Yield the sorted PII spans of each text."""
    automaton = _build_anchor_automaton()
    kind_order = list(KINDS)
    for text in pc.ascii_lower(texts).to_pylist():
        spans, previous_ends = [], dict.fromkeys(KINDS, 0)
        for last_pos, (anchor_length, anchor_parsers) in automaton.iter(text):
            anchor_start = last_pos + 1 - anchor_length
            for kind, parse in anchor_parsers:
                if anchor_start >= previous_ends[kind] and (
                    candidate := parse(
                        text, anchor_start, last_pos + 1, previous_ends[kind]
                    )
                ):
                    previous_ends[kind] = candidate.end
                    if candidate.valid:
                        spans.append(Span(kind, candidate.start, candidate.end))
        yield sorted(spans, key=lambda span: (span.start, kind_order.index(span.kind)))


def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind, (parse, anchors) in KINDS.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind, parse))
    automaton = ahocorasick.Automaton()
    for anchor in parsers_by_anchor:
        automaton.add_word(anchor, (len(anchor), parsers_by_anchor[anchor]))
    automaton.make_automaton()
    return automaton


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])

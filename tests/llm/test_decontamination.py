"""Tests that winnowing flags the same contaminated words as a brute-force n-gram lookup."""

import random
import re

import pytest

from monthwise.llm import decontamination
from monthwise.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import numbered, make_random_text, table, add_conflicting_columns
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())


def brute_force_contamination(text, items, window):
    words = words_of(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1):
            if size and tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_item_ids),
    )


@pytest.mark.parametrize(
    ("window", "gram", "filter_bits"), [(13, 8, 1 << 20), (7, 2, 64), (5, 9, 1 << 20)]
)
def test_matches_brute_force_when_all_words_are_frequent(
    spark, monkeypatch, window, gram, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    monkeypatch.setattr(decontamination, "HITS_PER_LANE", 20)
    rng = random.Random(4)
    words = ["to ", "TO, ", "é9_", "É9\n"]
    items = [rng.choices(words, k=size) for size in (0, 4, 6, 9, 12, 13, 14, 30, 60)]

    def make_quotation():
        start = rng.choice([0, 0, 1, 5])
        return [
            *rng.choices(words, k=rng.randint(0, 9)),
            *rng.choice(items)[start : start + rng.randint(11, 20)],
        ]

    texts = ["".join(make_quotation() + make_quotation()) for _ in range(150)]
    items = list(map("".join, items))
    result = find_contamination(
        numbered(spark, texts),
        table(spark, list(enumerate(items)), ITEMS_SCHEMA),
        window,
        gram,
    )
    assert [
        (
            row.n_words,
            row.n_hit,
            [position for span in row.hit_spans for position in range(*span)],
            row.item_ids,
        )
        for row in result.orderBy("doc_id").collect()
    ] == [brute_force_contamination(text, items, window) for text in texts]


def test_contamination_threshold_is_five_percent_inclusive(spark):
    item = make_random_text(13, 1)
    docs = numbered(
        spark,
        [
            f"{item} {make_random_text(247, 2)}",
            f"{item} {make_random_text(248, 2)}",
            item.rpartition(" ")[0],
        ],
    )
    result = find_contamination(docs, table(spark, [(0, item)], ITEMS_SCHEMA))
    assert collect_sorted_rows(result.select("doc_id", "n_hit", "contaminated")) == [
        (0, 13, True),
        (1, 13, False),
        (2, 0, False),
    ]


def test_common_prefix_is_flagged_only_when_full_window_matches(spark):
    prefix = make_random_text(12, "stock")
    items = table(
        spark, [(i, f"{prefix} item{i} end") for i in range(3000)], ITEMS_SCHEMA
    )
    docs = numbered(
        spark, [f"{prefix} item17", *[f"{prefix} text{i}" for i in range(3000)]]
    )
    matched_df = find_contamination(docs, items).filter("n_hit > 0")
    assert collect_sorted_rows(matched_df.select("doc_id", "n_hit", "item_ids")) == [
        (0, 13, [17])
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "Word"),
        (1, None),
        (2, ""),
        (3, "no id"),
        (3, "no id"),
        (4, make_random_text(300_000, 1) + " word"),
    ]
    docs = add_conflicting_columns(
        table(spark, rows), "n_hit", "item_id", "contaminated"
    )
    items = add_conflicting_columns(
        table(
            spark,
            [(7, "word"), (7, "word"), (None, "no id"), (8, None), (9, "?")],
            ITEMS_SCHEMA,
        )
    )
    assert collect_sorted_rows(
        find_contamination(docs, items).select("doc_id", "n_words", "n_hit", "item_ids")
    ) == [
        (None, 1, 1, [7]),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 2, 2, []),
        (3, 2, 2, []),
        (4, 300_001, 1, [7]),
    ]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df.select("doc_id")
    ) == [(1,), (2,), (4,)]
    assert drop_contaminated(docs, table(spark, [], ITEMS_SCHEMA)).count() == len(rows)
    assert find_contamination(table(spark, []), items).collect() == []

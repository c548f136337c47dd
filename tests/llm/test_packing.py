"""Tests that packing places each token exactly once within all sequence limits. Prompts and answers are synthetic."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from monthwise.llm.corpus import tokenizer_path
from monthwise.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    fill_bins,
    pack_examples,
)
from monthwise.llm.queries import packing_plan
from tests.llm.support import make_random_text, table, add_conflicting_columns
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_and_assert_contiguous(segments, key_col, offset_col):
    groups = defaultdict(list)
    for seg in sorted(segments, key=lambda seg: seg[offset_col]):
        groups[seg[key_col]].append(seg)
    for group in groups.values():
        assert [seg[offset_col] for seg in group] == list(
            accumulate((prev.length for prev in group[:-1]), initial=0)
        )
    return groups


def test_dot_product_heuristic_pairs_complementary_items():
    demands = np.array([[7, 7, 3, 3, 3, 3], [1, 1, 1, 1, 8, 8]])
    assert list(fill_bins(demands, np.array([10, 10]))) == [[4, 0], [5, 1], [2, 3]]
    with pytest.raises(ValueError, match="larger than a bin"):
        list(fill_bins(demands, np.array([10, 7])))


def test_packs_entire_corpus_with_under_one_percent_padding(spark, sample_dir, encode):
    segments = packing_plan(spark, sample_dir).collect()
    by_document = group_and_assert_contiguous(segments, "doc_id", "start")
    sequences = group_and_assert_contiguous(segments, "sequence_id", "offset")
    for document in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids, doc_segments = (
            np.array([*encode(document["text"]), 2], "<u4"),
            by_document[document["doc_id"]],
        )
        assert (
            sum(seg.length for seg in doc_segments)
            == doc_segments[0].doc_tokens
            == len(ids)
        )
        assert all(
            seg.ids_crc32 == zlib.crc32(ids[seg.start :][: seg.length])
            for seg in doc_segments
        )
    sequence_lengths = [
        sum(seg.length for seg in sequence) for sequence in sequences.values()
    ]
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.99 * 4096 * len(
        sequence_lengths
    )


def test_instruction_packing_respects_limits_and_preserves_labels(
    spark, tokenizer_file, encode
):
    rng = random.Random(6)
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=40)
    rows = [
        (
            doc_id,
            make_random_text(rng.randint(0, 30), doc_id),
            make_random_text(rng.randint(0, 16), -doc_id),
        )
        for doc_id in range(300)
    ]
    examples = table(spark, rows, "doc_id bigint, question string, text string")
    packed_df, repartitioned_df = (
        pack_examples(
            examples.repartition(n_partitions),
            tokenizer_file,
            2,
            limits,
            "question",
            pool_rows=100,
        )
        for n_partitions in (1, 5)
    )
    segments = packed_df.collect()
    assert sorted(segments) == sorted(repartitioned_df.collect())
    for sequence in group_and_assert_contiguous(
        segments, "sequence_id", "offset"
    ).values():
        assert len(sequence) <= 4
        assert (
            sum(seg.length for seg in sequence) <= 96
            and sum(seg.loss_tokens for seg in sequence) <= 40
        )
    for doc_id, doc_segments in group_and_assert_contiguous(
        segments, "doc_id", "start"
    ).items():
        ids = np.frombuffer(b"".join(seg.token_ids for seg in doc_segments), "<u4")
        loss_mask = np.concatenate(
            [
                np.arange(seg.length) >= seg.length - seg.loss_tokens
                for seg in doc_segments
            ]
        )
        assert ids[~loss_mask].tolist() == encode(rows[doc_id][1])
        assert ids[loss_mask].tolist() == [*encode(rows[doc_id][2]), 2]


def test_duplicate_rows_are_distributed_across_pools(spark, tokenizer_file):
    rows = (
        [(None, "say that again")] * 700
        + [(7, "twice")] * 2
        + [(i, "once") for i in range(10, 1308)]
    )
    packed_rows, repartitioned_rows = (
        pack_examples(
            table(spark, rows).repartition(n_partitions),
            tokenizer_file,
            2,
            pool_rows=100,
        ).collect()
        for n_partitions in (1, 5)
    )
    assert Counter(packed_rows) == Counter(repartitioned_rows)
    assert Counter(seg.doc_id for seg in packed_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert max(Counter(seg.sequence_id >> 32 for seg in packed_rows).values()) < 150
    group_and_assert_contiguous(packed_rows, "sequence_id", "offset")


def test_packs_and_assembles_edge_case_rows(spark, tokenizer_file, encode):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, make_random_text(100_000, 1)),
    ]
    docs = add_conflicting_columns(table(spark, rows), "length", "offset", "prompt")
    packed_df = pack_examples(docs, tokenizer_file, 2)
    assert collect_sorted_rows(
        packed_df.filter("start = 0").select("doc_id", "doc_tokens")
    ) == [(doc_id, len(encode(text)) + 1) for doc_id, text in rows]
    sequences = assemble_sequences(packed_df, 4096, pad_id=70_000).collect()
    ids = np.array([np.frombuffer(sequence.token_ids, "<u4") for sequence in sequences])
    assert (
        ids.shape[1] == 4096
        and sum(len(sequence.segments) for sequence in sequences) == packed_df.count()
    )
    assert sorted(ids[ids != 70_000]) == sorted(
        token for _, text in rows for token in [*encode(text), 2]
    )
    assert pack_examples(table(spark, []), tokenizer_file, 2).collect() == []

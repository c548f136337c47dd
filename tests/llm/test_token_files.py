"""Tests that token IDs match the reference tokenizer and round-trip through token files."""

import pickle
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from monthwise.llm.corpus import tokenizer_path
from monthwise.llm.queries import token_file_index
from monthwise.llm.token_files import TokenDataset, read_token_files, write_token_files
from monthwise.llm.tokens import TextEncoder
from tests.llm.support import (
    make_random_text,
    deterministic_settings,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"   \n\t\r.,'aZ1é́\xa0\x85 　\x1c<Σ😀漢",
    "'s",
    "'ll",
    "the",
    "...",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, spark):
    return TextEncoder(spark, tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


def encode_texts(tokenizer_file, texts, end_id):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


@deterministic_settings
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), max_size=5)
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.by_word
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_falls_back_to_full_text_encoding_when_tokens_span_words(spark, tmp_path):
    vocabulary = {"f": 0, " ": 1, "t": 2, "f ": 3, "f t": 4}
    Tokenizer(models.BPE(vocabulary, [("f", " "), ("f ", "t")])).save(
        f"{tmp_path}/spanning.json"
    )
    ids, _ = TextEncoder(spark, f"{tmp_path}/spanning.json").encode(pa.array(["f t"]))
    assert ids.tolist() == [4]


def test_index_matches_tokenizer_on_corpus(spark, sample_dir, tokenizer_file, tmp_path):
    documents = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    encoded = encode_texts(tokenizer_file, documents["text"], 0)
    lengths = list(map(len, encoded))
    checksums = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in encoded]
    expected = zip(
        documents["doc_id"],
        accumulate(lengths[:-1], initial=0),
        lengths,
        checksums,
        strict=True,
    )
    assert collect_sorted_rows(
        token_file_index(spark, sample_dir, str(tmp_path))
    ) == list(expected)


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip_across_files_and_via_random_access(
    spark, tokenizer_file, tmp_path, end_id
):
    rows = [(-1, None), (0, ""), (1, "!"), (1, "!"), (2, make_random_text(20_000, 2))]
    rows += [*[(i, make_random_text(i % 9, i)) for i in range(3, 200)], (None, "last")]
    docs = add_conflicting_columns(table(spark, rows[::-1]), "start", "text_hash")
    path = f"{tmp_path}/my tokens"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        manifest = write_token_files(
            docs,
            path,
            tokenizer_file,
            end_id,
            sequence_length=16,
            sequences_per_batch=5,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    expected = encode_texts(tokenizer_file, [text for _, text in rows], end_id)
    actual = read_token_files(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.start for row in actual] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )
    assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in actual] == expected

    dataset = pickle.loads(pickle.dumps(TokenDataset(path)))
    allocated_before = pa.total_allocated_bytes()
    sequences = list(dataset)
    assert pa.total_allocated_bytes() <= allocated_before and manifest.count() > 1
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(16, 16)}
    assert [
        token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
    ] == list(chain(*expected))
    with pytest.raises(FileExistsError):
        write_token_files(docs, path, tokenizer_file, end_id)


def test_empty_input_produces_empty_dataset(spark, tokenizer_file, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), tokenizer_file, 0)
    assert (
        read_token_files(spark, str(tmp_path)).collect() == []
        and len(TokenDataset(str(tmp_path))) == 0
    )

"""Tests that the fixity audit reports exactly the corrupted records. All archives and corruption are synthetic."""

import gzip
import io
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from monthwise.llm.warc_fixity import FixityTree, audit_replica
from monthwise.llm.warc_leaves import hash_records
from monthwise.llm.warc_records import split_records
from tests.llm.support import make_random_text, deterministic_settings
from tests.support import collect_sorted_rows


def make_warc_record(record_id, body=None, packed=True):
    body = make_random_text(40, record_id).encode() if body is None else body
    id_headers = (
        f"WARC-Record-ID: {record_id}\r\nWARC-Target-URI: http://example.org/{record_id}\r\n"
        if record_id
        else ""
    )
    uncompressed = (
        f"WARC/1.0\r\n{id_headers}Content-Length: {len(body)}\r\n\r\n".encode()
        + body
        + b"\r\n\r\n"
    )
    return gzip.compress(uncompressed, mtime=0) if packed else uncompressed


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 4]) + data[offset + 1 :]


def build_fixity_tree(spark, base_dir, files):
    (base_dir / "archive").mkdir(parents=True)
    for name, records in files.items():
        (base_dir / "archive" / name).parent.mkdir(exist_ok=True)
        (base_dir / "archive" / name).write_bytes(b"".join(records))
    return FixityTree.build(
        spark, f"{base_dir}/archive", f"{base_dir}/tree", range_bytes=(1024, 4096)
    )


@pytest.fixture(scope="module")
def files():
    edge_cases = [
        make_warc_record(None),
        make_warc_record("empty", b""),
        make_warc_record("twice"),
        make_warc_record("twice"),
        make_warc_record("long", b"x" * 20_000_000),
    ]
    return {
        "a.warc.gz": [make_warc_record(f"a{i}") for i in range(60)],
        "day=1/b + é.warc": [
            make_warc_record(f"b{i}", packed=False) for i in range(30)
        ],
        "lost.warc.gz": [make_warc_record(None), make_warc_record("lost")],
        "odd.warc.gz": edge_cases,
        "notes.txt": [b"not an archive"],
    }


@pytest.fixture(scope="module")
def original(spark, files, tmp_path_factory):
    return build_fixity_tree(spark, tmp_path_factory.mktemp("the original"), files)


@deterministic_settings
@given(st.booleans(), st.integers(0, 4), st.floats(0, 0.999))
def test_one_flipped_bit_changes_one_leaf(packed, corrupt_idx, relative_offset):
    records = [make_warc_record(str(i), packed=packed) for i in range(5)]
    corrupted = [
        *records[:corrupt_idx],
        flip_bit(
            records[corrupt_idx], int(relative_offset * len(records[corrupt_idx]))
        ),
        *records[corrupt_idx + 1 :],
    ]
    before, after = (
        list(split_records(io.BytesIO(data), len(data)))
        for data in map(b"".join, (records, corrupted))
    )
    assert [leaf.offset + leaf.length for leaf in after] == list(
        accumulate(map(len, records))
    )
    assert [i for i in range(5) if before[i].digest != after[i].digest] == [corrupt_idx]


@pytest.mark.parametrize("part_bytes", [97, 1500])
def test_split_reads_match_sequential_read_with_nested_archives(
    spark, tmp_path, part_bytes
):
    nested_archive = b"".join(
        make_warc_record(f"inner{i}", packed=i % 2) for i in range(12)
    )
    trailing_records = [make_warc_record(f"after{i}", packed=False) for i in range(8)]
    # A read starting inside the enclosing record sees this header and treats the following records as its body.
    false_header = f"WARC/1.0\r\nContent-Length: {sum(map(len, trailing_records))}\r\n\r\n".encode()
    outer_records = [
        make_warc_record("host", nested_archive, packed=False),
        make_warc_record("trap", b" " * 1500 + false_header, packed=False),
    ]
    data = b"".join(
        [
            b"junk" * 500,
            make_warc_record("a"),
            *outer_records,
            *trailing_records,
            flip_bit(make_warc_record("b"), 50),
            make_warc_record("c"),
            bytes(3000),
        ]
    )
    (tmp_path / "large.warc").write_bytes(data)
    expected = [
        ("large.warc", *leaf) for leaf in split_records(io.BytesIO(data), len(data))
    ]
    leaves = hash_records(spark, str(tmp_path), part_bytes).orderBy("offset").collect()
    assert list(map(tuple, leaves)) == expected
    expected_ids = [
        None,
        "a",
        "host",
        "trap",
        *[f"after{i}" for i in range(8)],
        None,
        "c",
        None,
    ]
    assert [leaf.record_id for leaf in leaves] == expected_ids


def test_audit_locates_every_corruption_type(spark, files, original, tmp_path):
    a_records = list(files["a.warc.gz"])
    b_records = list(files["day=1/b + é.warc"])
    a_records[7], a_records[59] = flip_bit(a_records[7], 50), a_records[59][:30]
    b_records[3] = flip_bit(b_records[3], 200)
    del b_records[28]
    corrupted_files = {
        "a.warc.gz": a_records,
        "day=1/b + é.warc": b_records,
        "lost.warc.gz": [],
        "new.warc": [make_warc_record("new", packed=False)],
    }
    findings_df = audit_replica(
        original, build_fixity_tree(spark, tmp_path, files | corrupted_files)
    )
    assert collect_sorted_rows(findings_df.select("file", "record_id", "finding")) == [
        ("a.warc.gz", "a59", "unreadable"),
        ("a.warc.gz", "a7", "unreadable"),
        ("day=1/b + é.warc", "b28", "missing"),
        ("day=1/b + é.warc", "b29", "moved"),
        ("day=1/b + é.warc", "b3", "altered"),
        ("lost.warc.gz", None, "missing"),
        ("lost.warc.gz", "lost", "missing"),
        ("new.warc", "new", "unexpected"),
    ]
    location_df = findings_df.filter("record_id = 'a7'").select(
        "offset", "length", "target_uri"
    )
    assert collect_sorted_rows(location_df) == [
        (sum(map(len, a_records[:7])), len(a_records[7]), "http://example.org/a7")
    ]


def test_audit_stops_early_when_roots_match(
    spark, files, original, tmp_path, monkeypatch
):
    build_fixity_tree(spark, tmp_path, files | {"notes.txt": [b"other notes"]})
    levels_read, read_level = set(), FixityTree.level
    monkeypatch.setattr(
        FixityTree,
        "level",
        lambda tree, level: levels_read.add(level) or read_level(tree, level),
    )
    assert (
        audit_replica(original, FixityTree.load(spark, f"{tmp_path}/tree")).collect()
        == []
    )
    assert levels_read == {len(original.parents())}


def test_empty_replica_reports_all_records_missing(spark, original, tmp_path):
    empty_tree = build_fixity_tree(spark, tmp_path, {})
    all_missing_df = audit_replica(original, empty_tree)
    no_findings_df = audit_replica(empty_tree, empty_tree)
    assert collect_sorted_rows(all_missing_df.groupBy("finding").count()) == [
        ("missing", 97)
    ]
    assert (
        no_findings_df.collect() == []
        and no_findings_df.dtypes == all_missing_df.dtypes
    )
    with pytest.raises(ValueError, match="different offset ranges"):
        audit_replica(original, FixityTree(empty_tree.folder, (1,)))

"""Tests that rendezvous hashing respects shard weights and minimizes data movement when rebalancing."""

import math
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from monthwise.llm.queries import shard_assignment
from monthwise.llm.sharding import (
    assign_shards,
    equal_weights,
    find_records_to_move,
    rendezvous_shard,
    write_shards,
)
from tests.llm.support import get_physical_plan, table, add_conflicting_columns

WEIGHTS = {0: 1.0, 1: 2.0, 5: 0.5, 9: 4.5}
N_KEYS = 20_000


def shards_of(spark, weights):
    return (
        spark.range(N_KEYS)
        .select(rendezvous_shard("id", weights))
        .toArrow()[0]
        .to_pylist()
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_keys_map_to_highest_scoring_shard_in_proportion_to_weights(spark):
    def score(key, shard):
        hashed = xxh64_intdigest(
            struct.pack("<i", shard), xxh64_intdigest(struct.pack("<q", key), 42)
        )
        return math.log(((hashed >> 12) + 0.5) / 2**52) / WEIGHTS[shard]

    shards = shards_of(spark, WEIGHTS)
    assert shards == [
        max(WEIGHTS, key=lambda shard: score(key, shard)) for key in range(N_KEYS)
    ]
    for shard, count in Counter(shards).items():
        assert count / N_KEYS == pytest.approx(WEIGHTS[shard] / 8, abs=0.01)


@pytest.mark.parametrize(
    ("shard", "weight", "share"),
    [(3, 2.0, 2 / 10), (1, 0.0, 2 / 8), (0, 3.0, 3 / 10 - 1 / 8)],
)
def test_reweighting_moves_records_only_to_or_from_changed_shard(
    spark, shard, weight, share
):
    pairs = zip(
        shards_of(spark, WEIGHTS),
        shards_of(spark, WEIGHTS | {shard: weight}),
        strict=True,
    )
    moves = [(before, after) for before, after in pairs if before != after]
    assert all(shard in move for move in moves) and len(
        moves
    ) / N_KEYS == pytest.approx(share, abs=0.01)


def test_assigns_contiguous_slots_on_corpus_without_python_udfs(spark, sample_dir):
    result = shard_assignment(spark, sample_dir)
    rows = result.collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(40)) and all(
        row.grown_shard in (row.shard, 40) for row in rows
    )
    assert "Python" not in get_physical_plan(
        result
    ) and "SinglePartition" not in get_physical_plan(result)


def test_slots_are_independent_of_shuffle_partition_count(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 37)
    expected, actual = (
        assign_shards(session.range(3000), WEIGHTS, "id").collect()
        for session in (spark, other_session)
    )
    assert_contiguous_slots(expected)
    assert sorted(expected) == sorted(actual)


def test_written_shards_are_sorted_by_slot_and_rebalance_only_to_new_shard(
    spark, tmp_path
):
    rows = [(None, None), (1, ""), (1, ""), *[(i, str(i)) for i in range(2, 2000)]]
    docs = add_conflicting_columns(table(spark, rows), "shard", "new_shard")
    stored_df = write_shards(docs, str(tmp_path), WEIGHTS)
    assert Counter(stored_df.collect()) == Counter(
        assign_shards(docs, WEIGHTS).collect()
    )
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == len(rows) and all(
        slots == sorted(slots) for slots in slots_per_file
    )
    rows_to_move = find_records_to_move(stored_df, WEIGHTS | {3: 2.0}).collect()
    assert {row.new_shard for row in rows_to_move} == {3} and len(rows_to_move) / len(
        rows
    ) == pytest.approx(0.2, abs=0.03)
    assert find_records_to_move(stored_df, WEIGHTS).isEmpty()
    assert write_shards(docs.limit(0), str(tmp_path / "empty"), WEIGHTS).collect() == []
    with pytest.raises(FileExistsError):
        write_shards(docs, str(tmp_path), WEIGHTS)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        (2, "x" * 3_000_000),
        *[(7, str(n)) for n in range(500)],
    ]
    docs = add_conflicting_columns(table(spark, rows), "shard", "slot").selectExpr(
        "*", "map(1, 2) AS unhashable"
    )
    sharded_rows = assign_shards(docs, equal_weights(3)).collect()
    assert_contiguous_slots(sharded_rows)
    assert (
        len(sharded_rows) == len(rows)
        and len({(row.doc_id, row.shard) for row in sharded_rows}) == 4
    )
    assert list(sharded_rows[0].asDict()) == docs.columns
    assert assign_shards(table(spark, []), equal_weights(3)).collect() == []
    for weights in ({}, {0: 0.0}, {0: -1.0}, {0: math.nan}):
        with pytest.raises(ValueError, match="weights"):
            rendezvous_shard("doc_id", weights)

"""Tests that SimHash fingerprints, near-duplicate pairs and groups match a brute-force all-pairs reference."""

import random
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from monthwise.llm import simhash
from monthwise.llm.components import connected_components
from monthwise.llm.gray_index import GrayIndex, gray_rank
from monthwise.llm.queries import near_duplicate_groups
from tests.llm.support import make_random_text, table, add_conflicting_columns
from tests.support import collect_sorted_rows


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return {
        (left, right)
        for (left, left_fp), (right, right_fp) in pairs
        if (left_fp ^ right_fp).bit_count() <= max_distance
    }


def label_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]


def make_fingerprint_clusters(n_clusters, n_per_cluster):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(n_clusters)] * n_per_cluster
    return sorted(
        {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for centre in centres
        }
    )


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << 56
    ordered = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(ordered[1:] ^ ordered[:-1]) == 1).all()


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_index_finds_exactly_the_pairs_within_hamming_distance(distance):
    fingerprints = make_fingerprint_clusters(20, 40)
    index = GrayIndex(np.array(fingerprints, np.uint64))
    expected = brute_force_near_duplicate_pairs(fingerprints, distance)
    actual = [
        tuple(sorted(pair))
        for batch in index.close_pairs(distance)
        for pair in zip(*batch, strict=True)
    ]
    assert sorted(actual) == sorted(expected)
    assert index.groups(distance).tolist() == label_connected_components(
        len(fingerprints), expected
    )


def test_dense_clusters_split_into_bounded_shards_preserving_connectivity(spark):
    fingerprints = make_fingerprint_clusters(2, 300)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes = table(spark, list(enumerate(signed)), "node bigint, fingerprint bigint")
    levels = list(simhash._build_shards(nodes, 2, 100))
    shard_sizes = (
        reduce(DataFrame.unionByName, levels).groupBy(*simhash.SHARD_KEYS).count()
    )
    assert len(levels) > 1 and shard_sizes.filter("count > 100").isEmpty()
    roots = dict(
        connected_components(simhash.link_fingerprints(nodes, 2, 100)).collect()
    )
    expected = label_connected_components(
        len(fingerprints), brute_force_near_duplicate_pairs(fingerprints, 2)
    )
    assert [roots.get(node, node) for node in range(len(fingerprints))] == expected


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    edges = [
        *pairwise(random.Random(2).sample(range(120), 120)),
        *[(299, node) for node in range(120, 300)],
    ]
    roots = connected_components(table(spark, edges, "left bigint, right bigint"))
    assert collect_sorted_rows(roots) == [
        (node, 0 if node < 120 else 120) for node in range(300) if node not in (0, 120)
    ]


def test_groups_match_brute_force_on_corpus(spark, sample_dir):
    documents = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    ids = documents["doc_id"]
    fingerprints = list(map(plain_fingerprint, documents["text"]))
    roots = label_connected_components(
        len(ids), brute_force_near_duplicate_pairs(fingerprints, 2)
    )
    expected = [
        (ids[i], f"{fingerprints[i]:016x}", ids[root]) for i, root in enumerate(roots)
    ]
    assert collect_sorted_rows(near_duplicate_groups(spark, sample_dir)) == expected


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(150_000, 1)
    rows = [
        (None, "a B"),
        (None, "alone"),
        (1, None),
        (2, " \n"),
        *[(3, "A\tb")] * 2,
        (4, long_text),
        (5, long_text + " x"),
    ]
    docs = add_conflicting_columns(table(spark, rows), "component_id", "leader")
    groups = simhash.group_near_duplicates(docs)
    expected = [(None, None), (None, 3), (1, 1), (2, 1), (3, 3), (3, 3), (4, 4), (5, 4)]
    assert collect_sorted_rows(groups.select("doc_id", "component_id")) == expected
    assert {row.fingerprint % 2**64 for row in groups.collect()} == {
        plain_fingerprint(text or "") for _, text in rows
    }
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_sorted_rows(
        deduped_df.select("doc_id")
    ) == [(None,), (1,), (3,), (4,)]
    assert simhash.drop_near_duplicates(table(spark, [])).collect() == []

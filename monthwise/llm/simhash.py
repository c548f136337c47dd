"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The distinct fingerprints are
partitioned into shards by masked bit pattern, like the upper nodes of the index, and each shard is searched with
a ``GrayIndex``. A shard emits at most one edge per member rather than every near-duplicate pair.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, create_map, explode, lit
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from monthwise.llm.batches import map_texts
from monthwise.llm.components import connected_components
from monthwise.llm.corpus import document_key, join_group_summary, to_keyed_rows
from monthwise.llm.gray_index import GrayIndex
from monthwise.operators.skew import spread
from monthwise.storage.folder import materialize

BITS, SEED = 64, 42
SHINGLES_PER_BATCH = np.iinfo(np.uint16).max
SHARD_KEYS = ["mask", "pattern"]
MIN_PATTERN_BITS = 4


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 1 << 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and near-duplicate ``component_id`` of each input row.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and each connected component is labelled
    with its smallest id. The search is exact; ``shard_size`` only limits the fingerprints that one task holds.
    Null, empty and blank texts have fingerprint 0 and are linked like any other. Duplicate rows get the same
    result. A component's label is null only if all its ids are null, and sharing an id does not link rows. Long
    texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    rows, nodes = _fingerprint_documents(docs, shingle_words, id_col, text_col)
    roots = connected_components(link_fingerprints(nodes, max_distance, shard_size))
    component_id = coalesce("root", "node")["id"].alias("component_id")
    groups = materialize(
        nodes.join(roots, "node", "left").select("fingerprint", "count", component_id)
    )
    return join_group_summary(rows, groups, "fingerprint").select(
        col("doc.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 1 << 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`group_near_duplicates`.

    The row with the smallest id is kept. Ties are broken by text hash, then arbitrarily among duplicates.
    """
    _, nodes = _fingerprint_documents(docs, shingle_words, id_col, text_col)
    roots = connected_components(link_fingerprints(nodes, max_distance, shard_size))
    canonical_nodes = nodes.select("node").join(roots, "node", "left_anti")
    canonical_rows = to_keyed_rows(docs, id_col, text_col).join(
        canonical_nodes, col("doc") == col("node")
    )
    # The join has already co-located duplicate rows, so the texts are shuffled only once.
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("node"))
    return (
        canonical_rows.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash of UTF-8 text. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Text shorter than ``shingle_words`` is one shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words, strict=False)), repeat(SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def link_fingerprints(
    nodes: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return (``left``, ``right``) edges with the same connected components as all pairs within ``max_distance``.

    ``nodes`` has one row per distinct ``fingerprint``, and its ``node`` column supplies the edge endpoints.
    """
    if not 0 <= max_distance < shard_size.bit_length():
        raise ValueError(
            "max_distance must not be negative, and a shard must hold 2 ** max_distance fingerprints"
        )

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("fingerprint")
        root_idx = GrayIndex(shard["fingerprint"].to_numpy().view(np.uint64)).groups(
            max_distance
        )
        non_root_idx = np.flatnonzero(root_idx != np.arange(len(root_idx)))
        return pa.table(
            {
                "left": shard["node"].take(non_root_idx),
                "right": shard["node"].take(root_idx[non_root_idx]),
            }
        )

    node_type = nodes.schema["node"].dataType
    shards = reduce(
        DataFrame.unionByName,
        _build_shards(nodes.select("fingerprint", "node"), max_distance, shard_size),
    )
    edge_schema = StructType().add("left", node_type).add("right", node_type)
    return (
        spread(shards, SHARD_KEYS)
        .groupBy(*SHARD_KEYS)
        .applyInArrow(build_shard_edges, edge_schema)
    )


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key (``doc``) and fingerprint, and each fingerprint's smallest key (``node``) and ``count``."""
    simhash = map_texts(
        text_col, partial(_fingerprint_texts, shingle_words=shingle_words), pa.int64()
    )
    rows = materialize(
        docs.select(
            document_key(id_col, text_col).alias("doc"), simhash.alias("fingerprint")
        )
    )
    return rows, materialize(
        rows.groupBy("fingerprint").agg(
            F.min("doc").alias("node"), count("*").alias("count")
        )
    )


def _fingerprint_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([fingerprint(text, shingle_words) for text in encoded], pa.int64())


def _build_shards(
    nodes: DataFrame, max_distance: int, shard_size: int
) -> Iterator[DataFrame]:
    """Replicate nodes into shards of at most ``shard_size`` rows so that every near-duplicate pair shares a shard.

    Given ``max_distance + 1`` disjoint sets of bits, such a pair matches on at least one. The initial split uses
    just enough bits for uniformly distributed fingerprints. Oversized shards, such as those from a dense cluster
    of near-duplicates, are split again in the same way using all their remaining bits.
    """
    width = max(MIN_PATTERN_BITS, (4 * nodes.count() // shard_size).bit_length())
    sharded = _expand_masks(
        nodes.withColumn("mask", lit(0).cast("long")), [0], max_distance + 1, width
    )
    while True:
        oversized = materialize(
            sharded.groupBy(*SHARD_KEYS).count().filter(col("count") > shard_size)
        )
        masks = [row["mask"] for row in oversized.select("mask").distinct().collect()]
        if not masks:
            yield sharded
            return
        yield sharded.join(oversized, SHARD_KEYS, "left_anti")
        sharded = materialize(
            _expand_masks(
                sharded.join(oversized, SHARD_KEYS, "left_semi"),
                masks,
                max_distance + 1,
                BITS,
            ).distinct()
        )


def _expand_masks(
    nodes: DataFrame, masks: list[int], n_parts: int, width: int
) -> DataFrame:
    """Explode each row into ``n_parts`` rows, each extending its mask with a disjoint set of up to ``width`` bits."""

    def extend_mask(mask: int) -> Column:
        free_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
        return array(
            *[
                _signed_long_literal(mask | sum(free_bits[part::n_parts][:width]))
                for part in range(n_parts)
            ]
        )

    mask_lookup = create_map(
        *[
            entry
            for mask in masks
            for entry in (_signed_long_literal(mask), extend_mask(mask))
        ]
    )
    exploded = nodes.select(
        "fingerprint", "node", explode(mask_lookup[col("mask")]).alias("mask")
    )
    return exploded.withColumn("pattern", col("fingerprint").bitwiseAND(col("mask")))


def _signed_long_literal(bits: int) -> Column:
    sign_bit = 1 << (BITS - 1)
    return lit((bits & (sign_bit - 1)) - (bits & sign_bit)).cast("long")

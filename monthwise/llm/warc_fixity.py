"""Audit replicas of a WARC collection with Merkle trees.

The leaves are the records. The levels above are increasingly wide offset ranges, whole files, file groups and
finally the root. Each node hashes the keys and digests of its children in order. Trees are persisted, so one
can be built next to its replica and compared later or elsewhere. The audit starts at the roots and descends
only into subtrees that differ, so an intact replica needs a single comparison.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from monthwise.llm.warc_leaves import PART_BYTES, hash_records
from monthwise.session import create_small_dataframe
from monthwise.storage.folder import Folder, materialize

NODE_KEYS = ["file", "offset"]
FINDINGS_SCHEMA = (
    "file string, finding string, record_id string, target_uri string, offset bigint, length bigint, "
    "sha256 string, replica_offset bigint, replica_length bigint, replica_sha256 string"
)
LAYOUT_FILE_NAME = "_layout.json"
FILE_GROUPS = 4096


@dataclass(frozen=True)
class FixityTree:
    """The persisted Merkle tree of one replica, with one table per level."""

    folder: Folder
    range_bytes: tuple[int, ...]

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        archive_dir: str,
        tree_dir: str,
        range_bytes: Sequence[int] = (1 << 18, 1 << 24),
        part_bytes: int = PART_BYTES,
    ) -> Self:
        """Hash all ``.warc`` and ``.warc.gz`` files under ``archive_dir``, and write the tree to ``tree_dir``.

        ``range_bytes`` lists the widths of the offset ranges from the lowest level up. Files and records can be any
        size because tasks stream them in parts of ``part_bytes``, which does not affect the tree. Empty files are
        treated as missing, and a directory without archives produces an empty tree.
        """
        tree = cls(Folder(spark, tree_dir), tuple(range_bytes))
        tree.folder.write_note(LAYOUT_FILE_NAME, None)
        nodes = tree.folder.save(
            "level-0", hash_records(spark, archive_dir, part_bytes)
        )
        for level, parent in enumerate(tree.parents(), start=1):
            children = sort_array(collect_list(struct(*NODE_KEYS, "digest")))
            digest = unhex(sha2(to_json(children), 256))
            next_level = (
                nodes.groupBy(parent.alias("parent"))
                .agg(digest.alias("digest"))
                .select("parent.*", "digest")
            )
            nodes = tree.folder.save(f"level-{level}", next_level)
        tree.folder.write_note(LAYOUT_FILE_NAME, {"range_bytes": tree.range_bytes})
        return tree

    @classmethod
    def load(cls, spark: SparkSession, tree_dir: str) -> Self:
        """Load a tree whose build has completed."""
        folder = Folder(spark, tree_dir)
        layout = folder.read_note(LAYOUT_FILE_NAME)
        if layout is None:
            raise FileNotFoundError(f"{tree_dir} holds no complete fixity tree")
        return cls(folder, tuple(layout["range_bytes"]))

    def level(self, number: int) -> DataFrame:
        """Load the nodes of one level. Level 0 holds the records."""
        return self.folder.load(f"level-{number}")

    def parents(self) -> list[Column]:
        """Return the parent key expression for each level below the root."""
        file, offset = col("file"), col("offset")
        range_keys = [(file, offset - offset % width) for width in self.range_bytes]
        file_group = pmod(xxhash64(file), lit(FILE_GROUPS))
        parent_keys = [
            *range_keys,
            (file, lit(0)),
            (lit(""), file_group),
            (lit(""), lit(0)),
        ]
        return [
            struct(name.alias("file"), position.cast("long").alias("offset"))
            for name, position in parent_keys
        ]


def audit_replica(original: FixityTree, replica: FixityTree) -> DataFrame:
    """Return one row per record that differs between the replica and the original, or no rows if the roots match.

    ``finding`` is 'altered' (a different record is at its offset), 'unreadable' (corrupt bytes are at its offset),
    'moved' (intact at another offset in the file), 'missing', or 'unexpected' (only in the replica). A missing file
    is reported as all of its records missing. Columns for the absent side are null, as are the id and target URI of
    a record without those headers. Duplicate records are distinguished by offset, and moved ones are matched in order.
    """
    if original.range_bytes != replica.range_bytes:
        raise ValueError("the trees were built with different offset ranges")
    parent_keys = original.parents()
    mismatches = None
    for level in range(len(parent_keys), -1, -1):
        sides = [tree.level(level) for tree in (original, replica)]
        if mismatches is not None:
            changed_parents = mismatches.select(struct(*NODE_KEYS).alias("parent"))
            sides = [
                nodes.join(
                    changed_parents, parent_keys[level] == col("parent"), "left_semi"
                )
                for nodes in sides
            ]
        mismatches = materialize(_find_mismatches(*sides))
        if mismatches.isEmpty():
            return create_small_dataframe(original.folder.spark, [], FINDINGS_SCHEMA)
    return _classify_mismatches(mismatches)


def _find_mismatches(expected: DataFrame, found: DataFrame) -> DataFrame:
    expected = expected.select(*NODE_KEYS, struct("*").alias("expected"))
    found = found.select(*NODE_KEYS, struct("*").alias("found"))
    return expected.join(found, NODE_KEYS, "full").filter(
        "expected.digest IS DISTINCT FROM found.digest"
    )


def _classify_mismatches(mismatches: DataFrame) -> DataFrame:
    """Classify mismatched leaves, pairing them first by digest to detect moved records and then by offset."""

    def number_duplicates(side: str) -> DataFrame:
        leaves = mismatches.filter(isnotnull(side)).select(
            "file", f"{side}.digest", side
        )
        digest_window = Window.partitionBy("file", "digest").orderBy(f"{side}.offset")
        return leaves.withColumn("copy", row_number().over(digest_window))

    joined = number_duplicates("expected").join(
        number_duplicates("found"), ["file", "digest", "copy"], "full"
    )
    is_moved = isnotnull("expected") & isnotnull("found")
    offset = coalesce("expected.offset", "found.offset")
    pairs = joined.groupBy("file", is_moved.alias("moved"), offset.alias("place")).agg(
        F.max("expected").alias("expected"), F.max("found").alias("found")
    )
    finding = (
        when(col("moved"), "moved")
        .when(isnull("found"), "missing")
        .when(isnull("expected"), "unexpected")
        .when(col("found.readable"), "altered")
        .otherwise("unreadable")
    )
    record = coalesce("expected", "found")
    return pairs.select(
        "file",
        finding.alias("finding"),
        record["record_id"].alias("record_id"),
        record["target_uri"].alias("target_uri"),
        "expected.offset",
        "expected.length",
        lower(F.hex("expected.digest")).alias("sha256"),
        col("found.offset").alias("replica_offset"),
        col("found.length").alias("replica_length"),
        lower(F.hex("found.digest")).alias("replica_sha256"),
    )

"""Deduplicate runs of consecutive lines across a corpus by winnowing over line hashes.

A *window* is the shortest run starting at a given line that meets the minimum run length. The minimum line hash of
each window is a fingerprint, so two copies of a qualifying run always select the same line. Positions that share a
fingerprint are joined and extended in both directions, and all but the first occurrence of each run are removed.

Matches are extended in groups rather than pairwise, so even a very frequent line costs one row per occurrence, and
a run is found even if its fingerprint first occurred in a different context. Implemented entirely in Spark SQL.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    crc32,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from monthwise.llm.corpus import document_key, join_group_summary, to_keyed_rows
from monthwise.storage.folder import materialize


@dataclass(frozen=True)
class MinRunLength:
    """Thresholds for removing a duplicate run: at least ``lines`` non-blank lines or at least ``words`` words."""

    lines: int = 3
    words: int = 50

    def __post_init__(self) -> None:
        if min(self.lines, self.words) < 1:
            raise ValueError("a run needs at least one line and one word")

    @property
    def reach(self) -> int:
        """Maximum number of lines compared at once. Longer duplicates are matched as overlapping runs."""
        return max(self.lines, 2)


def remove_repeated_runs(
    docs_df: DataFrame,
    min_length: MinRunLength = MinRunLength(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate runs of lines that meet ``min_length`` and add their line numbers as ``removed_lines``.

    The first occurrence of each line, ordered by document id and then line number, is always kept. Lines are split
    on line feeds, numbered from 0 and trimmed before comparison. Blank lines are ignored when matching and removed
    only from inside a run. Duplicates below the threshold, such as a single heading, are kept.

    Every row is returned, even if all its lines are removed. Null and empty texts are unchanged. Null ids sort
    last, and different texts with the same id are ordered by hash. Rows with the same id and text count as one
    document: they are not deduplicated against each other and get the same result. Texts are never truncated, and
    empty input gives empty output. Other columns pass through, but an existing ``removed_lines`` is overwritten.
    """
    hashed_docs_df = materialize(
        _fingerprint_documents(docs_df, min_length, id_col, text_col)
    )
    fingerprints_df = hashed_docs_df.select("doc", inline("fingerprints"))
    duplicates_df = materialize(
        fingerprints_df.groupBy("fingerprint").count().filter("count > 1")
    )
    matches_df = (
        join_group_summary(fingerprints_df, duplicates_df, "fingerprint")
        .groupBy("doc")
        .agg(collect_set("position").alias("at"))
    )
    runs_df = materialize(
        _extend_matches(hashed_docs_df.join(matches_df, "doc"), min_length)
    )
    location_cols = ["doc", "first", "last"]
    first_occurrences_df = (
        runs_df.groupBy("hash", "checksum")
        .agg(F.min(struct(*location_cols)).alias("at"))
        .select("at.*")
    )
    line_numbers = flatten(collect_set(sequence("first", "last")))
    removed_lines_df = (
        runs_df.join(first_occurrences_df, location_cols, "left_anti")
        .groupBy("doc")
        .agg(sort_array(array_distinct(line_numbers)).alias("lines"))
    )
    text = col("row")[text_col]
    deduped_text = when(isnull("lines"), text).otherwise(
        _remove_lines(text, col("lines"))
    )
    row = (
        col("row")
        .withField(text_col, deduped_text)
        .withField("removed_lines", coalesce("lines", array()))
    )
    return (
        to_keyed_rows(docs_df, id_col, text_col)
        .join(removed_lines_df, "doc", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _fingerprint_documents(
    docs_df: DataFrame, min_length: MinRunLength, id_col: str, text_col: str
) -> DataFrame:
    """Return each document's hashed ``lines`` and its ``fingerprints``, the minimum line hash of each window."""

    def fingerprint_lines(lines: Column) -> Column:
        def find_min_hash_position(_: Column, start: Column) -> Column:
            hashes = get(_candidate_runs(lines, start, min_length), 0)["hash"]
            return _let(
                hashes,
                lambda window: start
                + array_position(window, array_min(window)).cast("int")
                - 1,
            )

        def build_fingerprint(position: Column) -> Column:
            return struct(
                get(lines, position)["hash"].alias("fingerprint"),
                position.alias("position"),
            )

        positions = array_distinct(
            array_compact(transform(lines, find_min_hash_position))
        )
        return struct(
            lines.alias("lines"),
            transform(positions, build_fingerprint).alias("fingerprints"),
        )

    hashed_lines = array(_hash_lines(col(text_col), min_length))
    return docs_df.select(
        document_key(id_col, text_col).alias("doc"),
        inline(transform(hashed_lines, fingerprint_lines)),
    )


def _extend_matches(matches_df: DataFrame, min_length: MinRunLength) -> DataFrame:
    """Extend each matched line in both directions into every qualifying run of up to ``min_length.reach`` lines."""

    def get_runs_containing(position: Column) -> Column:
        def get_runs_starting_at(start: Column) -> Column:
            return F.filter(
                _candidate_runs(col("lines"), start, min_length),
                lambda run: start + F.size(run) > position,
            )

        starts = sequence(greatest(position - min_length.reach + 1, lit(0)), position)
        return flatten(transform(starts, get_runs_starting_at))

    def hash_run(run: Column) -> Column:
        return struct(
            xxhash64(run["hash"]).alias("hash"),
            F.hash(run["checksum"]).alias("checksum"),
            array_min(run["number"]).alias("first"),
            array_max(run["number"]).alias("last"),
        )

    runs = transform(flatten(transform("at", get_runs_containing)), hash_run)
    return matches_df.select("doc", inline(runs)).distinct()


def _hash_lines(text: Column, min_length: MinRunLength) -> Column:
    """Hash the non-blank lines. The checksum extends the hash to 96 bits, enough for a trillion lines."""

    def hash_line(line: Column, line_number: Column) -> Column:
        line_struct = struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            crc32(line).alias("checksum"),
            F.size(split(line, r"\s+", min_length.words)).alias("words"),
        )
        return when(line != "", line_struct)

    trimmed_lines = transform(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\r\f\v"))
    )
    return array_compact(transform(trimmed_lines, hash_line))


def _candidate_runs(lines: Column, start: Column, min_length: MinRunLength) -> Column:
    """Return qualifying runs of up to ``min_length.reach`` lines from ``start``. The first is the winnowing window."""

    def meets_min_length(run: Column) -> Column:
        n_words = aggregate(run, lit(0), lambda acc, line: acc + line["words"])
        return (F.size(run) >= min_length.lines) | (n_words >= min_length.words)

    sizes = sequence(lit(1), least(F.size(lines) - start, lit(min_length.reach)))
    return F.filter(
        transform(sizes, lambda size: F.slice(lines, start + 1, size)), meets_min_length
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda line_number: get(lines, line_number)),
            "\n",
        )

    return _let(split(text, "\n"), join_remaining_lines)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be recomputed per element."""
    return transform(array(value), body)[0]

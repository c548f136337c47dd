"""Detect benchmark passages in training documents using winnowing fingerprints.

In each window of words, the k-gram with the minimum hash is selected as a fingerprint. Identical windows select the
same one, so there are no false negatives. Document and benchmark fingerprints are joined, and each candidate match is
extended in both directions into its enclosing windows. Windows are compared by their words, so hash collisions can't
cause false positives. Each candidate is extended once rather than once per item, which avoids a many-to-many join on
phrases common to many documents and items.

Before the join, a bounded-size bit filter drops most document fingerprints that are absent from the benchmark. The
corpus is therefore scanned once with very little of it shuffled, and the benchmark can be of any size.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from monthwise.llm.batches import map_texts
from monthwise.llm.corpus import document_key, to_keyed_rows
from monthwise.operators.skew import salted_join
from monthwise.storage.folder import materialize

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS_PER_FINGERPRINT = 4096
MAX_FILTER_BITS = 1 << 28
HITS_PER_LANE = 50_000

SEED = pa.struct(
    {
        "fingerprint": pa.int64(),
        "position": pa.int32(),
        "context": pa.list_(pa.string()),
    }
)
WINNOWED = pa.struct({"n_words": pa.int64(), "seeds": pa.list_(SEED)})


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 8,
    min_percent: float = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id and its overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word matches if it is
    part of an occurrence of ``window`` consecutive words of an item, or of an entire shorter item. The output
    columns are ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word positions, end exclusive), the sorted distinct
    ``item_ids``, and ``contaminated`` (at least one word and at least ``min_percent`` of all words match). ``gram``
    trades off fingerprint count against false candidate matches and never affects the result.

    Null and empty texts have no words in either input. Duplicate documents get the same result, duplicate items
    count once, and items with a null id match words but aren't listed. Document ids may be null. Long texts are not
    truncated, and other columns are ignored. An empty corpus yields no rows; an empty benchmark yields no matches.
    """
    overlaps = _compute_overlaps(
        docs, benchmark, window, gram, min_percent, id_col, text_col
    )
    return overlaps.select(col("doc.id").alias(id_col), *overlaps.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 8,
    min_percent: float = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    # Use a constant id so that items sharing a window are deduplicated into a single match.
    anonymized_items = benchmark.select(lit(0).alias("item_id"), "text")
    overlaps = _compute_overlaps(
        docs, anonymized_items, window, gram, min_percent, id_col, text_col
    )
    # Materialize the keys so Spark knows their size and broadcasts them if small, which avoids shuffling text.
    contaminated_keys = materialize(overlaps.filter("contaminated").select("doc"))
    return (
        to_keyed_rows(docs, id_col, text_col)
        .join(contaminated_keys, "doc", "left_anti")
        .select("row.*")
    )


def winnow(
    word_hashes: np.ndarray, starts: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and positions of the minimum-hash k-grams in the windows beginning at ``starts``."""
    gram_hashes = np.convolve(
        word_hashes, np.cumprod(np.full(gram, HASH_BASE)), "valid"
    ) + np.uint64(window)
    positions = (
        starts
        + sliding_window_view(gram_hashes, window - gram + 1).argmin(axis=1)[starts]
    )
    positions = positions[np.diff(positions, prepend=-1) > 0]
    return gram_hashes[positions].view(np.int64), positions


def _compute_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    gram: int,
    min_percent: float,
    id_col: str,
    text_col: str,
) -> DataFrame:
    if min(window, gram) < 1:
        raise ValueError("windows and k-grams need at least one word")
    winnowed_item = map_texts(
        "text", partial(_winnow_items, window=window, gram=gram), WINNOWED
    )
    items = benchmark.select("item_id", winnowed_item.alias("item"))
    item_window = least("item.n_words", lit(window)).alias("window")
    items = materialize(
        items.select("item_id", item_window, inline("item.seeds"))
        .drop("position")
        .distinct()
    )
    window_sizes = sorted(
        row["window"] for row in items.select("window").distinct().collect()
    )
    bit_filter = docs.sparkSession.sparkContext.broadcast(_build_bit_filter(items))

    def winnow_documents(texts: pa.Array) -> pa.Array:
        return _winnow_texts(
            texts,
            window_sizes,
            gram,
            lambda n_words, size: n_words >= size,
            bit_filter.value,
        )

    winnowed = map_texts(text_col, winnow_documents, WINNOWED).alias("text")
    scanned = materialize(
        docs.select(document_key(id_col, text_col).alias("doc"), winnowed).select(
            "doc", "text.*"
        )
    )
    hits = _match_windows(scanned.select("doc", inline("seeds")), items)
    words = sort_array(array_distinct(flatten(collect_set(sequence("first", "last")))))
    per_doc = hits.groupBy("doc").agg(
        words.alias("words"), sort_array(collect_set("item_id")).alias("item_ids")
    )
    hit_words = coalesce("words", array())
    return scanned.join(per_doc, "doc", "left").select(
        "doc",
        "n_words",
        F.size(hit_words).cast("long").alias("n_hit"),
        _positions_to_spans(hit_words).alias("hit_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        (
            (F.size(hit_words) > 0)
            & (F.size(hit_words) * 100.0 >= col("n_words") * min_percent)
        ).alias("contaminated"),
    )


def _match_windows(seeds: DataFrame, items: DataFrame) -> DataFrame:
    """Join on fingerprint, extend candidates, and return the first and last word positions of matching windows."""
    salt = xxhash64("doc", "position")
    fingerprints = items.select("fingerprint", "window").distinct()
    candidates = salted_join(
        seeds, fingerprints, "fingerprint", salt, HITS_PER_LANE, multiplies=False
    )
    item_passages = _extend_seeds(items).select("passage", "item_id").distinct()
    matches = salted_join(
        _extend_seeds(candidates),
        item_passages,
        "passage",
        salt,
        HITS_PER_LANE,
        multiplies=False,
    )
    start = col("position") + col("shift")
    return matches.select(
        "doc",
        "item_id",
        start.alias("first"),
        (start + col("window") - 1).alias("last"),
    )


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Explode each seed into the windows containing its k-gram, each a ``passage`` at context offset ``shift``."""
    max_shift = F.size("context") - col("window")
    shifted = seeds.filter(max_shift >= 0).withColumn(
        "shift", explode(sequence(lit(0), max_shift))
    )
    return shifted.withColumn(
        "passage", array_join(F.slice("context", col("shift") + 1, col("window")), " ")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal contiguous ranges (end exclusive)."""
    next_positions = transform(positions, lambda position: position + 1)
    starts = array_except(positions, next_positions)
    ends = array_except(next_positions, positions)
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )


def _build_bit_filter(items: DataFrame) -> np.ndarray:
    """Build a bitmap of 64-bit words with one bit set per fingerprint, capped at 32 MB for any benchmark size."""
    n_bits = min(
        MAX_FILTER_BITS, FILTER_BITS_PER_FINGERPRINT << items.count().bit_length()
    )
    slots = items.select(
        col("fingerprint").bitwiseAND(n_bits - 1).cast("int").alias("slot")
    )
    bits = bit_or(expr("shiftleft(1L, slot & 63)"))
    nonzero_words = (
        slots.groupBy(shiftright("slot", 6).alias("word"))
        .agg(bits.alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _winnow_items(texts: pa.Array, window: int, gram: int) -> pa.Array:
    """Fingerprint benchmark items using one window size per item and no filtering."""
    sizes = range(1, window + 1)
    allow_all = np.full(1, -1)
    return _winnow_texts(
        texts,
        sizes,
        gram,
        lambda n_words, size: np.minimum(n_words, window) == size,
        allow_all,
    )


def _winnow_texts(
    texts: pa.Array,
    window_sizes: Sequence[int],
    gram: int,
    has_windows: Callable[[np.ndarray, int], np.ndarray],
    bit_filter: np.ndarray,
) -> pa.Array:
    """Return each text's word count and the fingerprints that pass the bit filter.

    A fingerprint's context holds all words that can share a window with it; its position is where the context starts.
    """
    tokenized = [
        text.translate(WORD_BYTES).split()
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    n_words = np.array([len(words) for words in tokenized])
    hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(tokenized)), np.uint64, n_words.sum()
    )
    text_indices = np.repeat(np.arange(len(tokenized)), n_words)
    words_left = np.cumsum(n_words)[text_indices] - np.arange(len(hashes))
    seeds = [[] for _ in tokenized]
    for window in window_sizes:
        starts = np.flatnonzero(
            (words_left >= window) & has_windows(n_words, window)[text_indices]
        )
        if not len(starts):
            continue
        max_offset = max(window - gram, 0)
        fingerprints, positions = winnow(hashes, starts, window, window - max_offset)
        mask = (
            bit_filter[fingerprints >> 6 & len(bit_filter) - 1] >> (fingerprints & 63)
            & 1
            == 1
        )
        for fingerprint, position in zip(
            fingerprints[mask].tolist(), positions[mask].tolist(), strict=True
        ):
            words = tokenized[text_indices[position]]
            gram_start = len(words) - int(words_left[position])
            start = max(gram_start - max_offset, 0)
            seeds[text_indices[position]].append(
                (fingerprint, start, words[start : gram_start + window])
            )
    return pa.array(list(zip(n_words.tolist(), seeds, strict=True)), WINNOWED)

"""Pack examples into training sequences using vector bin packing.

An example consumes three resources of a sequence: tokens, one segment, and loss tokens. Sequences are filled one
at a time by greedily choosing, among the examples that fit, the one whose demand has the largest dot product with
the remaining capacity. This pairs long prompts with long responses and long examples with short ones.

Examples are hash-partitioned into bounded-size pools that are packed independently. Each pool is a random sample of
the corpus and wastes about half a sequence, and the result does not depend on input partitioning. Duplicate rows
are salted with a copy number so that they do not all hash to the same pool.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from monthwise.llm.batches import (
    byte_lengths,
    to_binary_array,
    flatten_bytes,
    sanitize_utf8,
    slice_by_size,
)
from monthwise.llm.tokens import ENCODE_BYTES, TOKEN, TextEncoder
from monthwise.operators.skew import spread
from monthwise.storage.folder import materialize

COPIES_PER_CHUNK = 256
PIECE_FIELDS = {
    "start": "bigint",
    "length": "bigint",
    "loss_tokens": "bigint",
    "doc_tokens": "bigint",
    "token_ids": "binary",
}


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    examples_df: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    pool_bytes: int = 8 << 20,
    pool_rows: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise examples and pack all their tokens into sequences. Return one row per piece of an example.

    An example consists of its prompt (if ``prompt_col`` is set), its text and ``end_id``. Prompt tokens are excluded
    from the loss. An example is split only if it exceeds a limit on its own. Each piece has the example's id and
    ``doc_tokens``, its ``start`` within the example, its ``length``, its number of trailing ``loss_tokens``, its
    ``token_ids`` (little-endian uint32), its ``sequence_id`` and its ``offset`` in that sequence, with no gaps.

    A null or empty text encodes to just ``end_id``, and a null prompt is treated as empty. Every row is packed,
    including any number of duplicates and rows with a null id. Ties are broken by a hash of the id and content.
    Other columns are ignored, and empty input gives empty output.
    """
    encoder = TextEncoder(examples_df.sparkSession, tokenizer_file)
    prompt = sanitize_utf8(prompt_col or lit(""))
    text = sanitize_utf8(text_col)
    df = examples_df.select(
        col(id_col).alias("id"), prompt.alias("prompt"), text.alias("text")
    )
    df = df.withColumn("draw", xxhash64("id", "prompt", "text"))
    row_bytes = octet_length("prompt") + octet_length("text")
    hash_stats_df = materialize(
        df.groupBy("draw").agg(
            count("*").alias("n_rows"), F.sum(row_bytes).alias("n_bytes")
        )
    )
    n_rows, n_bytes, n_distinct = (
        hash_stats_df.agg(F.sum("n_rows"), F.sum("n_bytes"), count("*"))
        .fillna(0)
        .first()
    )
    n_pools = max(1, math.ceil(n_rows / pool_rows), math.ceil(n_bytes / pool_bytes))
    if n_distinct < n_rows:
        df = _salt_duplicates(
            df, materialize(hash_stats_df.filter("n_rows > 1").select("draw"))
        )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                byte_lengths(batch["prompt"]) + byte_lengths(batch["text"]),
                ENCODE_BYTES,
            ):
                yield _pieces(batch[chunk], encoder, end_id, limits)

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, limits)

    piece_schema = ", ".join(
        [
            f"id {df.schema['id'].dataType.simpleString()}",
            *map(" ".join, PIECE_FIELDS.items()),
        ]
    )
    pieces_df = df.mapInArrow(tokenize_and_split, f"{piece_schema}, draw bigint")
    packed_df = _group_by_pool(pieces_df, n_pools).applyInArrow(
        pack, f"{piece_schema}, sequence_id bigint, offset bigint"
    )
    return packed_df.withColumnRenamed("id", id_col)


def assemble_sequences(pieces_df: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` padded to ``length`` and ``segments`` ordered by offset.

    Each segment's offset, length and loss token count are enough to build attention masks, position ids and loss masks.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "loss_tokens", "token_ids"))
    )
    token_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["token_ids"])
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(
                token_ids,
                length * TOKEN.itemsize,
                lit(np.array(pad_id, TOKEN).tobytes()),
            ).alias("token_ids"),
            transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
                "segments"
            ),
        )
    )


def fill_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Yield the item indices of each bin, using the dot-product heuristic. ``demands`` has one row per resource.

    Resources are normalised by capacity, and ties are broken by lowest item index.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError("an item is larger than a bin")
    weighted_demands = demands / np.square(capacity)[:, None]
    unassigned = np.ones(demands.shape[1], bool)
    while unassigned.any():
        remaining_capacity = capacity.copy()
        feasible = unassigned.copy()
        items = []
        while feasible.any():
            best_item = int(
                np.where(feasible, remaining_capacity @ weighted_demands, -1).argmax()
            )
            items.append(best_item)
            remaining_capacity -= demands[:, best_item]
            unassigned[best_item] = feasible[best_item] = False
            feasible &= (demands <= remaining_capacity[:, None]).all(axis=0)
        yield items


def _salt_duplicates(df: DataFrame, duplicate_hashes_df: DataFrame) -> DataFrame:
    """Salt each duplicate row's hash. Duplicates are shuffled as a count, then re-expanded across many tasks."""
    counts_df = (
        df.join(duplicate_hashes_df, "draw", "left_semi").groupBy(*df.columns).count()
    )
    chunks_df = counts_df.withColumn(
        "first", explode(sequence(lit(1), "count", lit(COPIES_PER_CHUNK)))
    )
    salts = sequence("first", least(col("first") + COPIES_PER_CHUNK - 1, "count"))
    copies_df = spread(chunks_df, ["draw", "first"]).withColumn("copy", explode(salts))
    salted_df = copies_df.withColumn("draw", xxhash64("draw", "copy")).select(
        *df.columns
    )
    return df.join(duplicate_hashes_df, "draw", "left_anti").unionByName(salted_df)


def _pieces(
    examples: pa.RecordBatch, encoder: TextEncoder, end_id: int, limits: SequenceLimits
) -> pa.RecordBatch:
    prompts = encoder.encode(examples["prompt"])
    texts = encoder.encode(examples["text"], end_id)
    separator = pa.scalar(b"", pa.large_binary())
    token_bytes, _ = flatten_bytes(
        pc.binary_join_element_wise(
            to_binary_array(*prompts), to_binary_array(*texts), separator
        )
    )
    n_prompt = np.diff(prompts[1])
    n_loss = np.diff(texts[1])
    n_tokens = n_prompt + n_loss
    stride = np.where(
        n_loss <= limits.loss_tokens,
        limits.tokens,
        min(limits.tokens, limits.loss_tokens),
    )
    example_idx = np.repeat(np.arange(len(examples)), -(-n_tokens // stride))
    start = (
        np.arange(len(example_idx)) - np.searchsorted(example_idx, example_idx)
    ) * stride[example_idx]
    length = np.minimum(stride[example_idx], n_tokens[example_idx] - start)
    return pa.record_batch(
        {
            "id": examples["id"].take(example_idx),
            "start": start,
            "length": length,
            "loss_tokens": np.clip(start + length - n_prompt[example_idx], 0, length),
            "doc_tokens": n_tokens[example_idx],
            "token_ids": to_binary_array(
                token_bytes.view(TOKEN), np.concatenate([[0], np.cumsum(length)])
            ).cast(pa.binary()),
            "draw": examples["draw"].take(example_idx),
        }
    )


def _group_by_pool(pieces_df: DataFrame, n_pools: int) -> GroupedData:
    """Group pieces by pool, assigning pools to partitions round-robin to avoid the skew of hash partitioning."""
    pools_per_task = max(
        1,
        n_pools // int(pieces_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    pooled_df = pieces_df.withColumn(
        "pool", pmod(xxhash64("draw", "start"), lit(n_pools)).cast("int")
    )
    return pooled_df.repartitionById(
        math.ceil(n_pools / pools_per_task), "pool"
    ).groupBy("pool")


def _pack_pool(pool: pa.Table, limits: SequenceLimits) -> pa.Table:
    order = np.lexsort((pool["start"].to_numpy(), pool["draw"].to_numpy()))
    length = pool["length"].to_numpy()[order]
    loss_tokens = pool["loss_tokens"].to_numpy()[order]
    bins = list(
        fill_bins(
            np.stack([length, np.ones_like(length), loss_tokens]),
            np.array(astuple(limits)),
        )
    )
    bin_ids = np.repeat(np.arange(len(bins)), [len(items) for items in bins])
    offsets = np.concatenate(
        [np.cumsum(length[items]) - length[items] for items in bins]
    )
    return (
        pool.select(["id", *PIECE_FIELDS])
        .take(order[np.concatenate(bins)])
        .append_column(
            "sequence_id", pa.array((pool["pool"][0].as_py() << 32) + bin_ids)
        )
        .append_column("offset", pa.array(offsets))
    )

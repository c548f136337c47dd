"""Store a tokenised corpus as Arrow files that can be memory-mapped for training.

Each document's token ids are terminated with an EOS token and concatenated in ascending document id order. This
stream is split into fixed-length sequences, stored as fixed-size lists in equally sized record batches, so
sequence ``i`` has a computable offset and supports zero-copy reads. The files use the Arrow IPC file format,
which is the streaming format plus a batch index.

    input_ids        the sequence's token ids; 16-bit if the vocabulary fits, otherwise 32-bit
    attention_mask   false for padding, which only occurs in a file's last sequence
    doc_ids          ids of the documents that end in this sequence
    doc_ends         exclusive end offsets of those documents within the sequence

A dataset directory contains the files under ``sequences`` and a ``manifest`` table that lists them in order.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col

from monthwise.llm.batches import (
    byte_lengths,
    to_binary_array,
    sanitize_utf8,
    slice_by_size,
)
from monthwise.llm.corpus import document_key
from monthwise.llm.tokens import ENCODE_BYTES, TOKEN, TextEncoder
from monthwise.operators.skew import spread
from monthwise.storage.files import resolve_filesystem
from monthwise.storage.folder import Folder

SEQUENCES = "sequences"
MANIFEST = "manifest"
LAYOUT_NOTE = "_layout.json"


@dataclass(frozen=True)
class _Stretch:
    """A chunk of the token stream, with the ids and end offsets of the documents that end in it."""

    ids: np.ndarray
    doc_ids: pa.Array
    doc_ends: np.ndarray

    def followed_by(self, other: "_Stretch") -> "_Stretch":
        return _Stretch(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.doc_ends, other.doc_ends + len(self.ids)]),
        )

    def cut(self, size: int) -> tuple["_Stretch", "_Stretch"]:
        split_idx = np.searchsorted(self.doc_ends, size, side="right")
        return (
            _Stretch(
                self.ids[:size], self.doc_ids[:split_idx], self.doc_ends[:split_idx]
            ),
            _Stretch(
                self.ids[size:],
                self.doc_ids[split_idx:],
                self.doc_ends[split_idx:] - size,
            ),
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    sequences_per_batch: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents into a new dataset at ``path``, and return its manifest.

    Each task writes one range of document ids to one file, holding only a few batches in memory. Files are written
    to a temporary path and renamed on completion, so a retried task only overwrites its own output. Raises
    ``FileExistsError`` if the dataset already exists.

    Null or empty text is encoded as just ``end_id``, and long text spans as many sequences as needed. All rows are
    written, including duplicates. Null ids sort last, and rows with the same id are ordered by text hash. Empty
    input produces a dataset with no token files. Other columns are ignored.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.names(SEQUENCES):
        raise FileExistsError(f"{path} already holds token files")
    encoder = TextEncoder(docs.sparkSession, tokenizer_file)
    output_uri = (folder / SEQUENCES).uri()
    token_dtype = (
        np.uint16
        if max(encoder.n_ids - 1, end_id) <= np.iinfo(np.uint16).max
        else np.uint32
    )

    def encode_batch(batch: pa.RecordBatch) -> Iterator[_Stretch]:
        for row_slice in slice_by_size(byte_lengths(batch["text"]), ENCODE_BYTES):
            ids, offsets = encoder.encode(batch["text"][row_slice], end_id)
            yield _Stretch(ids.astype(token_dtype), batch["id"][row_slice], offsets[1:])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _rechunk(
            chain.from_iterable(map(encode_batch, batches)),
            sequence_length * sequences_per_batch,
        )
        yield from _write_file(
            output_uri, (_to_batch(chunk, sequence_length) for chunk in chunks)
        )

    keyed = docs.select(
        document_key(id_col, text_col).alias("doc"),
        sanitize_utf8(text_col).alias("text"),
    )
    keyed = keyed.select("doc.id", "doc.text_hash", "text")
    sort_keys = asc_nulls_last("id"), asc("text_hash")
    ordered = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files = ordered.mapInArrow(
        write_partition,
        "file string, n_sequences bigint, n_tokens bigint, n_documents bigint",
    )
    # An unpartitioned window is fine here: there is only one row per file.
    window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    starts = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(window) - col(f"n_{unit}s")
        for unit in ("sequence", "token")
    }
    folder.write_note(
        LAYOUT_NOTE,
        {"id_type": docs.schema[id_col].dataType.simpleString(), "end_id": end_id},
    )
    return folder.save(MANIFEST, files.withColumns(starts))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the token stream, and ``token_ids`` including EOS.

    The ids are packed as little-endian unsigned 32-bit integers. Decode with ``numpy.frombuffer(token_ids, "<u4")``.
    """
    folder = Folder(spark, path)
    manifest = folder.load(MANIFEST)
    source_uri = (folder / SEQUENCES).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            yield from _read_documents(
                f"{source_uri}/{entry['file']}", entry["first_token"]
            )

    schema = f"doc_id {folder.read_note(LAYOUT_NOTE)['id_type']}, start bigint, token_ids binary"
    return spread(manifest, []).mapInArrow(read_partition, schema)


class TokenDataset:
    """Random access to the sequences of a dataset on a local or mounted disk. Does not require a Spark session."""

    def __init__(self, path: str, max_open_files: int = 128):
        self._root = Path(path)
        manifest = pq.read_table(self._root / MANIFEST).sort_by("file")
        self._files = manifest["file"].to_pylist()
        self._firsts = manifest["first_sequence"].to_pylist()
        self._length = sum(manifest["n_sequences"].to_pylist())
        self._reader = lru_cache(max_open_files)(self._map_file)

    def __reduce__(self) -> tuple:
        """Pickle only the constructor arguments, so other processes (e.g. data loader workers) remap the files."""
        return type(self), (str(self._root), self._reader.cache_info().maxsize)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the memory-mapped file."""
        if not 0 <= index < self._length:
            raise IndexError(f"there is no sequence {index}")
        file_idx = bisect_right(self._firsts, index) - 1
        reader = self._reader(file_idx)
        batch_idx, row_idx = divmod(
            index - self._firsts[file_idx], reader.get_batch(0).num_rows
        )
        batch = reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values,
            batch["attention_mask"][row_idx].values,
        )

    def _map_file(self, file_idx: int) -> pa.RecordBatchFileReader:
        return pa.ipc.open_file(
            pa.memory_map(str(self._root / SEQUENCES / self._files[file_idx]))
        )


def _rechunk(chunks: Iterable[_Stretch], size: int) -> Iterator[_Stretch]:
    """Yield the stream in chunks of ``size`` tokens, followed by any remainder."""
    buffer = None
    for chunk in chunks:
        buffer = buffer.followed_by(chunk) if buffer else chunk
        while len(buffer.ids) >= size:
            full_chunk, buffer = buffer.cut(size)
            yield full_chunk
    if buffer and len(buffer.ids):
        yield buffer


def _to_batch(chunk: _Stretch, seq_len: int) -> pa.RecordBatch:
    ids = np.pad(chunk.ids, (0, -len(chunk.ids) % seq_len))
    rows, last_positions = np.divmod(chunk.doc_ends - 1, seq_len)
    offsets = np.searchsorted(rows, np.arange(len(ids) // seq_len + 1)).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(ids)) < len(chunk.ids), seq_len
            ),
            "doc_ids": pa.ListArray.from_arrays(offsets, chunk.doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                offsets, (last_positions + 1).astype(np.int32)
            ),
        }
    )


def _write_file(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write this task's file and yield its manifest entry. Empty partitions are skipped."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_system, folder = resolve_filesystem(folder_uri)
    file_system.create_dir(folder)
    name = f"part-{TaskContext.get().partitionId():08d}.arrow"
    temp_path = f"{folder}/_unfinished-{uuid4().hex}"
    entry = {"file": name, "n_sequences": 0, "n_tokens": 0, "n_documents": 0}
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["n_sequences"] += batch.num_rows
            entry["n_tokens"] += batch["attention_mask"].values.true_count
            entry["n_documents"] += len(batch["doc_ends"].values)
    file_system.move(temp_path, f"{folder}/{name}")
    yield pa.RecordBatch.from_pylist([entry])


def _read_documents(uri: str, start: int) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_filesystem(uri)
    with file_system.open_input_file(path) as source:
        reader, pending_ids = pa.ipc.open_file(source), []
        for batch in map(reader.get_batch, range(reader.num_record_batches)):
            rows = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
            doc_ends = (
                rows * batch["input_ids"].type.list_size
                + batch["doc_ends"].flatten().to_numpy()
            )
            offsets = np.concatenate([[0], doc_ends + sum(map(len, pending_ids))])
            pending_ids.append(batch["input_ids"].flatten().to_numpy())
            if len(doc_ends):
                ids = np.concatenate(pending_ids, dtype=TOKEN)
                doc_ids, packed_ids = batch["doc_ids"].flatten(), to_binary_array(
                    ids, offsets
                ).cast(pa.binary())
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start + offsets[:-1],
                        "token_ids": packed_ids,
                    }
                )
                pending_ids, start = [ids[offsets[-1] :]], start + offsets[-1]

"""Encode texts with a ``tokenizers`` file, calling the tokenizer only once per distinct word."""

import json
import os
from array import array
from pathlib import Path
from string import ascii_letters
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from monthwise.llm.batches import to_binary_array, flatten_bytes

TOKEN = np.dtype("<u4")
ENCODE_BYTES = 2 << 20
# Small enough for the tokenizer's output to stay in the CPU cache.
WORDS_PER_CALL = 32
MAX_REMEMBERED_WORDS = 600_000
MAX_REMEMBERED_BYTES = 24
# In UTF-8, all non-ASCII whitespace starts with one of these lead bytes.
WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
PROBE_TEXT = " It's 12,345 km, isn't it?  No.\n\n\tÉté à Köln... (x_1 = y)   z ,a .b 漢字 of the END. "


class TextEncoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Tokenizers that pre-tokenise into words encode each word independently of its context. Texts are therefore split
    at those boundaries, and each worker keeps a bounded cache of token ids per word. If splitting changes the
    encoding of a probe text, the encoder falls back to whole texts. The tokenizer file is read on the driver and
    broadcast to the executors, with its truncation and padding disabled.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        definition = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        definition |= {"truncation": None, "padding": None}
        self._shared = spark.sparkContext.broadcast(
            {"definition": json.dumps(definition)}
        )
        added_tokens = [
            token["content"].encode() for token in definition["added_tokens"]
        ]
        self._word_starts = ~_byte_lookup_table(
            bytes(range(33))
            + WIDE_SPACE_LEADS
            + b"".join(token[:1] for token in added_tokens)
        )
        tokenizer = self._worker_state()["tokenizer"]
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self.by_word = not any(set(token) & set(b" .,") for token in added_tokens)
        probe_ids, _ = self.encode(pa.array([PROBE_TEXT]))
        self.by_word &= (
            probe_ids.tolist()
            == tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            self._word_edges(data) if self.by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._encode_words(words.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        ids, word_offsets = flatten_bytes(encoded.take(words.indices))
        ids = ids.view(TOKEN)
        offsets = word_offsets[np.searchsorted(boundaries, offsets)] // TOKEN.itemsize
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _word_edges(self, data: np.ndarray) -> np.ndarray:
        """Mark word boundaries: before a word's leading space, and between a letter and a full stop or comma."""
        is_boundary = np.zeros(len(data) + 1, bool)
        space_idx = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_idx] = self._word_starts[data[space_idx + 1]]
        punctuation_idx = 1 + np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[punctuation_idx] = _byte_lookup_table(ascii_letters.encode())[
            data[punctuation_idx - 1]
        ]
        return is_boundary

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        state = self._worker_state()
        tokenizer = state["tokenizer"]
        cache = state["remembered"]
        encoded = list(map(cache.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            encodings = tokenizer.encode_batch_fast(
                [words[i].decode() for i in indices], add_special_tokens=False
            )
            has_capacity = len(cache) < MAX_REMEMBERED_WORDS
            for i, encoding in zip(indices, encodings, strict=True):
                encoded[i] = array("I", encoding.ids).tobytes()
                if has_capacity and len(words[i]) <= MAX_REMEMBERED_BYTES:
                    cache[words[i]] = encoded[i]
        return encoded

    def _worker_state(self) -> dict[str, Any]:
        """Return this worker's tokenizer and word cache, initialising them on first use.

        They are stored in the worker's copy of the broadcast, which is reused across tasks and freed after the stage.
        """
        state = self._shared.value
        if "tokenizer" not in state:
            if TaskContext.get():
                # Each task has one core, so extra threads would only contend with other tasks.
                os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state.update(
                tokenizer=Tokenizer.from_str(state["definition"]), remembered={}
            )
        return state


def _byte_lookup_table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))

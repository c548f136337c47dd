"""Language identification using unigram models over a shared vocabulary, marginalised over all segmentations.

Each language has its own piece probabilities, trained with expectation-maximisation (EM). The likelihood of a text
is summed over all segmentations, so no language is scored on a segmentation that favours another. Pieces never
cross word boundaries, so the sum factorises over words and the forward algorithm runs once per distinct word in a
batch. Scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    col,
    explode,
    get,
    isnotnull,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from monthwise.llm.batches import (
    byte_lengths,
    to_binary_array,
    flatten_bytes,
    map_texts,
    slice_by_size,
)
from monthwise.llm.lattice import Lattice, Vocabulary
from monthwise.operators.skew import spread
from monthwise.session import create_small_dataframe
from monthwise.storage.folder import Folder, materialized

UNDETERMINED = "und"
# Bounds the size of the broadcast model, which takes four bytes per (language, piece) pair.
MAX_LANGUAGES = 400
# Interpolation weight of the uniform distribution, so an unseen piece has the same penalty in every language.
SMOOTHING = 0.01
# Total uniform pseudo-counts per language, which prevent overconfidence when there are few training texts.
PRIOR_COUNTS = 1000
# Prior probability of the unknown-language class, which is modelled as a uniform distribution over pieces.
UNKNOWN_PRIOR = 0.001
# Longer words are split to bound the depth and size of the lattice.
MAX_WORD_CHARACTERS = 500
SCORE_BYTES, LATTICE_CELLS = 4 << 20, 1 << 18
# Byte lookup table that maps non-letter ASCII characters to spaces.
LETTER_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)
PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and piece log probabilities."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table of pieces, with the language priors in a JSON sidecar file."""
        rows = zip(self.vocabulary.pieces, self.log_probabilities.tolist(), strict=True)
        records = [
            {"piece": piece, "log_probabilities": values} for piece, values in rows
        ]
        folder = Folder(spark, path)
        folder.save(
            "pieces",
            create_small_dataframe(
                spark, records, "piece binary, log_probabilities array<float>"
            ),
        )
        (folder / "pieces").write_note(
            "_priors.json",
            dict(zip(self.languages, self.log_priors.tolist(), strict=True)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        folder = Folder(spark, path)
        table = folder.load("pieces").toArrow()
        priors = (folder / "pieces").read_note("_priors.json")
        values = (
            pc.list_flatten(table["log_probabilities"])
            .to_numpy()
            .reshape(len(table), len(priors))
        )
        return cls(
            Vocabulary(table["piece"].to_pylist()),
            list(priors),
            np.array(list(priors.values())),
            values,
        )


def fit_language_model(
    labelled_df: DataFrame,
    vocabulary: Vocabulary,
    max_texts_per_language: int = 2000,
    iterations: int = 3,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit each language's piece probabilities on at most ``max_texts_per_language`` untruncated texts.

    Texts are sampled by hash, so duplicates count once and the result depends only on text and label. Rows with a
    null label or no letters are ignored. If no rows remain, the model has no languages.
    """
    train_df = labelled_df.select(
        col(lang_col).cast("string").alias("lang"), col(text_col).alias("text")
    )
    train_df = train_df.filter(isnotnull("lang") & has_letter("text"))
    text_counts = dict(
        sorted(
            train_df.groupBy("lang")
            .agg(approx_count_distinct("text"))
            .take(MAX_LANGUAGES + 1)
        )
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"column '{lang_col}' has more than {MAX_LANGUAGES} labels")
    n_pieces = len(vocabulary.pieces)
    n_texts = np.array(list(text_counts.values()), float)
    log_probabilities = _uniform_log_probabilities(vocabulary, len(text_counts))
    if text_counts:
        words = explode(
            map_texts("text", _split_words_as_strings, pa.list_(pa.string()))
        ).alias("word")
        words_df = (
            _sample_per_language(train_df, text_counts, max_texts_per_language)
            .select("language", words)
            .filter("word != ''")
        )
        with materialized(
            spread(words_df.groupBy("language", "word").count(), ["word"])
        ) as word_counts_df:
            for _ in range(iterations):
                counts = _expected_counts(word_counts_df, vocabulary, log_probabilities)
                probabilities = (counts + PRIOR_COUNTS / n_pieces) / (
                    counts.sum(axis=0) + PRIOR_COUNTS
                )
                log_probabilities = np.log(
                    (1 - SMOOTHING) * probabilities + SMOOTHING / n_pieces
                ).astype(np.float32)
    return LanguageModel(
        vocabulary,
        list(text_counts),
        np.log(n_texts / n_texts.sum()),
        log_probabilities,
    )


def identify_language(
    docs_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the most probable language of each untruncated text as ``lang_pred`` and its posterior as ``score``.

    The posterior includes an unknown-language class, so a text that matches none of the model's languages scores
    near 0. Case, digits and ASCII punctuation are ignored, and ties are broken by label sort order. Null texts and
    texts with no letters get 'und' and score 0, as does every text if the model has no languages. All rows are
    preserved, including duplicates, and empty input gives empty output. Other columns pass through unread, but
    existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    log_probabilities = np.hstack(
        [model.log_probabilities, _uniform_log_probabilities(model.vocabulary, 1)]
    )
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        (model.vocabulary.trie, log_probabilities)
    )
    labels = np.array(model.languages, object)
    log_priors = np.append(model.log_priors, np.log(UNKNOWN_PRIOR))

    def predict(texts: pa.Array) -> pa.Array:
        if not len(labels):
            return pa.array([(UNDETERMINED, 0.0)] * len(texts), PREDICTION_TYPE)
        log_joint = _log_likelihoods(texts, *broadcast_model.value) + log_priors
        known_log_joint = log_joint[:, :-1]
        posterior = np.exp(
            -np.logaddexp.reduce(
                log_joint - known_log_joint.max(axis=1, keepdims=True), axis=1
            )
        )
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
        top_labels = np.where(
            has_letters, labels[known_log_joint.argmax(axis=1)], UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [top_labels, np.where(has_letters, posterior, 0.0)],
            fields=list(PREDICTION_TYPE),
        )

    predictions_df = docs_df.withColumn(
        "lang_pred", map_texts(text_col, predict, PREDICTION_TYPE, SCORE_BYTES)
    )
    return predictions_df.withColumns(
        {name: col("lang_pred")[name] for name in PREDICTION_TYPE.names}
    )


def has_letter(text_col: str) -> Column:
    """Return whether the text contains a Unicode letter, which language identification requires."""
    return col(text_col).rlike(r"\pL")


def _uniform_log_probabilities(vocabulary: Vocabulary, n_languages: int) -> np.ndarray:
    return np.full(
        (len(vocabulary.pieces), n_languages),
        -np.log(len(vocabulary.pieces)),
        np.float32,
    )


def _sample_per_language(
    df: DataFrame, text_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample the ``limit`` lowest-hash texts per language, pre-filtering to about twice that many before ranking."""
    languages = array(*[lit(label) for label in text_counts])
    fractions = array(
        *[lit((2 * limit + 20) / n_texts) for n_texts in text_counts.values()]
    )
    hashed_df = df.select(
        (array_position(languages, col("lang")) - 1).cast("int").alias("language"),
        (shiftrightunsigned(xxhash64("text"), 1) / 2.0**63).alias("draw"),
        "text",
    )
    candidates_df = hashed_df.filter(
        col("draw") < get(fractions, "language")
    ).distinct()
    rank = row_number().over(Window.partitionBy("language").orderBy("draw"))
    return spread(
        candidates_df.withColumn("place", rank).filter(col("place") <= limit), ["draw"]
    )


def _expected_counts(
    word_counts_df: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one E-step: compute partial expected piece counts in each task, then sum them across tasks."""
    broadcast_model = word_counts_df.sparkSession.sparkContext.broadcast(
        (vocabulary.trie, log_probabilities)
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie, current_log_probs = broadcast_model.value
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language))
                counts = sum(
                    lattice.expected_counts(
                        current_log_probs[:, language],
                        language_batch["count"][chunk].to_numpy(),
                    )
                    for chunk, lattice in _build_lattices(
                        language_batch["word"], trie, LATTICE_CELLS
                    )
                )
                piece_ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "language": np.full(len(piece_ids), language),
                        "piece": piece_ids,
                        "n": counts[piece_ids],
                    }
                )

    partial_counts_df = word_counts_df.mapInArrow(
        compute_partial_counts, "language bigint, piece bigint, n double"
    )
    aggregated = (
        partial_counts_df.groupBy("language", "piece")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_model.unpersist()
    totals = np.zeros(log_probabilities.shape)
    totals[aggregated["piece"].to_numpy(), aggregated["language"].to_numpy()] = (
        aggregated["n"].to_numpy()
    )
    return totals


def _log_likelihoods(
    texts: pa.Array, trie: tuple, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return log-likelihoods with shape ``(n_texts, n_languages)``."""
    word_lists = _split_words(texts)
    n_languages = log_probabilities.shape[1]
    words = word_lists.flatten().dictionary_encode()
    non_empty_ids = np.flatnonzero(byte_lengths(words.dictionary))
    word_scores = np.zeros((n_languages, len(words.dictionary)))
    for chunk, lattice in _build_lattices(
        words.dictionary.take(non_empty_ids), trie, LATTICE_CELLS // n_languages
    ):
        word_scores[:, non_empty_ids[chunk]] = lattice.log_likelihoods(
            log_probabilities
        ).T
    text_ids = pc.list_parent_indices(word_lists).to_numpy()
    word_ids = words.indices.to_numpy()
    return np.column_stack(
        [np.bincount(text_ids, scores[word_ids], len(texts)) for scores in word_scores]
    )


def _build_lattices(
    words: pa.Array, trie: tuple, max_bytes: int
) -> Iterator[tuple[slice, Lattice]]:
    """Yield a slice and lattice per chunk of words, prefixing each word with a space (the word-start marker)."""
    prefix = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    for chunk in slice_by_size(byte_lengths(words), max_bytes):
        yield chunk, Lattice(
            pc.binary_join_element_wise(prefix, words[chunk], separator), trie
        )


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words. Leading or trailing separators produce an empty word."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    letters = to_binary_array(LETTER_BYTES[data], offsets).view(pa.large_string())
    words = pc.ascii_split_whitespace(letters)
    if byte_lengths(words.flatten()).max(initial=0) <= MAX_WORD_CHARACTERS:
        return words
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(letters, f"[^ ]{{{MAX_WORD_CHARACTERS}}}", r"\0 ")
    )


def _split_words_as_strings(texts: pa.Array) -> pa.Array:
    return _split_words(texts).cast(pa.list_(pa.string()))

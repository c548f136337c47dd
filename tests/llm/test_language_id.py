"""Tests for language identification: the forward algorithm against brute force, and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from monthwise.llm import language_id
from monthwise.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
)
from monthwise.llm.lattice import Lattice, Vocabulary
from monthwise.llm.queries import language_predictions
from tests.llm.support import (
    get_physical_plan,
    make_random_text,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

VOCABULARY = Vocabulary([b"ab", b"ba", b"aba", b"abab", b"bb", b" ka", "é".encode()])
# Syllables for two synthetic languages.
SYLLABLES = {"xa": ("ka", "lo", "mi", "ab"), "xb": ("zé", "ru", "ty", "ab")}
LABELLED_SCHEMA = "text string, lang string"


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_random_text(30, seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    invalid_rows = [(None, "xa"), ("123", "digits"), ("unlabelled", None)]
    return fit_language_model(
        add_conflicting_columns(table(spark, rows * 2 + invalid_rows, LABELLED_SCHEMA)),
        VOCABULARY,
    )


def test_lattice_likelihoods_and_counts_match_brute_force():
    words = [b"ababab", b"a", "bbéaba".encode(), b"cbab"]
    counts = np.array([2, 1, 5, 3])
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY.pieces)))
    likelihoods = []
    expected_counts = np.zeros(len(probabilities))
    for word, count in zip(words, counts, strict=True):
        weights = {
            tuple(piece_ids): probabilities[piece_ids].prod()
            for piece_ids in enumerate_segmentations(word)
        }
        likelihoods.append(sum(weights.values()))
        for piece_ids, weight in weights.items():
            np.add.at(
                expected_counts, list(piece_ids), count * weight / likelihoods[-1]
            )
    lattice = Lattice(pa.array(words), VOCABULARY.trie)
    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(probabilities)), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(probabilities), counts), expected_counts
    )


def test_held_out_accuracy_on_corpus(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    labels = dict(zip(documents["doc_id"], documents["lang"], strict=True))
    result = language_predictions(spark, sample_dir)
    held_out = result.filter("held_out").collect()
    assert 0.25 < len(held_out) / len(labels) < 0.42 and all(
        0 <= row.score <= 1 for row in held_out
    )
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.98
    assert "Exchange" not in get_physical_plan(result)


def test_sampling_respects_limit_and_keeps_all_distinct_texts_of_rare_language(spark):
    rows = [
        *[(f"text {i}", "xa") for i in range(500)],
        *[("copy", "xb")] * 500,
        ("other", "xb"),
    ]
    sampled_df = language_id._sample_per_language(
        table(spark, rows, LABELLED_SCHEMA), {"xa": 500, "xb": 2}, limit=30
    )
    assert collect_sorted_rows(sampled_df.groupBy("language").count()) == [
        (0, 30),
        (1, 2),
    ]


def test_handles_edge_case_rows(spark, model):
    mixed_text = f"{make_random_text(50_000, 1, SYLLABLES['xa'])} {make_random_text(250_000, 2, SYLLABLES['xb'])}"
    rows = [
        (None, "KALO"),
        (1, None),
        (2, ""),
        (3, "12 € ?"),
        (4, mixed_text),
        *[(5, "ka" * 2_000_000)] * 2,
    ]
    docs = add_conflicting_columns(table(spark, rows), "score", "lang_pred")
    predictions = identify_language(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [
        "xa",
        "und",
        "und",
        "und",
        "xb",
        "xa",
        "xa",
    ]
    assert [round(row.score, 2) for row in predictions] == [1, 0, 0, 0, 1, 1, 1]
    assert sorted(predictions[0].asDict()) == sorted(docs.columns)
    assert collect_sorted_rows(identify_language(table(spark, [(1, None)]), model)) == [
        (1, None, "und", 0.0)
    ]
    assert identify_language(table(spark, []), model).collect() == []


def test_unknown_language_scores_near_zero(spark, model):
    predictions = identify_language(
        table(spark, [(0, "это совсем другой язык"), (1, "没有空格的文字" * 500)]),
        model,
    )
    assert all(
        row.lang_pred in SYLLABLES and row.score < 1e-6 for row in predictions.collect()
    )


def test_handles_tied_scores_and_untrained_model(spark):
    docs = table(spark, [(0, "kalo")])
    tied_model = fit_language_model(
        table(spark, [("kalo", "xb"), ("kalo", "xa")], LABELLED_SCHEMA), VOCABULARY
    )
    (prediction,) = identify_language(docs, tied_model).collect()
    assert (
        prediction.lang_pred == "xa"
        and 0.5 / (1 + language_id.UNKNOWN_PRIOR) < prediction.score < 0.5
    )
    untrained_model = fit_language_model(table(spark, [], LABELLED_SCHEMA), VOCABULARY)
    assert collect_sorted_rows(identify_language(docs, untrained_model)) == [
        (0, "kalo", "und", 0.0)
    ]


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    docs = table(spark, [(0, "ab"), (1, "zéka")])
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert collect_sorted_rows(identify_language(docs, loaded)) == collect_sorted_rows(
        identify_language(docs, model)
    )

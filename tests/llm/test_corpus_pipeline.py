"""Tests that each pipeline stage removes exactly the intended content. All documents are synthetic."""

import pytest

import corpus_pipeline
from monthwise.llm.corpus import SCHEMAS
from monthwise.storage.folder import Folder
from tests.llm.support import make_random_text, table, add_conflicting_columns
from tests.support import collect_sorted_rows

ITEM = make_random_text(30, "item")
PASSAGE = make_random_text(60, "passage")
LONG = make_random_text(20_000, "long")
TEXTS = {
    0: f"{make_random_text(80, 0)}\n{PASSAGE}",
    1: f"{make_random_text(80, 1)}\n{PASSAGE}",
    2: "12345 !!!",
    3: None,
    4: PASSAGE,
    5: LONG,
    6: LONG.upper(),
    7: f"{make_random_text(80, 7)} {ITEM}",
    8: "kalo mine",
}


def make_documents_df(spark, texts):
    rows = [
        (doc_id, text, None if doc_id == 8 else "xa", None, text and len(text) or None)
        for doc_id, text in texts
    ]
    return table(spark, rows, SCHEMAS["documents"])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, TEXTS.items()).write.parquet(f"{path}/documents.parquet")
    table(spark, [(0, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages_and_skips_them_on_resume(
    spark, data_dir, tmp_path, monkeypatch
):
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    folder = Folder(spark, str(tmp_path))
    ids_by_stage = {
        name: sorted({row.doc_id for row in folder.load(name).collect()})
        for name, _ in corpus_pipeline.STAGES
    }
    assert ids_by_stage == {
        "language_id": [0, 1, 4, 5, 6, 7, 8],
        "line_dedup": [0, 1, 5, 6, 7, 8],
        "near_dedup": [0, 1, 5, 7, 8],
        "decontamination": [0, 1, 5, 8],
        "packing": [0, 1, 5, 8],
    }
    assert collect_sorted_rows(
        folder.load("decontamination").filter("doc_id IN (1, 8)")
    ) == [
        (1, make_random_text(80, 1), "xa", None, len(make_random_text(80, 1))),
        (8, "kalo mine", "xa", None, 9),
    ]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in ids_by_stage]
    )
    assert (
        corpus_pipeline.run(spark, data_dir, str(tmp_path), resume=True).count()
        == packed_df.count()
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [None, 3, 3, 5]),
        ("line_dedup", [None, 1, 2, 3, 3, 5]),
        ("near_dedup", [None, 1, 3, 5]),
        ("decontamination", [None, 1, 2, 3, 3, 5]),
        ("packing", [None, 1, 2, 3, 3, 5]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, expected):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [(None, "no id"), (1, None), (2, ""), *[(3, "kalo")] * 2, (5, LONG)]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts), "score", "lang_pred", "removed_lines", "start"
    )
    result, empty_result = stage(spark, docs, data_dir), stage(
        spark, docs.limit(0), data_dir
    )
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert (
            result.dtypes == docs.dtypes
            and result.filter("score != 'extra' OR row != 'extra'").isEmpty()
        )
    assert [row.doc_id for row in result.orderBy("doc_id").collect()] == expected
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, data_dir
):
    unlabelled = make_documents_df(spark, [(8, "kalo"), (8, "123"), (8, None)])
    assert [
        row.text
        for row in corpus_pipeline.keep_known_languages(
            spark, unlabelled, data_dir
        ).collect()
    ] == ["kalo"]

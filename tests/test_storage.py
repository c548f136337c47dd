"""Tests for output folders, keyed tables, stage tracking and exports."""

import json
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from monthwise.plans import price_bars, reports
from monthwise.plans.deliveries import MonthlyStore
from monthwise.sources.tables import SCHEMAS, read_table
from monthwise.storage.exports import read_csv
from monthwise.storage.folder import materialized, get_shared_root
from monthwise.storage.keyed_table import KeyedTable
from monthwise.storage.stages import run_stages
from tests.awkward_tables import LATE
from tests.support import assert_same_rows, month, collect_sorted_rows


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string")


def test_save_overwrites_outputs_but_not_unmanaged_files(spark, folder):
    folder.save("table", spark.range(3))
    assert folder.save("table", spark.range(2)).count() == 2
    user_file = Path(folder.path, "mine", "notes.txt")
    spark.range(1).write.parquet(str(user_file.parent))
    user_file.write_text("keep")
    with pytest.raises(FileExistsError):
        folder.save("mine", spark.range(1))
    with pytest.raises(FileExistsError):
        (folder / "mine").save("notes.txt", spark.range(1))
    with pytest.raises(ValueError, match="plain name"):
        folder.save("..", spark.range(1))
    assert user_file.read_text() == "keep"


@pytest.mark.parametrize(
    ("name", "n_bytes"),
    [("_schema.json", 0), ("_schema.json", 10), ("._schema.json.crc", 10)],
)
def test_table_with_truncated_schema_metadata_is_treated_as_incomplete(
    spark, folder, name, n_bytes
):
    folder.save("table", spark.range(3))
    metadata_file = Path(folder.path, "table", name)
    metadata_file.write_bytes(metadata_file.read_bytes()[:n_bytes])
    with pytest.raises(FileNotFoundError):
        folder.load("table")


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    assert (
        get_shared_root(
            SimpleNamespace(sparkContext=None, conf={"spark.checkpoint.dir": "shared"})
        )
        == "shared"
    )
    with materialized(spark.range(3)) as materialized_df:
        paths = [Path(urlparse(uri).path) for uri in materialized_df.inputFiles()]
        assert materialized_df.count() == 3
    assert all(
        path.is_relative_to(urlparse(get_shared_root(spark)).path) and not path.exists()
        for path in paths
    )


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_keyed_table_upserts_deletes_and_compacts(spark, folder):
    table = KeyedTable(folder, ["key"], compact_after=3)
    table.replace(make_key_value_df(spark, (1, "a"), (2, "b"), (3, "c")))
    initial_df = table.read()
    table.upsert(make_key_value_df(spark, (2, None), (4, "d")))
    table.sync(
        make_key_value_df(spark, (2, None), (5, "e")),
        scope=make_key_value_df(spark, (1, ""), (2, ""), (5, "")).select("key"),
    )
    assert collect_sorted_rows(
        folder.load(folder.names()[-1]).select("key", "_deleted")
    ) == [(1, True), (5, False)]
    table.upsert(make_key_value_df(spark, (3, "z")))
    assert collect_sorted_rows(table.read()) == [
        (2, None),
        (3, "z"),
        (4, "d"),
        (5, "e"),
    ]
    assert all("snapshot" in name for name in table.read().inputFiles())
    assert collect_sorted_rows(initial_df) == [(1, "a"), (2, "b"), (3, "c")]


@pytest.mark.parametrize("n_keys", [2, 150])
def test_scope_of_any_size_is_pushed_down_and_matches_all_keys(
    spark, folder, capsys, n_keys
):
    table = KeyedTable(folder, ["id"])
    table.replace(spark.range(500))
    table.upsert(spark.range(5))
    matched_df = table.matching(spark.range(n_keys).selectExpr("int(id) AS id"))
    matched_df.explain("formatted")
    assert "In(_slot" in capsys.readouterr().out
    assert matched_df.count() == n_keys


def test_single_month_lookup_across_markets_prunes_to_one_partition(
    spark, folder, capsys
):
    rows = [
        (market, "gold", month(offset), 1.0, LATE)
        for market in range(150)
        for offset in range(-500, 120, 20)
    ]
    store = MonthlyStore(folder)
    values_df = spark.createDataFrame(rows, SCHEMAS["indicator_values"])
    store.rebuild(values_df)
    keys_df = values_df.selectExpr(
        "market_id", "series_name", "obs_date AS month_start"
    )
    matched_df = store.table.matching(keys_df.filter(col("month_start") == month(100)))
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        re.search(r"PartitionFilters: .*\(_partition#\d+ = \d+\)", plan)
        and "EqualTo(_slot" in plan
    )
    assert matched_df.count() == 150


def test_interrupted_upsert_loses_no_rows(spark, folder):
    table = KeyedTable(folder, ["key"])
    table.replace(make_key_value_df(spark, (1, "a")))
    uncommitted_df = make_key_value_df(spark, (1, "half")).withColumns(
        {"_deleted": lit(False), "_version": lit(2)}
    )
    uncommitted_df.write.parquet(folder.claim("000000002-changes"))
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.upsert(make_key_value_df(spark, (2, "b")))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_resume_reruns_stages_completed_only_by_an_older_run(folder):
    executed = []
    stages = {name: lambda name=name: executed.append(name) for name in "abc"}
    run_stages(folder, stages)
    run_stages(folder, stages, resume=True)
    run_stages(folder, stages, stop_after="a")
    run_stages(folder, stages, resume=True)
    assert "".join(executed) == "abcabc"
    with pytest.raises(ValueError, match="unknown stage"):
        run_stages(folder, stages, stop_after="z")


def test_bar_split_partition_can_be_read_independently(spark, awkward_dir, folder):
    result = price_bars.bar_time_split(spark, awkward_dir, folder.path)
    partition_df = spark.read.parquet(f"{folder.path}/split_bars/split=test")
    assert_same_rows(
        partition_df.toArrow(), result.filter("split = 'test'").drop("split").toArrow()
    )


def test_report_exports_round_trip(spark, awkward_dir, folder):
    wide_df = reports.export_predictions_wide(spark, awkward_dir, folder.path)
    assert_same_rows(
        read_csv(folder, "model_predictions_csv", wide_df.schema.toDDL()).toArrow(),
        wide_df.toArrow(),
    )

    comparison_df = reports.export_model_comparison(spark, awkward_dir, folder.path)
    documents = [
        json.loads(line.value)
        for line in spark.read.text(f"{folder.path}/model_comparison_json").collect()
    ]
    records = [
        (doc["market_id"], doc["target_name"], *model.values())
        for doc in documents
        for model in doc["models"]
    ]
    assert sorted(records) == collect_sorted_rows(comparison_df.drop("n_scored"))


def test_partitioned_table_preserves_column_order_with_special_characters(
    spark, folder
):
    df = spark.range(2).selectExpr("id AS part", "id + 1 AS `a.b`", "id + 2 AS `c``d`")
    saved_df = folder.save("table", df, partition_by=["part"])
    assert saved_df.columns == df.columns and sorted(saved_df.collect()) == [
        (0, 1, 2),
        (1, 2, 3),
    ]

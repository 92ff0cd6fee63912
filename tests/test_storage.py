from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from halfstar.plans.stages import fingerprint, publish_once
from halfstar.session import run_concurrently
from halfstar.storage import files, scratch
from halfstar.storage.upserts import KeyedTable
from halfstar.storage.versions import (
    HINT,
    require_latest_version,
    find_latest_version,
    new_version,
)
from tests.support import collect_sorted_rows, settings


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
            df, metrics = scratch.materialize_with_metrics(
                spark.range(5), total=F.sum("id")
            )
    assert metrics == {"total": 10}
    assert all(str(tmp_path) in path for path in df.inputFiles())


def exists(df):
    return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        [inner_df] = run_concurrently(spark, [lambda: scratch.materialize(outer_df)])
        assert exists(inner_df)
    assert (exists(outer_df), exists(inner_df)) == (True, False)


def test_rolling_table_keeps_only_latest_state(spark):
    rolling_table = scratch.RollingTable()
    first_df = rolling_table.store(spark.range(2))
    second_df = rolling_table.store(first_df.selectExpr("id + 1"))
    assert (exists(first_df), collect_sorted_rows(second_df)) == (False, [(1,), (2,)])


def test_shared_dir_falls_back_to_warehouse_only_if_accessible_to_all_executors():
    def resolve_dir(master, warehouse_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        conf = {"spark.sql.warehouse.dir": warehouse_dir}
        return scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf=conf))

    assert (resolve_dir("local[2]", "file:/w"), resolve_dir("yarn", "hdfs:/w")) == (
        "file:/w",
        "hdfs:/w",
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        resolve_dir("yarn", "file:/w")


@pytest.mark.parametrize("hint", ["v00000001", "v000", "", "v00000077"])
def test_latest_version_is_found_despite_stale_or_invalid_hint(spark, tmp_path, hint):
    for run in range(3):
        with new_version(spark, str(tmp_path), run=run):
            pass
    files.write_text(spark.sparkContext, f"{tmp_path}/{HINT}", hint, overwrite=True)
    assert require_latest_version(spark, str(tmp_path)).notes == {"run": 2}


def test_failed_run_leaves_previous_version_current(spark, tmp_path):
    location = str(tmp_path)
    assert find_latest_version(spark, location) is None
    with new_version(spark, location, mean=0.1 + 0.2) as version:
        version.write("numbers", spark.range(2))
    with pytest.raises(RuntimeError), new_version(spark, location) as version:
        version.write("numbers", spark.range(3))
        raise RuntimeError("stopped")
    latest = require_latest_version(spark, location)
    assert (latest.read("numbers").count(), latest.notes) == (2, {"mean": 0.1 + 0.2})
    with new_version(spark, location) as version:
        version.write("numbers", spark.range(4))
    assert require_latest_version(spark, location).read("numbers").count() == 4


def test_stage_is_reused_only_when_inputs_are_unchanged(spark, tmp_path):
    runs = []
    for seed in (1, 1, 2):
        publish_once(spark, str(tmp_path), runs.append, seed=seed)
    assert [run.notes["inputs"] for run in runs] == [{"seed": 1}, {"seed": 2}]


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a").write_text("one")
    initial_fingerprint = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == initial_fingerprint
    (tmp_path / "b").write_text("two")
    assert fingerprint(spark, str(tmp_path)) != initial_fingerprint


def test_upserts_keep_one_row_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, step int", ("id",), max_upserts=3
    )
    expected = {}
    assert table.read().isEmpty()
    for step in range(6):
        table.upsert(spark.range(step, step + 3).withColumn("step", F.lit(step)))
        expected.update(dict.fromkeys(range(step, step + 3), step))
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    latest = require_latest_version(spark, str(tmp_path))
    assert (len(latest.notes["on_top_of"]), latest.read("rows").count()) == (2, 3)

"""Tests that tables are replaced without data loss, even if a job is interrupted."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.sources import folders
from tallyhouse.sources.tables import Namespace, TargetTable, create_snapshot
from tests.support import assert_rows_equal, create_df, stop_at

MEASURES_SCHEMA = schemas.build_schema(day=schemas.DATE, amount=schemas.DOUBLE)


def list_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_append_resolves_columns_by_position_and_casts_types(spark, namespace):
    namespace.create("measures", MEASURES_SCHEMA)
    df = create_df(spark, "amount string, day long", [("2021-03-01", 5)])
    namespace.append("measures", df)
    namespace.create("measures", MEASURES_SCHEMA)
    namespace.append("measures", df)
    assert_rows_equal(
        spark.table(f"{namespace.name}.measures"), [(date(2021, 3, 1), 5.0)] * 2
    )


def test_append_rejects_column_count_mismatch(spark, namespace):
    namespace.create("measures", MEASURES_SCHEMA)
    with pytest.raises(ValueError, match="Expected 2 columns"):
        namespace.append("measures", spark.range(3))
    assert namespace.read("measures").isEmpty()


def test_open_reuses_existing_namespace(spark, tmp_path):
    name = folders.unique_name("sales")
    original = Namespace.open(spark, name, str(tmp_path / "it's here"))
    original.save("numbers", spark.range(3))
    reopened = Namespace.open(spark, name, str(tmp_path / "elsewhere"))
    assert reopened == original
    assert reopened.read("numbers").count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["it's here"]


def test_save_overwrites_source_table_and_retains_old_files(spark, namespace):
    old_df = namespace.save("numbers", spark.range(3))
    old_files = list_input_files(old_df)
    assert_rows_equal(
        namespace.save("numbers", old_df.withColumn("id", old_df.id * 2)),
        [(0,), (2,), (4,)],
    )
    assert all(path.exists() for path in old_files)


def test_only_unused_versions_are_listed_as_superseded(spark, namespace):
    first_version_dir = list_input_files(namespace.save("numbers", spark.range(3)))[
        0
    ].parent
    namespace.save("numbers", spark.range(4))
    namespace.save_batch("batches", spark.range(2), 0)
    namespace.create("empty", MEASURES_SCHEMA)
    assert namespace.superseded_folders() == [f"file:{first_version_dir}"]


def test_failed_write_leaves_table_unchanged(spark, namespace):
    old_df = namespace.save("numbers", spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        namespace.save("numbers", old_df.select((1 / old_df.id).alias("id")))
    assert_rows_equal(namespace.read("numbers"), spark.range(3))


@pytest.mark.parametrize(
    ("step", "columns"), [("_retire", ["id"]), ("_rename", ["renamed"])]
)
def test_interrupted_schema_change_leaves_one_complete_version(
    spark, namespace, step, columns
):
    old_df = namespace.save("numbers", spark.range(3))
    with stop_at(Namespace, step):
        namespace.save("numbers", old_df.toDF("renamed"))
    assert namespace.read("numbers").columns == columns
    assert_rows_equal(
        namespace.save("numbers", namespace.read("numbers").toDF("last")),
        spark.range(3),
    )
    assert [t.name for t in spark.catalog.listTables(namespace.name) if t.database] == [
        "numbers"
    ]


def test_replaced_managed_table_is_retained_as_backup(spark, namespace):
    spark.range(3).write.saveAsTable(namespace.qualify("numbers"))
    namespace.save("numbers", namespace.read("numbers").filter("id > 0"))
    [backup_table] = spark.catalog.listTables(namespace.name, "numbers__replaced*")
    assert (
        namespace.read(backup_table.name).count(),
        namespace.read("numbers").count(),
    ) == (3, 2)


def test_save_batch_overwrites_batch_with_same_id(spark, namespace):
    for batch_id, row_count in [(0, 2), (1, 5), (1, 1)]:
        namespace.save_batch("numbers", spark.range(row_count), batch_id)
    assert_rows_equal(namespace.read("numbers"), [(0, 0), (1, 0), (0, 1)])


def test_save_partitions_overwrites_only_affected_partitions(spark, namespace):
    schema = "value string, part int"
    saved_df = namespace.save(
        "parts", create_df(spark, schema, zip("abc", [1, 2, 3])), "part"
    )
    unchanged_files = [
        path for path in list_input_files(saved_df) if "part=1" in str(path)
    ]
    namespace.save_partitions(
        "parts", create_df(spark, schema, zip("BD", [2, 4])), "part", [3]
    )
    assert_rows_equal(namespace.read("parts"), [("a", 1), ("B", 2), ("D", 4)])
    assert set(unchanged_files) < set(list_input_files(namespace.read("parts")))


def test_save_apart_handles_empty_split_and_null_conditions(spark, namespace):
    df = create_df(spark, "id long, flag boolean", [(1, False), (2, None)])
    namespace.save_apart(
        df, F.col("flag"), TargetTable("yes", ["id", "flag"]), TargetTable("no", ["id"])
    )
    assert namespace.read("yes").isEmpty()
    assert_rows_equal(namespace.read("no"), [(1,), (2,)])


def test_snapshot_ignores_source_appends_until_recreated(spark, namespace):
    schema = schemas.build_schema(amount=schemas.DOUBLE)
    source_df = namespace.save("numbers", spark.range(2))
    create_snapshot(source_df, "frozen", schema)
    namespace.append("numbers", spark.range(2))
    assert_rows_equal(spark.table("frozen"), [(0.0,), (1.0,)])
    assert create_snapshot(namespace.read("numbers"), "frozen", schema).count() == 4


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    materialized_df = folders.materialize(spark.range(3))
    with folders.Scratch(spark) as scratch:
        scratch_files = list_input_files(scratch.keep(spark.range(3)))
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in scratch_files
    )
    assert scratch_files and not any(path.exists() for path in scratch_files)
    assert materialized_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))

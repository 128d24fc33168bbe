"""Tests for datasets, catalog and relational tables, the change log and the shared directory."""

import sqlite3
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farelake.session import (
    truncate_lineage,
    persisted,
    new_scratch_path,
    get_shared_dir,
    small_scans,
    temporary_settings,
)
from farelake.sources import changelog
from farelake.sources.arrangements import (
    in_blocks,
    in_place,
    rebalanced,
    round_robin,
    salted,
    spread_partitions,
)
from farelake.sources.changelog import ChangeLog
from farelake.sources.databases import (
    CatalogDatabase,
    UpsertBatch,
    SqliteDatabase,
    open_relational_database,
)
from farelake.sources.datasets import read_dataset, write_dataset
from farelake.sources.files import read_json_metadata, write_json_metadata
from tests.comparing import assert_same_rows
from tests.samples import ZONES, list_data_files


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key int, text string")


def test_write_overwrites_all_partitions_even_in_dynamic_mode(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    path = str(tmp_path / "odd [name] 50%")
    write_dataset(pairs(session, (1, "a"), (2, "b")), path, ["key"])
    write_dataset(pairs(session, (2, "c"), (None, "d")), path, ["key"])
    assert_same_rows(read_dataset(session, path), [("c", 2), ("d", None)])


@pytest.mark.parametrize("rows", [[], [(None, "only the null partition")]])
def test_dataset_preserves_schema_when_types_cannot_be_inferred(spark, tmp_path, rows):
    write_dataset(pairs(spark, *rows), str(tmp_path), ["key"])
    assert read_dataset(spark, str(tmp_path)).dtypes == [
        ("text", "string"),
        ("key", "int"),
    ]


@pytest.mark.parametrize(
    "arrange, files",
    [(rebalanced, 2), (salted, 2), (spread_partitions, 2), (round_robin(4), 8)],
)
def test_writes_one_file_per_partition_unless_round_robin(
    spark, tmp_path, arrange, files
):
    df = spark.range(400).withColumn("key", F.col("id") % 2)
    write_dataset(df, str(tmp_path), ["key"], arrange)
    assert len(list_data_files(tmp_path)) == files


@pytest.mark.parametrize("hot_key", [7, None])
def test_salting_splits_skewed_partition_of_identical_rows(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    key = F.when(F.col("id") % 10 == 0, F.col("id") % 3).otherwise(hot_key)
    df = session.range(1200, numPartitions=8).select(key.alias("key"))
    salted_df = salted(df, ["key"], min_rows_per_lane=100).withColumn(
        "task", F.spark_partition_id()
    )
    key_stats_df = salted_df.groupBy("key").agg(
        F.count("*"), F.count_distinct("task") > 1
    )
    assert_same_rows(
        key_stats_df,
        [(hot_key, 1080, True), *((cold_key, 40, False) for cold_key in range(3))],
    )


def test_salting_detects_skew_from_per_file_counts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(1200, numPartitions=8).select(
        "id", F.lit(None).cast("int").alias("key")
    )
    counts_df = df.groupBy("key", F.col("id") % 20).count()
    salted_df = salted(df, ["key"], min_rows_per_lane=100, tally=counts_df)
    rows_per_task = [
        task["count"]
        for task in salted_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(rows_per_task) > 1 and sum(rows_per_task) == 1200


def test_in_blocks_splits_hot_key_from_single_input_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(1200, numPartitions=1).select((F.col("id") * 0).alias("key"))
    repartitioned_df = in_blocks(df, ["key"], rows_per_block=100)
    rows_per_task = [
        task["count"]
        for task in repartitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 1200 and max(rows_per_task) <= 600


def test_round_robin_scales_tasks_without_adding_files(spark):
    df = spark.range(6_000_000).select(
        F.nullif(F.col("id") % 300, F.lit(0)).alias("key")
    )
    repartitioned_df = round_robin(4)(df, ["key"])
    assert repartitioned_df.columns == ["key"]
    files_df = repartitioned_df.groupBy(
        "key", F.spark_partition_id().alias("task")
    ).count()
    rows_per_task = [
        row_count for _, row_count in files_df.groupBy("task").sum("count").collect()
    ]
    assert sum(rows_per_task) == 6_000_000 and max(rows_per_task) <= 700_000
    assert_same_rows(
        files_df.groupBy("key").count(), [(key or None, 4) for key in range(300)]
    )


def test_small_scans_splits_large_file_and_respects_lower_limit(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "rows")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    df = session.range(5_000_000, numPartitions=1).select(
        F.xxhash64("id").alias("value")
    )
    df.write.option("parquet.block.size", 1 << 20).parquet(path)

    def count_scan_partitions():
        return (
            session.read.parquet(path).select(F.spark_partition_id()).distinct().count()
        )

    with small_scans(session):
        assert count_scan_partitions() == 3
    assert count_scan_partitions() == 1
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    with small_scans(session):
        assert count_scan_partitions() == 5


def test_salting_splits_distinct_rows_from_single_input_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    columns = [
        "id * 0 AS key",
        "id AS `a.b`",
        "map(id, id) AS extras",
        "parse_json('1') AS note",
    ]
    df = session.range(1200, numPartitions=1).selectExpr(*columns)
    salted_df = salted(df, ["key"], min_rows_per_lane=100)
    rows_per_task = [
        task["count"]
        for task in salted_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 1200 and max(rows_per_task) <= 700


def test_partition_values_preserve_special_characters(zones, new_database):
    database = new_database()
    database.write(
        "by_zone", zones.limit(1).withColumn("zone", F.lit("stale")), ["zone"]
    )
    database.write("by_zone", zones, ["zone"])
    assert_same_rows(database.read("by_zone").select(zones.columns), ZONES)


def test_catalog_discovers_unregistered_table_by_location(spark, zones, new_database):
    writer = new_database()
    writer.write("by_zone", zones, ["zone"])
    writer.write("plain", zones)
    reader = CatalogDatabase(spark, f"{writer.name}_again", writer.location)
    for table in ("by_zone", "plain"):
        assert_same_rows(reader.read(table).select(zones.columns), ZONES)


def test_database_location_defaults_to_warehouse(spark, zones):
    database = CatalogDatabase(spark, f"db_{uuid.uuid4().hex}")
    database.write("zones", zones)
    assert_same_rows(spark.table(f"{database.name}.zones"), ZONES)


def test_write_failure_before_first_file_leaves_table_intact(zones, new_database):
    database = new_database()
    database.write("by_zone", zones, ["zone"])
    failing_df = zones.repartition(2).where(F.assert_true(F.rand() < 0).isNull())
    with pytest.raises(PySparkException):
        database.write("by_zone", failing_df, ["zone"])
    assert_same_rows(database.read("by_zone").select(zones.columns), ZONES)
    database.write("by_zone", zones.where("locationid = 1"), ["zone"])
    assert_same_rows(database.read("by_zone").select(zones.columns), ZONES[:1])


@pytest.mark.parametrize("partition_by", [[], ["zone"]])
@pytest.mark.parametrize("managed", [False, True])
def test_table_changes_only_after_write_completes(
    spark, zones, new_database, partition_by, managed
):
    database = new_database()
    table_name = f"{database.name}.zones"
    if managed:
        zones.write.saveAsTable(table_name, partitionBy=partition_by)
    else:
        database.write("zones", zones, partition_by)
    fail_on_write_df = database.read("zones").where(
        F.assert_true(F.rand() < 0).isNull()
    )
    with pytest.raises(PySparkException):
        database.write("zones", fail_on_write_df, partition_by, in_place)
    for df in (spark.table(table_name), database.read("zones")):
        assert_same_rows(df.select(zones.columns), ZONES)
    for count in (3, 2, 1):
        database.write(
            "zones",
            spark.table(table_name).where(F.col("locationid") <= count),
            partition_by,
        )
        assert_same_rows(spark.table(table_name).select(zones.columns), ZONES[:count])


@pytest.mark.parametrize("partition_by", [[], ["zone"]])
def test_catalog_sees_writes_from_another_process(
    spark, zones, new_database, partition_by
):
    writer = new_database()
    reader = CatalogDatabase(spark, f"{writer.name}_again", writer.location)
    for count in (1, 2, 3):
        writer.write("zones", zones.where(F.col("locationid") <= count), partition_by)
        assert_same_rows(reader.read("zones").select(zones.columns), ZONES[:count])


@pytest.mark.parametrize(
    "address", [None, "jdbc:derby:memory:keys;create=true", "sqlite::memory:"]
)
def test_upsert_changes_only_rows_with_given_keys(spark, new_database, address):
    database = open_relational_database(spark, address) if address else new_database()
    database.replace_tables(
        {"names": pairs(spark, (1, "stays"), (2, "old"), (None, "old"))}
    )
    updates = [(2, "new"), (None, "new"), (3, "added")]
    for _ in range(2):
        database.upsert_tables({"names": UpsertBatch(pairs(spark, *updates), ["key"])})
        assert_same_rows(database.read("names"), [(1, "stays"), *updates])


def test_table_stays_consistent_during_upsert(spark, new_database, monkeypatch):
    database = new_database()
    original_sql = spark.sql
    observed_counts = set()
    database.write("names", pairs(spark, (1, "a")))

    def sql_spy(statement):
        result = original_sql(statement)
        observed_counts.add(spark.table(f"{database.name}.names").count())
        return result

    monkeypatch.setattr(spark, "sql", sql_spy)
    database.upsert_tables({"names": UpsertBatch(pairs(spark, (2, "b")), ["key"])})
    assert observed_counts == {1, 2}


def test_read_rejects_partially_written_table(zones, new_database):
    database = new_database()
    zones.write.parquet(database.path("zones"))
    with pytest.raises(FileNotFoundError):
        database.read("zones")


@pytest.mark.parametrize(
    "address", ["jdbc:derby:memory:names;create=true", "sqlite::memory:"]
)
def test_relational_replace_overwrites_tables_and_preserves_text(spark, address):
    database = open_relational_database(spark, address)
    rows = [(1, 'King\'s "Quay" ' + "x" * 300), (2, None), (3, "TWIN"), (4, "Twin")]
    database.replace_tables({"names": pairs(spark, (9, "stale"))})
    database.replace_tables({"names": pairs(spark, *rows), "nobody": pairs(spark)})
    assert_same_rows(database.read("names"), rows)
    assert_same_rows(database.read("names").where("text = 'Twin'"), [(4, "Twin")])
    assert database.read("nobody").dtypes == pairs(spark).dtypes
    assert database.read("nobody").isEmpty()


@pytest.mark.parametrize(
    "second, error", [(["id"], ValueError), (["max(id)"] * 2, sqlite3.Error)]
)
def test_sqlite_replaces_tables_atomically(spark, tmp_path, second, error):
    database = SqliteDatabase(spark, str(tmp_path / "marts.db"), max_rows=2)
    database.replace_tables({"first": pairs(spark, (1, "old"))})
    invalid_df = spark.range(3).selectExpr(*second)
    with pytest.raises(error):
        database.replace_tables(
            {"first": pairs(spark, (2, "new")), "second": invalid_df}
        )
    assert_same_rows(database.read("first"), [(1, "old")])


@pytest.mark.parametrize("max_open_versions", [2, 20])
def test_change_log_upserts_deletes_and_reinserts(spark, tmp_path, max_open_versions):
    table = ChangeLog(spark, str(tmp_path), ["key"], max_open_versions)
    commits = [
        [(1, "a"), (2, "b"), (None, "c")],
        [(1, None), (None, "d")],
        [],
        [(1, "e"), (2, None)],
    ]
    expected = {}
    for version, changes in enumerate(commits):
        assert table.next_version() == version
        table.commit(pairs(spark, (7, "from an attempt that is retried")), version)
        table.commit(pairs(spark, *changes), version, deleted=F.isnull("text"))
        expected = {
            key: text for key, text in {**expected, **dict(changes)}.items() if text
        }
        assert_same_rows(table.read(), expected.items())
    assert_same_rows(table.read_before(1), commits[0])
    assert table.read_before(0) is None
    assert (
        len({Path(path).parent for path in table.read().inputFiles()})
        <= max_open_versions
    )


def test_commit_does_not_list_or_rewrite_full_history(spark, tmp_path, monkeypatch):
    table = ChangeLog(spark, str(tmp_path), ["key"], max_open_versions=4)
    num_commits = 42
    table.commit(spark.sql("SELECT 0 AS key"), 0)
    with monkeypatch.context() as patch:
        patch.delattr(changelog, "list_names")
        for version in range(1, num_commits):
            table.commit(spark.sql(f"SELECT {version} AS key"), version)
    assert_same_rows(table.read(), [(key,) for key in range(num_commits)])
    assert spark.read.parquet(f"{tmp_path}/*").count() <= 3 * num_commits
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 6


def test_change_log_ignores_uncommitted_version(spark, tmp_path):
    table = ChangeLog(spark, str(tmp_path), ["key"])
    table.commit(pairs(spark, (1, "a")), 0)
    table.commit(pairs(spark, (1, "b")), 1)
    (max(tmp_path.iterdir()) / "_commit.json").unlink()
    assert table.next_version() == 1
    assert_same_rows(table.read(), [(1, "a")])


def test_truncated_json_metadata_is_treated_as_missing(spark, tmp_path):
    write_json_metadata(spark, f"{tmp_path}/whole.json", {"name": "Écluse"})
    (tmp_path / "cut.json").write_text('{"name": "Éc')
    assert read_json_metadata(spark, f"{tmp_path}/whole.json") == {"name": "Écluse"}
    assert read_json_metadata(spark, f"{tmp_path}/cut.json") is None
    assert read_json_metadata(spark, f"{tmp_path}/absent.json") is None


def test_scratch_paths_and_checkpoints_use_shared_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_scratch_path(spark, "test")).parent == shared_dir
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    assert truncate_lineage(spark.range(3)).count() == 3
    assert set(shared_dir.glob("*/rdd-*")) > checkpoints_before


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_persisted_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(5)
    with pytest.raises(ZeroDivisionError), persisted(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_temporary_settings_are_reverted_on_error(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(ZeroDivisionError), temporary_settings(spark, overrides):
        assert spark.conf.getAll == original_conf | overrides
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_overlapping_contexts_keep_setting_until_last_exit(spark):
    key = "spark.sql.files.maxPartitionBytes"
    first, second = (temporary_settings(spark, {key: "1m"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "1m"
    assert spark.conf.get(key, None) is None

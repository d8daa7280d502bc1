from pathlib import Path
from types import SimpleNamespace

import pytest

from matchlake.sources.folders import Folder
from matchlake.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)
from matchlake.sources.tables import Table, read_parquet
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df

SCHEMA = "id int, name string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(Folder(spark, tmp_path / "table"), SCHEMA, ["id"])


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().columns == ["id", "name"]
    assert table.read().count() == 0


def test_tagged_append_is_idempotent(table, rows):
    table.append(rows((1, "first")), "day-1")
    assert_same_rows(table.append(rows((2, "again")), "day-1"), [(1, "first")])
    assert_same_rows(table.read(), [(1, "first")])


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows((1, "kept")))
    with pytest.raises(Exception, match="task lost"):
        table.replace(
            spark.range(1).selectExpr(
                "1 AS id", "string(raise_error('task lost')) name"
            )
        )
    assert_same_rows(table.read(), [(1, "kept")])
    table.replace(table.read().selectExpr("id + 1 AS id", "name"))
    assert_same_rows(table.read(), [(2, "kept")])


def test_merges_apply_in_order_and_survive_compaction(table, rows):
    table.append(rows((1, "a"), (2, "b"), (None, "c")))
    table.merge(rows((1, "x"), (3, "y"), (None, "z")))
    table.merge(rows((1, None), (2, "gone")), remove_if="name = 'gone'")
    expected = [(1, None), (3, "y"), (None, "z")]
    assert_same_rows(table.read(), expected)
    assert table.superseded() == []
    table.compact()
    assert_same_rows(table.read(), expected)
    assert len({Path(path).parent for path in table.superseded()}) == 3


def test_compaction_runs_when_appends_and_merges_reach_threshold(
    table, rows, monkeypatch
):
    monkeypatch.setattr("matchlake.sources.tables.WRITES_PER_COMPACTION", 2)
    for write, name, expected_superseded in (
        (table.append, "a", 0),
        (table.merge, "b", 2),
    ):
        write(rows((1, name)))
        table.compact_if_due()
        assert (
            len({Path(path).parent for path in table.superseded()})
            == expected_superseded
        )
    assert_same_rows(table.read(), [(1, "b")])


def test_only_affected_shards_are_read_and_rewritten(spark, rows, tmp_path):
    table = Table(Folder(spark, tmp_path / "table"), SCHEMA, ["id"], shard="id DIV 10")
    table.replace(rows((1, "a"), (11, "b"), (21, "c"), (31, "d")))
    unaffected_files = table.near(rows((1, None))).inputFiles()
    table.append(rows((12, "e")), "monday")
    table.merge(rows((11, "x"), (21, "gone")), remove_if="name = 'gone'")
    assert_same_rows(table.near(rows((15, None))), [(11, "x"), (12, "e")])
    table.compact()
    table.append(rows((32, "f")))
    table.compact()

    expected = [(1, "a"), (11, "x"), (12, "e"), (31, "d"), (32, "f")]
    assert_same_rows(table.read(), expected)
    assert table.near(rows((1, None))).inputFiles() == unaffected_files
    superseded_paths = Table(table.folder).superseded()
    assert len(superseded_paths) == 7
    assert not any(
        path in file for path in superseded_paths for file in table.read().inputFiles()
    )
    assert table.tags() == {"monday"}


def test_read_parquet_accepts_only_plain_and_versioned_tables(
    spark, table, rows, tmp_path
):
    table.replace(rows((1, "a")))
    rows((1, "a")).write.parquet(str(tmp_path / "nested" / "plain"))
    rows((1, "a")).write.parquet(str(tmp_path / "by_name"), partitionBy="name")
    for name in ("table", "nested/plain", "by_name"):
        assert_same_rows(
            read_parquet(Folder(spark, tmp_path / name), SCHEMA), [(1, "a")]
        )
    with pytest.raises(FileNotFoundError, match="no partitions and no table"):
        read_parquet(Folder(spark, tmp_path / "nested"), SCHEMA)


def test_shallow_clone_does_not_modify_source(table, rows, tmp_path):
    source_path = tmp_path / "origin"
    rows((1, "a")).write.parquet(str(source_path))
    source_files = sorted(source_path.iterdir())
    table.start_from(str(source_path))
    table.merge(rows((1, "b"), (2, "c")))
    assert_same_rows(table.read(), [(1, "b"), (2, "c")])
    assert sorted(source_path.iterdir()) == source_files
    with pytest.raises(FileExistsError):
        table.start_from(str(source_path))


def test_small_appends_do_not_skew_base_data_partitions(
    spark, rows, tmp_path, configure
):
    configure({"spark.sql.files.minPartitionNum": "4"})
    source_path = str(tmp_path / "origin")
    base_df = spark.range(100, 4100, numPartitions=4).selectExpr(
        "int(id) id", "md5(string(id)) name"
    )
    base_df.write.parquet(source_path)
    table = Table(Folder(spark, tmp_path / "table"), SCHEMA, ["id"], shard="id % 20")
    table.start_from(source_path)
    appended_df = table.append(rows(*((row_id, "new") for row_id in range(20))))

    assert_same_rows(table.read(), base_df.union(appended_df))
    partition_ids_df = (
        table.read().filter("id >= 100").selectExpr("spark_partition_id() AS task")
    )
    assert_same_rows(
        partition_ids_df.groupBy("task").count().drop("task"), [(1000,)] * 4
    )


def test_rejects_path_traversal_in_tag(table, rows):
    with pytest.raises(ValueError, match="a tag may hold"):
        table.append(rows(), "../elsewhere")


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "spark://cluster.example:7077"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.builders import day, make_df, get_executed_plan, values
from trialhouse import scratch
from trialhouse.operators.keys import latest_per_key, select_newer_rows
from trialhouse.sources.tables import KeyedTable, VersionedTable, open_table, scan_table

SCHEMA = "k string, v int"


def rows(*pairs):
    return make_df(SCHEMA, pairs)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"), SCHEMA)


@pytest.fixture(params=[None, "k"], ids=["plain", "bucketed"])
def keyed(spark, tmp_path, request):
    table = KeyedTable(
        spark, str(tmp_path / "it's keyed"), SCHEMA, ["k"], request.param
    )
    table.max_folders = 3
    return table


def test_create_if_absent_does_not_overwrite_existing_table(table):
    assert not table.exists()
    table.create_if_absent()
    table.create_if_absent(rows(("a", 1)))
    assert table.exists()
    assert table.read().dtypes == [("k", "string"), ("v", "int")]
    assert values(table.read()) == []


def test_replacing_table_from_itself_does_not_affect_existing_readers(table):
    table.replace(rows(("a", 1)))
    original_df = table.read()
    table.replace(original_df.withColumn("v", col("v") + 1))
    assert values(table.read()) == [("a", 2)]
    assert values(original_df) == [("a", 1)]


def test_failed_write_leaves_table_readable_and_writable(spark, table):
    table.replace(rows(("a", 1)))
    failing_df = spark.range(9).selectExpr(
        "'b' AS k", "if(id = 8, raise_error('lost'), 1) AS v"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert values(table.read()) == [("a", 1)]
    table.append(rows(("c", 3)))
    assert values(table.read()) == [("a", 1), ("c", 3)]
    assert values(table.appended_since(1)) == [("c", 3)]


def test_append_skips_already_committed_batch_id(table):
    for batch_id in (0, 0, 1, 1):
        table.append(rows(("a", batch_id)), batch_id)
    table.compact()
    table.append(rows(("a", 1)), 1)
    assert values(table.read()) == [("a", 0), ("a", 1)]


def test_unused_folders_are_listed_but_not_removed(table):
    table.replace(rows(("a", 1)))
    table.replace(rows(("a", 2)))
    table.append(rows(("b", 3)))
    (unused_folder,) = table.unused_folders()
    assert unused_folder.endswith("version=0000000001")
    assert Path(unused_folder.removeprefix("file:")).is_dir()


def test_replace_partitions_preserves_files_of_other_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, partition_by="v")
    table.replace(rows(("a", 1), ("b", 2), ("c", None)))
    unchanged_files = {path for path in table.read().inputFiles() if "v=2" in path}
    table.replace_partitions(rows(("a", 3), ("c", 3)), [1, 3, None])
    assert values(table.read()) == [("a", 3), ("b", 2), ("c", 3)]
    assert unchanged_files and unchanged_files < set(table.read().inputFiles())


def test_upsert_is_last_write_wins_before_and_after_compaction(keyed):
    expected = {}
    for batch in (
        {"a": 5, "b": 5},
        {"a": None},
        {"a": 3, "c": 1},
        {"c": 0},
        {},
        {"b": 1},
    ):
        keyed.upsert(rows(*batch.items()))
        expected |= batch
        assert values(keyed.read()) == sorted(expected.items())
        assert len(keyed.head().folders) <= 3


def test_small_upserts_do_not_rewrite_large_table(spark, keyed):
    base_version = keyed.upsert(
        spark.range(50_000).selectExpr("string(id) AS k", "hash(id) AS v")
    )
    for i in range(5):
        version = keyed.upsert(rows(("0", i), (f"new {i}", i)))
        assert (
            version.folders[0] == base_version.folders[0] and len(version.folders) <= 3
        )
    assert values(keyed.read().where("k = '0'")) == [("0", 4)]
    assert keyed.read().count() == 50_005


def test_auto_compaction_preserves_appended_rows_and_last_batch_id(table):
    table.max_folders = 2
    for batch_id in (0, 1, 2, 2, 3):
        assert len(table.append(rows(("a", batch_id)), batch_id).folders) <= 2
    assert (
        values(table.read(), "v")
        == values(table.appended_since(0), "v")
        == [0, 1, 2, 3]
    )


def test_upsert_newer_writes_only_new_or_newer_rows(keyed):
    base_version = keyed.upsert_newer(rows(("a", 5), ("b", 5), ("c", 5)), ["v"])
    keyed.upsert_newer(rows(("a", 4), ("b", 5), ("c", 6), ("c", 7), ("d", 1)), ["v"])
    assert values(keyed.read()) == [("a", 5), ("b", 5), ("c", 7), ("d", 1)]
    assert values(keyed.appended_since(base_version.number)) == [("c", 7), ("d", 1)]


def test_timestamp_pruning_does_not_skip_tied_or_newer_existing_rows(spark, tmp_path):
    schema = "k string, at timestamp, n int"
    table = KeyedTable(spark, str(tmp_path), schema, ["k"])
    existing_rows = [("old", day(1), 9), ("tied", day(2), 9), ("newer", day(3), 0)]
    for batch in (existing_rows, [], [(key, day(2), 1) for key, _, _ in existing_rows]):
        table.upsert_newer(make_df(schema, batch), ["at", "n"], prune_by="at")
    assert values(table.read(), "k", "n") == [("newer", 0), ("old", 1), ("tied", 9)]


def test_small_key_lookup_does_not_shuffle_table(keyed):
    keyed.upsert(rows(("a", 1), ("b", 1), ("c", 1)))
    keyed.upsert(rows(("a", 2)))
    matched_df = keyed.read_keys(rows(("a", None), ("b", None), ("z", None)))
    assert values(matched_df) == [("a", 2), ("b", 1)]
    assert "ENSURE_REQUIREMENTS" not in get_executed_plan(matched_df)


def test_bucketed_table_is_not_shuffled_when_broadcast_is_disabled(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
        }
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], bucket_by="k")
    for value in range(3):
        table.upsert(rows(*((str(n), value) for n in range(value, 100))))
    incoming_df = latest_per_key(rows(("1", 5), ("7", 0), ("new", 0)), ["k"], ["v"])
    newer_df = select_newer_rows(
        table.read_keys(incoming_df), incoming_df, ["k"], ["v"]
    )
    assert values(newer_df, "k") == ["1", "new"]
    for df in (newer_df, table.read()):
        # Spark reports a scan as not bucketed if its output is shuffled anyway.
        assert set(re.findall(r"Bucketed: (\w+)", get_executed_plan(df))) == {"true"}
    assert "Exchange" not in get_executed_plan(table.read())


def test_latest_per_key_returns_whole_rows_and_breaks_ties_deterministically(spark):
    history = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "z"),
        ("b", 1, "x"),
        ("b", 1, "y"),
    ]
    for input_rows in (history, history[::-1]):
        latest_df = latest_per_key(
            make_df("k string, at int, v string", input_rows), ["k"], ["at"]
        )
        assert values(latest_df) == [("a", 2, None), ("b", 1, "y")]


def test_scan_table_reads_keyed_table_parquet_and_view(spark, keyed, tmp_path):
    keyed.upsert(rows(("a", 1)))
    keyed.upsert(rows(("a", 2)))
    rows(("a", 2)).write.parquet(str(tmp_path / "plain"))
    rows(("a", 2)).createOrReplaceTempView("some_view")
    for source in (keyed.folder.path, str(tmp_path / "plain"), "some_view"):
        assert values(scan_table(spark, source, SCHEMA)) == [("a", 2)]


def test_open_table_restores_persisted_schema(spark, table):
    with pytest.raises(FileNotFoundError):
        open_table(spark, table.folder.path)
    table.create_if_absent()
    assert open_table(spark, table.folder.path).read().columns == ["k", "v"]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch.new_scratch_path(spark, "x")
    second = scratch.new_scratch_path(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "x")

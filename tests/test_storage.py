from types import SimpleNamespace

import pytest

from arpent import scratch
from arpent.session import run_concurrently
from arpent.sources import amendments, filesystem
from arpent.sources.amendments import MergeOnReadDataset
from arpent.sources.partitioned import Dataset
from arpent.sources.tables import create_small_table
from tests.support import list_parquet_files, session_settings, values

SCHEMA = "zone string, id int, label string"


@pytest.fixture
def dataset(store):
    return store.dataset("things", SCHEMA, ["zone"], ["id"])


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_table(spark, records, SCHEMA)


def read_rows(table):
    return values(table.read(), "zone", "id", "label")


def test_partition_values_round_trip_as_strings(dataset, rows):
    zones = ["..", "06", "2A", "6", "9%32", "a/b=c d", None]
    dataset.replace(rows(*[(zone, 1, "x") for zone in zones]))
    assert values(dataset.read(), "zone") == zones
    assert dataset.partitions() == {(zone,) for zone in zones}
    assert values(dataset.read([("06",), (None,)]), "zone") == ["06", None]

    dataset.replace(rows(), scope=dataset.partitions())
    assert dataset.read().isEmpty()


def test_replace_overwrites_only_partitions_in_scope(dataset, rows):
    assert dataset.read().isEmpty()
    dataset.replace(rows(("a", 1, "old"), ("b", 2, "old"), ("c", 3, "old")))
    out_of_scope_files = list_parquet_files(f"{dataset.path}/zone=c")
    dataset.replace(rows(("a", 4, "new")), scope=[("a",), ("b",), ("never stored",)])
    assert read_rows(dataset) == [("a", 4, "new"), ("c", 3, "old")]
    assert list_parquet_files(f"{dataset.path}/zone=c") == out_of_scope_files


def test_file_count_scales_with_partition_size(spark, dataset):
    hot_partition = spark.range(80_000, numPartitions=8).selectExpr(
        "'hot' zone", "int(id) id", "'x' label"
    )
    dataset.replace(hot_partition)
    assert len(list_parquet_files(dataset.path)) == 1
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    ):
        dataset.replace(hot_partition)
    assert len(list_parquet_files(dataset.path)) > 4


def test_amendments_are_merged_on_read_and_compacted_later(dataset, rows):
    table = MergeOnReadDataset.over(dataset, ["zone", "id"])
    table.reset(
        rows(("a", 1, "old"), ("a", None, "old"), ("b", 2, "old"), ("c", 3, "same"))
    )
    initial_files = set(list_parquet_files(dataset.path))

    def make_keys(*pairs):
        return rows(*[(*pair, None) for pair in pairs]).drop("label")

    table.amend(
        rows(("a", None, "z"), ("d", 4, "brief")), withdrawn=make_keys(("b", 2))
    )
    table.amend(
        rows(("a", None, "new"), ("c", 3, "same")),
        withdrawn=make_keys(("d", 4), ("c", 3)),
    )
    expected = [("a", 1, "old"), ("a", None, "new"), ("c", 3, "same")]
    assert read_rows(table) == expected
    assert initial_files <= set(list_parquet_files(dataset.path))

    changes = table.settle()
    assert values(changes, "old.label", "new.label") == [("old", "new"), ("old", None)]
    assert read_rows(dataset) == read_rows(table) == expected
    assert set(list_parquet_files(f"{dataset.path}/zone=c")) <= initial_files
    assert list_parquet_files(f"{dataset.path}/_amendments") == []
    assert table.settle().isEmpty()


def test_compaction_recovers_from_crash_after_partition_delete(
    dataset, rows, monkeypatch
):
    table = MergeOnReadDataset.over(dataset, ["zone", "id"])
    table.reset(rows(("a", 1, "bystander"), ("a", 2, "old")))
    table.amend(rows(("a", 2, "new")))
    original_replace = Dataset.replace

    def delete_partitions_and_fail(self, _df, scope):
        original_replace(self, rows(), scope)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Dataset, "replace", delete_partitions_and_fail)
        table.settle()
    assert read_rows(dataset) == []
    assert read_rows(table) == [("a", 1, "bystander"), ("a", 2, "new")]

    table.settle()
    assert read_rows(dataset) == [("a", 1, "bystander"), ("a", 2, "new")]


def test_replacing_a_partition_supersedes_its_amendments(dataset, rows):
    table = MergeOnReadDataset.over(dataset, ["zone", "id"])
    table.amend(rows(("a", 1, "amended"), ("b", 2, "amended"), ("c", 3, "amended")))
    assert table.partitions() == {("a",), ("b",), ("c",)}
    table.replace(rows(("a", 9, "new")), scope=[("a",), ("b",)])
    assert read_rows(table) == [("a", 9, "new"), ("c", 3, "amended")]


def test_log_is_compacted_only_when_large_relative_to_base(dataset, rows, monkeypatch):
    monkeypatch.setattr(amendments, "MIN_LOG_BYTES", 0)
    table = MergeOnReadDataset.over(dataset, ["zone", "id"])
    table.amend(rows(*[("a", n, f"label {n}") for n in range(2000)]))
    table.settle_if_outgrown()
    table.amend(rows(("a", -1, "small")))
    table.settle_if_outgrown()
    assert (dataset.read().count(), table.read().count()) == (2000, 2001)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_replace_materialized_deletes_previous_files(spark):
    previous = scratch.materialize(spark.range(3))
    replacement = scratch.replace_materialized(previous, previous.filter("id > 0"))
    assert not any(filesystem.exists(spark, path) for path in previous.inputFiles())
    assert values(replacement, "id") == [1, 2]


def test_short_lived_deletes_only_tables_created_in_its_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        assert scoped_df.count() == 3
    assert not any(filesystem.exists(spark, path) for path in scoped_df.inputFiles())
    assert outer_df.count() == 3

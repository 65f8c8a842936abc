"""Tests that stored tables remain consistent when a write is interrupted."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from nameloom.sources.dataset import Dataset, Retention
from nameloom.sources.scratch import collect_bounded, materialize, new_scratch_path
from nameloom.sources.versions import MissingTable, Table
from tests.support.compare import assert_rows_equal

PLAIN_TABLE = Table("plain", "Some numbers.")
APPENDABLE_TABLE = Table("log", partition_by=("part",), appendable=True)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash(*_, **__):
    raise SimulatedCrash


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset(spark, str(tmp_path))


def make_numbers_df(spark, *values):
    return spark.createDataFrame(
        [("a", value) for value in values], "part string, number int"
    )


def test_empty_table_preserves_schema_and_description(spark, dataset):
    dataset.create(PLAIN_TABLE, "part string, number int")
    dataset.replace(APPENDABLE_TABLE, make_numbers_df(spark))
    assert Dataset(spark, dataset.root).tables() == [APPENDABLE_TABLE, PLAIN_TABLE]
    assert dataset.read(APPENDABLE_TABLE).dtypes == [
        ("part", "string"),
        ("number", "int"),
        ("run_no", "int"),
    ]
    assert not dataset.has_rows(PLAIN_TABLE)


def test_create_is_noop_when_table_exists(spark, dataset):
    dataset.replace(PLAIN_TABLE, make_numbers_df(spark, 1))
    dataset.create(PLAIN_TABLE, "other string")
    assert_rows_equal(dataset.read(PLAIN_TABLE), [("a", 1)])


def test_replace_drops_previous_runs_in_dynamic_overwrite_mode(
    spark, dataset, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    dataset.replace(APPENDABLE_TABLE, make_numbers_df(spark, 1))
    dataset.append(APPENDABLE_TABLE, make_numbers_df(spark, 2))
    dataset.replace(APPENDABLE_TABLE, make_numbers_df(spark, 3))
    assert_rows_equal(
        dataset.read(APPENDABLE_TABLE).select("number", "run_no"), [(3, 1)]
    )


def test_failed_replace_preserves_last_committed_version(spark, dataset):
    failing_df = make_numbers_df(spark, 2).union(
        make_numbers_df(spark, 9).where(F.raise_error("out of luck").isNull())
    )
    with pytest.raises(Exception, match="out of luck"):
        dataset.replace(PLAIN_TABLE, failing_df)
    with pytest.raises(MissingTable, match="plain"):
        dataset.read(PLAIN_TABLE)
    dataset.replace(PLAIN_TABLE, make_numbers_df(spark, 1))
    with pytest.raises(Exception, match="out of luck"):
        dataset.replace(PLAIN_TABLE, failing_df)
    assert_rows_equal(Dataset(spark, dataset.root).read(PLAIN_TABLE), [("a", 1)])
    assert_rows_equal(
        dataset.publish(PLAIN_TABLE, make_numbers_df(spark, 3)), [("a", 3)]
    )


def test_reads_use_snapshot_isolation(spark, dataset):
    snapshot_df = Dataset(spark, dataset.root, writer="first").publish(
        PLAIN_TABLE, make_numbers_df(spark, 1)
    )
    Dataset(spark, dataset.root, writer="second").replace(
        PLAIN_TABLE, make_numbers_df(spark, 2)
    )
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert dataset.version(PLAIN_TABLE).published_by == "second"
    folder, _ = dataset.expire(PLAIN_TABLE, Retention(keep=1))
    assert_rows_equal(spark.read.parquet(folder.path), [("a", 1)])


def test_non_table_directory_is_never_overwritten(spark, dataset, tmp_path):
    unrelated_file = tmp_path / PLAIN_TABLE.name / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("mine")
    with pytest.raises(FileExistsError):
        dataset.create(PLAIN_TABLE, "number int")
    with pytest.raises(FileExistsError):
        dataset.replace(PLAIN_TABLE, make_numbers_df(spark, 1))
    assert unrelated_file.read_text() == "mine"


def test_uncommitted_append_is_invisible_and_run_number_is_reused(
    spark, dataset, monkeypatch
):
    dataset.replace(APPENDABLE_TABLE, make_numbers_df(spark, 1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(dataset.folder, "publish_text", crash)
        dataset.append(APPENDABLE_TABLE, make_numbers_df(spark, 2))
    assert_rows_equal(dataset.read(APPENDABLE_TABLE), [("a", 1, 1)])
    dataset.append(APPENDABLE_TABLE, make_numbers_df(spark, 2, 3))
    dataset.append(APPENDABLE_TABLE, make_numbers_df(spark, 9), run_no=2)
    assert_rows_equal(
        dataset.read(APPENDABLE_TABLE), [("a", 1, 1), ("a", 2, 2), ("a", 3, 2)]
    )


def test_runs_are_ordered_numerically(spark, dataset):
    dataset.create(APPENDABLE_TABLE, "part string, number int")
    for run_no in (2, 9, 10, 100, 31):
        dataset.append(APPENDABLE_TABLE, make_numbers_df(spark, run_no), run_no)
    assert_rows_equal(
        dataset.read(APPENDABLE_TABLE).select("number"), [(2,), (9,), (10,), (100,)]
    )


@pytest.mark.parametrize("table", [PLAIN_TABLE, Table("split", partition_by=("part",))])
def test_interrupted_update_leaves_table_unchanged(spark, dataset, monkeypatch, table):
    def add_ten(df):
        return df.withColumn("number", df.number + 10)

    dataset.replace(table, make_numbers_df(spark, 1, 2))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(dataset.folder, "publish_text", crash)
        dataset.update(table, add_ten)
    assert_rows_equal(dataset.read(table), [("a", 1), ("a", 2)])
    dataset.update(table, add_ten)
    assert_rows_equal(dataset.read(table), [("a", 11), ("a", 12)])


def test_retract_rewrites_only_affected_directories_and_clears_notes(spark, dataset):
    dataset.replace(APPENDABLE_TABLE, make_numbers_df(spark, 1, 2))
    dataset.append(
        APPENDABLE_TABLE, make_numbers_df(spark, 3, 4, None), notes={"greatest": 4}
    )
    unaffected_dir, affected_dir = dataset.version(APPENDABLE_TABLE).folders
    dataset.retract(APPENDABLE_TABLE, F.col("number") >= 4)
    version = dataset.version(APPENDABLE_TABLE)
    assert (
        unaffected_dir in version.folders
        and affected_dir not in version.folders
        and not version.notes
    )
    assert_rows_equal(
        dataset.read(APPENDABLE_TABLE).select("number", "run_no"),
        [(1, 1), (2, 1), (3, 2), (None, 2)],
    )
    dataset.retract(APPENDABLE_TABLE, F.col("number") >= 4)
    assert dataset.version(APPENDABLE_TABLE) == version


def test_compaction_preserves_merged_rows_in_fewer_directories(
    spark, dataset, monkeypatch
):
    monkeypatch.setattr("nameloom.sources.dataset._COMPACTED_TOGETHER", 2)
    totals = Table(
        "totals",
        appendable=True,
        merge_by=("part",),
        merge_with=("sum(number) AS number",),
    )
    dataset.create(totals, "part string, number bigint")
    for number in range(1, 6):
        dataset.append(totals, spark.sql(f"SELECT 'a' AS part, {number} AS number"))
        dataset.compact(totals)
    assert_rows_equal(dataset.read(totals), [("a", 15)])
    assert len(dataset.version(totals).folders) == 2 and dataset.last_run(totals) == 5
    assert dataset.stored_rows(totals).count() == 5 + 2 + 1


def test_intermediate_results_use_shared_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(make_numbers_df(spark, 1)).inputFiles()
    )
    assert Dataset(spark).root.startswith(checkpoint_dir)


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=fake_sc), "step")


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 2 numbers"):
        collect_bounded(make_numbers_df(spark, 1, 2, 3), "numbers", limit=2)


def test_tables_and_staged_data_use_zstd_unless_codec_is_configured(
    spark, dataset, configure
):
    def write_and_get_codecs():
        stored_dfs = (
            dataset.publish(PLAIN_TABLE, make_numbers_df(spark, 1).coalesce(1)),
            dataset.stage(make_numbers_df(spark, 1).coalesce(1)),
        )
        footers = (
            pq.read_metadata(path) for df in stored_dfs for path in df.inputFiles()
        )
        return {footer.row_group(0).column(0).compression for footer in footers}

    configure({"spark.sql.parquet.compression.codec": "snappy"})
    assert write_and_get_codecs() == {"SNAPPY"}
    spark.conf.unset("spark.sql.parquet.compression.codec")
    assert write_and_get_codecs() == {"ZSTD"}

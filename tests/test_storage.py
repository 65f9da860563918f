"""Stored tables: shared partitions, switches between versions and removal of replaced files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from regionpanel import storage


def years(spark, first, last, mark):
    return spark.range(first, last).select(F.col("id").cast("int").alias("year"), F.lit(mark).alias("mark"))


def files_of(table):
    return {os.path.join(folder, name) for folder, _, names in os.walk(table) for name in names if name.endswith(".parquet")}


@pytest.fixture()
def table():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"


def marks(df):
    return sorted((r.year is not None, r.year or 0, r.mark) for r in df.collect())


def test_a_change_of_one_partition_writes_only_that_one(spark, table):
    storage.replace_table(years(spark, 2010, 2020, "old"), table, "year")
    before, reader = files_of(table), storage.read_table(spark, table)
    storage.replace_table(years(spark, 2015, 2016, "new"), table, "year", touched=[2015])
    added = files_of(table) - before
    assert len(added) == 1 and "year=2015" in added.pop()
    now = storage.read_table(spark, table)
    assert marks(now) == [(True, y, "new" if y == 2015 else "old") for y in range(2010, 2020)]
    assert now.columns == ["year", "mark"] and now.schema["year"].dataType.simpleString() == "int"
    # A reader of the version before still sees all of it.
    assert marks(reader) == [(True, y, "old") for y in range(2010, 2020)]


def test_touched_partitions_can_end_empty_or_null(spark, table):
    rows = years(spark, 2010, 2013, "old").unionByName(spark.createDataFrame([(None, "old")], "year int, mark string"))
    storage.replace_table(rows, table, "year")
    storage.replace_table(years(spark, 0, 0, "new"), table, "year", touched=[2010, None])
    assert marks(storage.read_table(spark, table)) == [(True, 2011, "old"), (True, 2012, "old")]
    with pytest.raises(ValueError, match="year=2012"):
        storage.replace_table(years(spark, 2011, 2013, "new"), table, "year", touched=[2011])
    assert marks(storage.read_table(spark, table)) == [(True, 2011, "old"), (True, 2012, "old")]
    storage.replace_table(years(spark, 0, 0, "new"), table, "year")
    assert storage.read_table(spark, table).collect() == []


def test_a_version_made_from_an_outdated_one_is_refused(spark, table):
    storage.replace_table(years(spark, 2010, 2012, "old"), table, "year")
    late = storage.write_version(years(spark, 2010, 2011, "late"), table, "year", touched=[2010])
    storage.replace_table(years(spark, 2011, 2012, "new"), table, "year", touched=[2011])
    with pytest.raises(RuntimeError, match="could not switch"):
        storage.commit_version(spark, table, late)
    assert marks(storage.read_table(spark, table)) == [(True, 2010, "old"), (True, 2011, "new")]


def test_storage_stays_bounded_and_young_versions_stay(spark, table):
    for k in range(5):
        storage.replace_table(years(spark, 2010, 2013, str(k)), table, "year", touched=None if k == 0 else [2010, 2011, 2012])
    assert len(files_of(table)) == 15 and storage.remove_replaced(spark, table) == 0
    assert len(storage.unused_folders(spark, table)) == 12
    assert storage.remove_replaced(spark, table, reader_seconds=0) == 12
    assert len(files_of(table)) == 3 and storage.unused_folders(spark, table) == []
    assert marks(storage.read_table(spark, table)) == [(True, y, "4") for y in range(2010, 2013)]


def test_files_of_earlier_runs_are_listed_not_removed(spark, table, monkeypatch):
    storage.replace_table(spark.range(3), table)
    monkeypatch.setattr(storage, "_written", {})
    storage.replace_table(spark.range(4), table)
    assert storage.remove_replaced(spark, table, reader_seconds=0) == 0
    assert len(storage.unused_folders(spark, table)) == 1 and storage.read_table(spark, table).count() == 4


def test_year_filters_read_one_folder(spark, table):
    storage.replace_table(years(spark, 2010, 2015, "old"), table, "year")
    storage.replace_table(years(spark, 2012, 2013, "new"), table, "year", touched=[2012])
    chosen = storage.read_table(spark, table).where("year = 2012")
    assert len(chosen.inputFiles()) == 5
    assert "PartitionFilters: [isnotnull(year" in chosen._jdf.queryExecution().toString()
    assert marks(chosen) == [(True, 2012, "new")]

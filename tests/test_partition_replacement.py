"""Replacing single partitions: other partitions keep their files, and a stop loses nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.sources import lake
from orderlake.sources.lake import overwrite_table, read_table, replace_partitions

SCHEMA = "id int, month string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def files(spark, path):
    found = read_table(spark, path).select("month", F.col("_metadata.file_path").alias("file")).distinct().collect()
    return {r.month: r.file for r in found}


def table(spark, values):
    return spark.createDataFrame(values, SCHEMA)


@pytest.fixture()
def path(spark, workdir):
    overwrite_table(table(spark, [(1, "2018-01"), (2, "2018-02"), (3, None), (4, "a/b=c")]), f"{workdir}/t", "month")
    return f"{workdir}/t"


def test_other_partitions_keep_their_files(spark, path):
    before = files(spark, path)
    replace_partitions(table(spark, [(5, "2018-02"), (6, "2018-03")]), path, "month", table(spark, [(0, "2018-02"), (0, "2018-03")]))
    after = files(spark, path)
    assert rows(read_table(spark, path)) == [(1, "2018-01"), (3, None), (4, "a/b=c"), (5, "2018-02"), (6, "2018-03")]
    assert {month for month in after if after[month] != before.get(month)} == {"2018-02", "2018-03"}
    replace_partitions(table(spark, [(7, None)]), path, "month", table(spark, [(0, None), (0, "a/b=c"), (0, "2018-03")]))
    assert rows(read_table(spark, path)) == [(1, "2018-01"), (5, "2018-02"), (7, None)]
    assert rows(read_table(spark, path).where("month = '2018-01'")) == [(1, "2018-01")]


def test_rows_may_come_from_the_table(spark, path):
    grown = read_table(spark, path).where("month = '2018-01'").selectExpr("id + 10 AS id", "month")
    replace_partitions(grown, path, "month", table(spark, [(0, "2018-01")]))
    assert (11, "2018-01") in rows(read_table(spark, path)) and len(rows(read_table(spark, path))) == 4
    overwrite_table(read_table(spark, path).where("id = 11"), path, "month")
    assert rows(read_table(spark, path)) == [(11, "2018-01")]


def test_no_partition_left(spark, path):
    everything = read_table(spark, path)
    replace_partitions(everything.limit(0), path, "month", everything)
    assert rows(read_table(spark, path)) == [] and read_table(spark, path).columns == ["id", "month"]


@pytest.mark.parametrize("step", ["rows", "list"])
def test_a_stop_leaves_the_table_as_it_was(spark, path, monkeypatch, step):
    before = rows(read_table(spark, path))
    new = table(spark, [(9, "2018-01")])

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as stopped, pytest.raises(Exception, match="stopped"):
        if step == "list":
            stopped.setattr(lake, "_write_whole", stop)
        failing = new.withColumn("id", F.raise_error(F.lit("stopped")).cast("int")) if step == "rows" else new
        replace_partitions(failing, path, "month", new)
    assert rows(read_table(spark, path)) == before
    replace_partitions(new, path, "month", new)
    assert rows(read_table(spark, path)) == sorted([r for r in before if r[1] != "2018-01"] + [(9, "2018-01")], key=str)

"""Upserts that rewrite only touched parts, columns kept with a table, headers and column profiles."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from orderlake.operators.profiles import column_profile
from orderlake.sources.lake import KEY_PART, SchemaConflictError, append_table, overwrite_table, read_table, upsert_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_small_upsert_leaves_most_files_as_they_are(spark, workdir):
    path = f"{workdir}/t"
    table = spark.range(2000).select("id", F.lit("old").alias("v"))
    upsert_table(spark, table, path, ["id"], parts=20)
    before = set(read_table(spark, path).inputFiles())
    batch = spark.createDataFrame([(5, "new"), (5000, None)], "id long, v string")
    assert upsert_table(spark, batch, path, ["id"]) == "merged"
    found = read_table(spark, path)
    assert found.columns == ["id", "v"]
    assert len(before - set(found.inputFiles())) <= 2 and len(before) == 20
    assert found.count() == 2001
    assert rows(found.where("v IS NULL OR v = 'new'")) == [(5, "new"), (5000, None)]
    upsert_table(spark, batch.where("false"), path, ["id"])
    assert read_table(spark, path).count() == 2001


def test_an_upsert_lays_out_a_table_that_was_stored_whole(spark, workdir):
    path = f"{workdir}/t"
    overwrite_table(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), path)
    for _ in range(2):
        upsert_table(spark, spark.createDataFrame([(2, "c")], "id long, v string"), path, ["id"])
        assert rows(read_table(spark, path)) == [(1, "a"), (2, "c")]
    assert glob.glob(f"{path}/*/*/{KEY_PART}=*")


def test_an_append_opens_no_earlier_file_and_refuses_a_changed_type(spark, workdir):
    path = f"{workdir}/t"
    append_table(spark, spark.createDataFrame([(1,)], "a int"), path)
    append_table(spark, spark.createDataFrame([(2, "x")], "a int, b string"), path)
    for file in glob.glob(f"{path}/*.parquet"):
        with open(file, "wb") as stream:
            stream.write(b"unreadable")
    for crc in glob.glob(f"{path}/.*.parquet.crc"):
        with open(crc, "wb") as stream:
            stream.write(b"")
    append_table(spark, spark.createDataFrame([(True,)], "c boolean"), path)
    for wrong in ("a string", "b int", "c string"):
        with pytest.raises(SchemaConflictError, match=wrong[0]):
            append_table(spark, spark.createDataFrame([], wrong), path)


def test_column_profile_counts_values(spark):
    table = spark.createDataFrame([("40", 1.5), ("40.0", 1.5), ("", None), (None, 2.0), ("40", None)], "t string, `n.x` double")
    assert rows(column_profile(table)) == [("n.x", 3, 2), ("t", 3, 2)]
    assert rows(column_profile(table.where("false"), "t")) == [("n.x", 0, 0)]

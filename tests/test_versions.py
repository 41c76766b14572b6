"""Replacing tables and partitions by version: failed loads leave the old rows readable."""

import pytest
from pyspark.sql import functions as F

from cabwork.sinks import versions
from cabwork.sinks.writers import replace_table, table_files

DDL = "x long, year int, month int"


def breaking(df):
    """``df`` with a row that fails while it is written, after others."""
    return df.withColumn("x", F.when(F.col("x") == 7, F.raise_error(F.lit("broken on purpose"))).otherwise(F.col("x")))


def test_table_keeps_old_rows_when_a_load_breaks(spark):
    name = "versions.plain"
    replace_table(spark.range(5).toDF("x"), name)
    with pytest.raises(Exception, match="broken on purpose"):
        replace_table(breaking(spark.range(10).toDF("x")), name)
    assert spark.table(name).count() == 5
    replace_table(spark.table(name).where("x < 2").withColumn("y", F.lit(1)), name)
    assert sorted(map(tuple, spark.table(name).collect())) == [(0, 1), (1, 1)]
    assert spark.read.parquet(table_files(spark, name)).count() == 2


def test_partitioned_table_is_replaced_whole(spark):
    for n in (6, 3):
        replace_table(spark.range(n).select("id", (F.col("id") % 3).alias("part")), "versions.parts", ["part"])
        assert spark.table("versions.parts").count() == n
    assert spark.table("versions.parts").where("part = 1").count() == 1


def test_partitions_switch_together(spark, tmp_path):
    root = str(tmp_path / "lake")
    rows = lambda *r: spark.createDataFrame(list(r), DDL)
    read = lambda: sorted(map(tuple, versions.read_partitions(spark, root, DDL).collect()))
    keys = ["year", "month"]
    assert read() == []
    versions.replace_partitions(rows((1, 2020, 1), (1, 2020, 1), (2, 2020, 2)), root, keys)
    with pytest.raises(Exception, match="broken on purpose"):
        versions.replace_partitions(breaking(rows((6, 2020, 1), (7, 2020, 2))), root, keys)
    assert read() == [(1, 2020, 1), (1, 2020, 1), (2, 2020, 2)]
    versions.replace_partitions(rows((3, 2020, 3)), root, keys, replaced=rows((0, 2020, 1)))
    assert read() == [(2, 2020, 2), (3, 2020, 3)]
    versions.replace_partitions(rows(), root, keys)
    assert read() == [(2, 2020, 2), (3, 2020, 3)]

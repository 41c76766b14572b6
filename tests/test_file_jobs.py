"""Folders of CSV files, compaction and the revenue summary; all trips and files are made up for these tests."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cabwork.plans.compaction import MONTH, compact_months
from cabwork.plans.revenue import refresh_revenue
from cabwork.plans.source_files import trips_from_files
from cabwork.schemas import GREEN_COLUMNS, names
from cabwork.sinks.versions import current_folders, read_partitions, replace_partitions
from cabwork.sources import csv_files

GREEN = names(GREEN_COLUMNS)


def green_line(columns, **values):
    values = {"lpep_pickup_datetime": "2020-01-05 10:00:00", "lpep_dropoff_datetime": "2020-01-05 10:20:00", **values}
    return ",".join(str(values.get(c, "")) for c in columns)


def test_column_order_and_quoted_headers_change_nothing(spark, tmp_path):
    trips = [{"PULocationID": k, "DOLocationID": k + 1} for k in range(3)]
    feeds = []
    for name, columns, quote in (("a", GREEN, ""), ("b", GREEN[::-1], '"')):
        folder = tmp_path / name / "landing/green"
        folder.mkdir(parents=True)
        lines = [",".join(f"{quote}{c}{quote}" for c in columns), *[green_line(columns, **t) for t in trips], "too,short",
                 green_line(columns, PULocationID=9)]
        (folder / "green_tripdata_2020-01.csv").write_text("\n".join(lines))
        (folder / "green_tripdata_2020-02.txt").write_text("refused")
        feeds.append(sorted(map(tuple, trips_from_files(spark, str(tmp_path / name), str(tmp_path / f"out-{name}")).collect())))
        bad = spark.read.parquet(str(tmp_path / f"out-{name}/quarantine")).collect()
        assert sorted((r.line_no or 0, r.reason) for r in bad) == [(0, "not_csv"), (5, "field_count")]
    assert feeds[0] == feeds[1]
    assert [(r[2], r[5], r[6]) for r in feeds[0]] == [(0, 0, 1), (1, 1, 2), (2, 2, 3), (4, 9, None)]


def test_csv_readers_map_each_file_by_its_own_header(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a,b\n1,x\n2,NA\n")
    (tmp_path / "y.csv").write_text('"b","a"\r\n"y, ""z""",3\r\n\r\n')
    (tmp_path / "empty.csv").write_text("")
    want = [(1, "x"), (2, None), (3, 'y, "z"')]
    assert sorted(map(tuple, csv_files.read_csv_typed(spark, str(tmp_path), [("a", "bigint"), ("b", "string")]).collect())) == want
    inferred = csv_files.read_csv_infer(spark, str(tmp_path))
    assert dict(inferred.dtypes) == {"a": "bigint", "b": "string"}
    assert sorted(map(tuple, inferred.select("a", "b").collect())) == want
    (tmp_path / "z.csv").write_text("a\n4\n")
    with pytest.raises(ValueError, match="b"):
        csv_files.read_csv_typed(spark, str(tmp_path), [("a", "bigint"), ("b", "string")])


def test_compaction_keeps_every_row_and_rests_when_done(spark, tmp_path):
    root, ddl = str(tmp_path / "lake"), "x long, year int, month int"
    rows = spark.range(90).select((F.col("id") % 40).alias("x"), F.lit(2020).alias("year"), (F.col("id") % 3).cast("int").alias("month"))
    replace_partitions(rows.where("month < 2").coalesce(1), root, MONTH, max_records_per_file=7)
    replace_partitions(rows.where("month = 2").coalesce(1), root, MONTH)
    before = read_partitions(spark, root, ddl)  # a reader that started before the merge
    want, alone = sorted(map(tuple, before.collect())), current_folders(spark, root)["year=2020/month=2"]
    got = {r.month: (r.files_before, r.files_after) for r in compact_months(spark, root, ddl).collect()}
    assert got == {0: (5, 1), 1: (5, 1), 2: (1, 1)}
    assert sorted(map(tuple, read_partitions(spark, root, ddl).collect())) == want == sorted(map(tuple, before.collect()))
    folders = current_folders(spark, root)
    assert folders["year=2020/month=2"] == alone
    compact_months(spark, root, ddl)
    assert current_folders(spark, root) == folders


def test_revenue_follows_every_load(spark, tmp_path):
    root = str(tmp_path / "revenue")

    def load(**files):
        rows = [(f"landing/green/green_tripdata_2020-0{name[1]}.{name}.csv", n, line) for name, trips in files.items()
                for n, line in enumerate([",".join(GREEN), *[green_line(GREEN, PULocationID=z, total_amount=t) for z, t in trips]], 1)]
        out = refresh_revenue(spark.createDataFrame(rows, "file_path string, line_no long, line string"), root)
        return {(r.month, r.PULocationID): (r.trips, r.total_amount) for r in out.collect()}

    assert load(m1a=[(7, "1.10"), (7, "2.20"), ("", "")], m2a=[(8, "5")]) == {
        (1, 7): (2, Decimal("3.3")), (1, None): (1, None), (2, 8): (1, Decimal(5))}
    february = current_folders(spark, root)["service=green/year=2020/month=2"]
    assert load(m1b=[(7, "1")]) == {(1, 7): (3, Decimal("4.3")), (1, None): (1, None), (2, 8): (1, Decimal(5))}
    assert load(m1a=[(9, "4")]) == {(1, 7): (1, Decimal(1)), (1, 9): (1, Decimal(4)), (2, 8): (1, Decimal(5))}
    assert current_folders(spark, root)["service=green/year=2020/month=2"] == february
    assert load(m2a=[]) == {(1, 7): (1, Decimal(1)), (1, 9): (1, Decimal(4))}

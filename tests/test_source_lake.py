"""Fetching, numbering, converting and publishing real files; all trips are made up for these tests."""

import datetime as dt

from cabwork.plans.source_lake import source_to_lake
from cabwork.sources.csv_files import numbered_lines

HEAD = "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"


def trip(day, base="B00001"):
    return f"{base},2020-0{day} 10:00:00,2020-0{day} 10:30:00,1,2,,{base}"


def test_line_numbers_of_split_files(spark, tmp_path):
    (tmp_path / "in" / "a+b").mkdir(parents=True)
    want = {("a+b/x y.csv", k + 1, f"line {k} " + "é" * (k % 50)) for k in range(3000)} | {("z.csv", 1, "one"), ("z.csv", 2, ""), ("z.csv", 3, "three")}
    (tmp_path / "in" / "a+b" / "x y.csv").write_text("".join(r[2] + "\n" for r in sorted(want, key=lambda r: r[1]) if "x y" in r[0]))
    (tmp_path / "in" / "z.csv").write_text("one\n\nthree")
    (tmp_path / "in" / "empty.csv").write_text("")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = numbered_lines(spark, str(tmp_path / "in"))
        got = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_load_reruns_and_failures(spark, tmp_path):
    source, root = tmp_path / "source", str(tmp_path / "out")
    source.mkdir()
    files = {"fhv_tripdata_2020-01.p0.csv": [HEAD, trip("1-02"), trip("1-01"), trip("1-01"), "too,short"],
             "fhv_tripdata_2020-01.p1.csv": [HEAD, trip("1-05")], "fhv_tripdata_2020-02.p0.csv": [HEAD, trip("2-01")],
             "fhv_tripdata_2020-03.p0.txt": [HEAD, trip("3-01")]}
    for name, lines in files.items():
        (source / name).write_text("\n".join(lines) + "\n")
    listed = [(f"file://{source}/{n}", f"landing/fhv/2020/{n}") for n in [*files, "fhv_tripdata_2020-04.p0.csv"]]

    def load(rows):
        got = source_to_lake(spark.createDataFrame(rows, "url string, dest_path string"), root).collect()
        return {(r.service, r.month): (r.files, r.rows, r.bad_lines, r.first_pickup, r.last_pickup) for r in got}

    def stored():
        lake = spark.read.parquet(f"{root}/lake/fhv")
        return {r.month: r["count"] for r in lake.groupBy("month").count().collect()}

    want = {("fhv", 1): (2, 4, 1, dt.datetime(2020, 1, 1, 10), dt.datetime(2020, 1, 5, 10)),
            ("fhv", 2): (1, 1, 0, dt.datetime(2020, 2, 1, 10), dt.datetime(2020, 2, 1, 10))}
    assert load([*listed, listed[0]]) == want == load(listed)
    failed = spark.read.parquet(f"{root}/fetch_log").where("error is not null").collect()
    assert [r.dest_path for r in failed] == ["landing/fhv/2020/fhv_tripdata_2020-04.p0.csv"]
    (source / "fhv_tripdata_2020-02.p0.csv").write_text(HEAD + "\nbad\n")
    assert load(listed[2:3]) == {("fhv", 2): (1, 0, 1, None, None)}
    assert stored() == {1: 4}

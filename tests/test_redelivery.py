"""Files that are landed again; all trips are made up for these tests."""

from cabwork.plans.ingest import csv_to_parquet
from cabwork.schemas import YELLOW_COLUMNS, names


def test_file_landed_again_without_good_line_becomes_empty(spark, tmp_path):
    header, row = ",".join(names(YELLOW_COLUMNS)), "," * (len(YELLOW_COLUMNS) - 1)
    first, second = (f"landing/yellow/2020/yellow_tripdata_2020-0{m}.p0.csv" for m in (1, 2))

    def convert(*files):
        lines = [(path, k + 1, text) for path, texts in files for k, text in enumerate([header, *texts])]
        csv_to_parquet(spark.createDataFrame(lines, "file_path string, line_no bigint, line string"),
                       str(tmp_path / "out"), str(tmp_path / "bad")).count()
        return {r.source_file: r["count"] for r in spark.read.parquet(str(tmp_path / "out")).groupBy("source_file").count().collect()}

    assert convert((first, [row, row]), (second, [row])) == {first: 2, second: 1}
    assert convert((first, ["bad"])) == {second: 1}
    assert convert((second, [])) == {}

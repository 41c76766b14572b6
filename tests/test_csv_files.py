"""CSV file readers over files written from the landed lines, against the line parser."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.plans import ingest
from cabwork.schemas import GREEN_COLUMNS, YELLOW_COLUMNS, names
from cabwork.sources import csv_files, landed


@pytest.fixture(scope="module")
def yellow_csv(spark, tables_dir, scratch):
    """The first accepted yellow landed file written out as a CSV file."""
    lines = tables.landed_lines(spark, tables_dir)
    path = ingest.first_accepted_file(lines)
    out = os.path.join(scratch, f"csv-{uuid.uuid4().hex}")
    one = lines.where(F.col("file_path") == path).orderBy("line_no")
    os.makedirs(out)
    with open(os.path.join(out, "trips.csv"), "w", encoding="utf-8", newline="") as fh:
        for r in one.collect():
            fh.write(r.line.rstrip("\r") + "\n")
    return path, out


def test_typed_read_matches_line_parse(spark, tables_dir, yellow_csv):
    path, folder = yellow_csv
    lines = tables.landed_lines(spark, tables_dir).where(F.col("file_path") == path)
    parsed = landed.parse_service(lines, "yellow", check_month=False)
    want = landed.good_rows(parsed).select(*names(YELLOW_COLUMNS))
    got = csv_files.read_csv_typed(spark, folder, YELLOW_COLUMNS, on_bad="null")
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    good = sorted((tuple(r) for r in got.where("_bad_column IS NULL").drop("_bad_column").collect()), key=key)
    expected = sorted((tuple(r) for r in want.collect()), key=key)
    # the reader pads or cuts lines with a wrong field count, so such lines may come out
    # as extra rows; every line the line parser accepts must come out identically
    remaining = list(good)
    for row in expected:
        assert row in remaining
        remaining.remove(row)
    short_or_long = landed.bad_lines(parsed).where("reason = 'field_count'").count()
    assert len(remaining) <= short_or_long


def test_typed_read_fails_on_bad_value(spark, yellow_csv):
    _, folder = yellow_csv
    with pytest.raises(Exception):
        csv_files.read_csv_typed(spark, folder, YELLOW_COLUMNS).write.format("noop").mode("overwrite").save()


def test_missing_header_column_is_refused(spark, yellow_csv):
    _, folder = yellow_csv
    with pytest.raises(ValueError):
        csv_files.read_csv_typed(spark, folder, GREEN_COLUMNS)


def test_inference_types(spark, scratch):
    folder = os.path.join(scratch, f"infer-{uuid.uuid4().hex}")
    os.makedirs(folder)
    # a made-up file for the test: integers, decimals, times, text, null tokens
    with open(os.path.join(folder, "x.csv"), "w") as fh:
        fh.write("a,b,c,d,e\n1,1.5,2021-01-01 00:00:00,x,NA\n2,N/A,2021-01-02 10:00:00,\"y, z\",\n")
    df = csv_files.read_csv_infer(spark, folder)
    assert csv_files.infer_types(csv_files.read_csv_text(spark, folder)) == [
        ("a", "bigint"), ("b", "double"), ("c", "timestamp_ntz"), ("d", "string"), ("e", "string")]
    rows = [tuple(r) for r in df.collect()]
    assert rows[1][1] is None and rows[1][3] == "y, z" and rows[0][4] is None
    assert "a BIGINT" in csv_files.schema_ddl(df)

"""Landed-file parsing and loading jobs, checked against a plain-Python parser."""

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest

from cabwork import tables
from cabwork.plans import ingest
from cabwork.schemas import FHV_COLUMNS, YELLOW_COLUMNS, names
from cabwork.sources import landed

import plain_parser as ref


@pytest.fixture(scope="module")
def raw(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "landed_lines.parquet")).to_pylist()
    return ref.files([(r["file_path"], r["line_no"], r["line"]) for r in t])


def _eq(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


def test_quarantine_matches_plain_parser(spark, tables_dir, raw):
    got = sorted((r.file_path, r.line_no or 0, r.reason, r.column or "")
                 for r in ingest.landed_file_quarantine_job(spark, tables_dir).collect())
    want = []
    for path, lines in raw.items():
        why = ref.refusal(path, lines)
        if why:
            want.append((path, 0, why, ""))
            continue
        for no, reason, col, _ in ref.parse_file(path, lines):
            if reason:
                want.append((path, no, reason, col or ""))
    assert got == sorted(want)


def test_csv_to_parquet_rows_match_plain_parser(spark, tables_dir, raw, scratch):
    root = os.path.join(scratch, "csv_to_parquet")
    out = ingest.csv_to_parquet_job(spark, tables_dir, out_root=root)
    assert out.columns == names(YELLOW_COLUMNS) + ["source_file", "source_line"]
    got = {(r.source_file, r.source_line): r for r in out.collect()}
    want = {}
    for path, lines in raw.items():
        if not path.startswith("landing/yellow/") or ref.refusal(path, lines, check_month=False):
            continue
        for no, reason, _, values in ref.parse_file(path, lines):
            if reason is None:
                want[(path, no)] = values
    assert set(got) == set(want)
    for key, values in want.items():
        row = got[key]
        for c in names(YELLOW_COLUMNS):
            assert _eq(row[c], values[c]), (key, c, row[c], values[c])
    again = ingest.csv_to_parquet_job(spark, tables_dir, out_root=root)
    assert again.count() == len(want)
    quarantine = spark.read.parquet(os.path.join(root, "quarantine", "csv_to_parquet"))
    assert quarantine.where("line_no IS NULL").count() >= 1


def test_inventory_matches_plain_parser(spark, tables_dir, raw):
    got = {r.file_path: tuple(r)[1:] for r in ingest.landed_file_inventory_job(spark, tables_dir).collect()}
    want = {}
    for path, lines in raw.items():
        y, m = ref.year_month(path)
        why = ref.refusal(path, lines)
        data = sum(1 for no, _ in lines if no > 1)
        good = bad = 0
        if not why:
            parsed = ref.parse_file(path, lines)
            good = sum(1 for p in parsed if p[1] is None)
            bad = len(parsed) - good
        want[path] = (ref.service_of(path), y, m, why is None, data, good, bad)
    assert got == want


def test_late_rows_match_plain_parser(spark, tables_dir, raw):
    got = {r.file_path: tuple(r)[1:] for r in ingest.late_rows_by_file_job(spark, tables_dir).collect()}
    pick = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}
    want = {}
    for path, lines in raw.items():
        svc = ref.service_of(path)
        if svc not in pick or ref.refusal(path, lines):
            continue
        y, m = ref.year_month(path)
        start = dt.datetime(y, m, 1)
        stop = dt.datetime(y + (m == 12), m % 12 + 1, 1)
        good = [v for _, r, _, v in ref.parse_file(path, lines) if r is None]
        if good:
            ts = [v[pick[svc]] for v in good]
            want[path] = (y, m, len(good), sum(1 for t in ts if t is not None and t < start),
                          sum(1 for t in ts if t is not None and t >= stop))
    assert got == want


def test_schema_inference_matches_plain_parser(spark, tables_dir, raw):
    got = {(r.service, r.column_name): (r.inferred_type, r.nullable)
           for r in ingest.schema_infer_ddl_job(spark, tables_dir).collect()}
    texts = {}
    for path, lines in raw.items():
        svc = ref.service_of(path)
        if svc not in ("yellow", "green", "fhv") or ref.refusal(path, lines, check_month=False):
            continue
        header = [ref.unquote(f) for f in ref.split(ref.strip_cr(dict(lines)[1]))]
        for c in header:
            texts.setdefault((svc, c), [])
        for no, line in lines:
            fields = ref.split(ref.strip_cr(line))
            if no == 1 or len(fields) != len(header):
                continue
            for c, f in zip(header, fields):
                t = ref.unquote(f)
                texts[(svc, c)].append(None if t in ref.NULLS else t)
    want = {}
    for key, vals in texts.items():
        present = [v for v in vals if v is not None]
        if not present:
            kind = "string"
        elif all(ref.INT.fullmatch(v) for v in present):
            kind = "bigint"
        elif all(ref.DEC.fullmatch(v) for v in present):
            kind = "double"
        elif all(ref.parse(v, "timestamp_ntz")[0] for v in present):
            kind = "timestamp_ntz"
        else:
            kind = "string"
        want[key] = (kind, any(v is None for v in vals))
    assert got == want


def test_fhv_lake_backfill_and_rerun(spark, tables_dir, raw, scratch):
    root = os.path.join(scratch, "fhv_lake")
    out = ingest.fhv_lake_backfill_job(spark, tables_dir, out_root=root)
    assert out.columns == names(FHV_COLUMNS) + ["year", "month"]
    want = []
    for path, lines in raw.items():
        if not path.startswith("landing/fhv/") or ref.refusal(path, lines):
            continue
        y, m = ref.year_month(path)
        if y == 2019:
            want += [(path, no) for no, r, _, _ in ref.parse_file(path, lines) if r is None]
    n = out.count()
    assert n == len(want)
    assert ingest.fhv_lake_backfill_job(spark, tables_dir, out_root=root).count() == n


def test_lake_backfill_keeps_other_months(spark, tables_dir, scratch):
    root = os.path.join(scratch, "yellow_lake")
    full = ingest.lake_backfill_job(spark, tables_dir, out_root=root)
    total = full.count()
    months = sorted({(r.year, r.month) for r in full.select("year", "month").distinct().collect()})
    y, m = months[0]
    in_month = full.where(f"year = {y} AND month = {m}").count()
    stray = full.where("month(tpep_pickup_datetime) <> month").count()
    one = ingest.lake_backfill_job(spark, tables_dir, first=f"{y}-{m:02d}", last=f"{y}-{m:02d}",
                                   out_root=root)
    assert one.count() == in_month
    again = ingest.lake_backfill_job(spark, tables_dir, out_root=root)
    assert again.count() == total
    # the file month, not the pickup month, decides the partition
    assert stray > 0


def test_load_month_table_replaces(spark, tables_dir, raw):
    lines = tables.landed_lines(spark, tables_dir)
    month = sorted(p.split("_tripdata_")[1][:7] for p in raw if p.startswith("landing/yellow/")
                   and p.endswith(".csv") and not ref.refusal(p, raw[p]))[0]
    a = ingest.load_month_table(lines, month).count()
    b = ingest.load_month_table(lines, month).count()
    assert a == b > 0
    empty = ingest.load_month_table(lines, "1999-01")
    assert empty.count() == 0 and empty.columns == names(YELLOW_COLUMNS)


def test_load_trips_and_zones(spark, tables_dir, raw):
    out = ingest.load_trips_and_zones_job(spark, tables_dir)
    path = min(p for p in raw if p.startswith("landing/yellow/") and not ref.refusal(p, raw[p], False))
    good = [no for no, r, _, _ in ref.parse_file(path, raw[path]) if r is None]
    assert sorted(r["index"] for r in out.select("index").collect()) == [no - 2 for no in good]
    zones = spark.table("zones")
    assert zones.count() > 0 and zones.columns == ["LocationID", "Borough", "Zone", "service_zone"]


def test_zone_snapshot_and_diff(spark, tables_dir, raw, scratch):
    snaps = sorted(p for p in raw if p.startswith("landing/zones/"))
    newest, older = snaps[-1], snaps[-2]

    def rows(path):
        out = {}
        for no, r, _, v in ref.parse_file(path, raw[path]):
            out[v["LocationID"]] = (v["Borough"], v["Zone"], v["service_zone"])
        return out

    new, old = rows(newest), rows(older)
    got = {r.LocationID: (r.Borough, r.Zone, r.service_zone)
           for r in ingest.zone_snapshot_job(spark, tables_dir, out_root=scratch).collect()}
    assert got == new
    diff = {r.LocationID: (r.change, r.old_zone, r.new_zone)
            for r in ingest.zone_snapshot_diff_job(spark, tables_dir).collect()}
    want = {}
    for k in set(new) | set(old):
        if k not in old:
            want[k] = ("added", None, new[k][1])
        elif k not in new:
            want[k] = ("removed", old[k][1], None)
        elif new[k] != old[k]:
            want[k] = ("changed", old[k][1], new[k][1])
    assert diff == want


def test_backfill_manifest(spark, tables_dir, raw):
    got = {(r.service, r.year, r.month): (r.file_name, r.table_name, r.lake_path, r.pieces)
           for r in ingest.backfill_manifest_job(spark, tables_dir).collect()}
    assert len(got) == 3 * 31
    for (svc, y, m), (fname, tname, lake, pieces) in got.items():
        ym = f"{y}-{m:02d}"
        assert fname == f"{svc}_tripdata_{ym}.csv"
        assert tname == f"{svc}_taxi_trip_{y}_{m:02d}"
        assert lake == f"raw/{svc}_tripdata/{y}/"
        n = sum(1 for p in raw if p.startswith(f"landing/{svc}/") and p.endswith(".csv")
                and f"_{ym}." in p.rsplit("/", 1)[-1])
        assert pieces == n


def test_external_table_csv(spark, tables_dir, raw):
    out = ingest.external_table_csv_job(spark, tables_dir)
    assert out.columns == names(FHV_COLUMNS)
    want = []
    for path, lines in raw.items():
        if not (path.startswith("landing/fhv/") and "/fhv_tripdata_2019" in path):
            continue
        header = [ref.unquote(f) for f in ref.split(ref.strip_cr(dict(lines)[1]))]
        for no, line in lines:
            if no == 1:
                continue
            fields = [ref.unquote(f) for f in ref.split(ref.strip_cr(line))]
            row = dict(zip(header, fields))
            want.append(tuple((row.get(c) or None) for c in names(FHV_COLUMNS)))
    got = [tuple(r) for r in out.collect()]
    key = lambda r: tuple("" if v is None else v for v in r)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_split_and_unquote_edge_cases(spark):
    from pyspark.sql import functions as F
    # made-up lines for the test: quoted commas, doubled quotes, a trailing CR, empty fields
    lines = ['a,"b, c","say ""hi""",\r', '"",x,,', 'plain']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(F.transform(landed.split_fields(landed.strip_cr(F.col("line"))),
                                               landed.unquote)).collect()]
    assert got == [[ref.unquote(f) for f in ref.split(ref.strip_cr(s))] for s in lines]


def test_lake_backfill_returns_only_its_own_months(spark, tables_dir, scratch):
    from conftest import data_dir
    root = os.path.join(scratch, "shared_lake")
    small = ingest.lake_backfill_job(spark, data_dir("sf0.001"), out_root=root).count()
    fresh = ingest.lake_backfill_job(spark, tables_dir, out_root=os.path.join(scratch, "own_lake")).count()
    again = ingest.lake_backfill_job(spark, tables_dir, out_root=root).count()
    assert again == fresh and small > 0


def test_made_up_landed_files(spark):
    from cabwork.schemas import FHV_COLUMNS as FHV
    cols = [c for c, _ in FHV]
    reordered = [cols[1], cols[0]] + cols[2:]
    # made-up landed files for the test
    files = {
        "landing/fhv/2019/fhv_tripdata_2019-05.p0000.csv": [
            ",".join(f'"{c}"' for c in reordered) + "\r",
            "2019-05-01 10:00:00,B00001,2019-05-01 10:20:00,1.0,2,,\"B00001, B00002\"\r",
            "2019-04-30 23:00:00,B00002 ,,NA,N/A,1,\r",
            "2019-05-02 10:00:00,B00003,2019-05-02 11:00:00,abc,2,,B00003\r",
            "2019-05-02 10:00:00,B00004\r",
        ],
        "landing/fhv/2019/fhv_tripdata_2019-06.p0000.header-only.csv": [",".join(cols)],
        "landing/fhv/2019/fhv_tripdata_2019-07.p0000.txt": [",".join(cols), "B1,2019-07-01 00:00:00,,,,,"],
        "landing/fhv/2019/fhv_tripdata.csv": [",".join(cols), "B1,2019-07-01 00:00:00,,,,,"],
        "landing/fhv/2019/fhv_tripdata_2019-13.p0000.csv": [",".join(cols)],
    }
    rows = [(p, i + 1, line) for p, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    quarantine = {(r.file_path.rsplit("/", 1)[-1], r.line_no, r.reason, r.column)
                  for r in ingest.landed_file_quarantine(lines).collect()}
    assert quarantine == {
        ("fhv_tripdata_2019-05.p0000.csv", 4, "bad_value", "PUlocationID"),
        ("fhv_tripdata_2019-05.p0000.csv", 5, "field_count", None),
        ("fhv_tripdata_2019-07.p0000.txt", None, "not_csv", None),
        ("fhv_tripdata.csv", None, "bad_month", None),
        ("fhv_tripdata_2019-13.p0000.csv", None, "bad_month", None),
    }
    good = landed.good_rows(landed.parse_service(lines, "fhv")).orderBy("line_no").collect()
    assert [(r.dispatching_base_num, r.PUlocationID, r.DOlocationID, r.SR_Flag, r.Affiliated_base_number)
            for r in good] == [("B00001", 1, 2, None, "B00001, B00002"), ("B00002 ", None, None, 1, None)]
    late = {r.file_path.rsplit("/", 1)[-1]: tuple(r)[3:] for r in ingest.late_rows_by_file(lines).collect()}
    assert late == {"fhv_tripdata_2019-05.p0000.csv": (2, 1, 0)}
    inventory = {r.file_path.rsplit("/", 1)[-1]: (r.accepted, r.data_lines, r.good_lines, r.bad_lines)
                 for r in ingest.landed_file_inventory(lines).collect()}
    assert inventory["fhv_tripdata_2019-06.p0000.header-only.csv"] == (True, 0, 0, 0)
    assert inventory["fhv_tripdata_2019-05.p0000.csv"] == (True, 4, 2, 2)
    assert inventory["fhv_tripdata.csv"][0] is False


def test_ddl_text(spark, tables_dir):
    inferred = ingest.schema_infer_ddl_job(spark, tables_dir)
    text = ingest.ddl_text(inferred, "fhv")
    assert text.startswith("CREATE TABLE `fhv_tripdata` (") and "`pickup_datetime` TIMESTAMP_NTZ" in text

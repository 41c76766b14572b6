"""Loading landed monthly CSV files into Parquet, tables and the lake.

The jobs read landed files as lines (see :mod:`cabwork.sources.landed`),
parse them in the scan stage, write the good rows, and keep every refused
file and bad line in a quarantine dataset so bad input is counted, not lost.
Months always come from the file name, never from the pickup time, so a stray
row cannot move into (and overwrite) another month.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabwork import tables
from cabwork.schemas import (FHV_COLUMNS, SERVICE_COLUMNS, YELLOW_COLUMNS, ZONE_COLUMNS, ddl,
                             names)
from cabwork.session import output_root
from cabwork.sinks.writers import replace_dataset, replace_table, write_partitions
from cabwork.sources import landed

QUARANTINE_DDL = "file_path string, line_no bigint, reason string, column string"


def _out(spark: SparkSession, out_root: str | None) -> str:
    return (out_root or output_root(spark)).rstrip("/")


def _month_key(year: F.Column, month: F.Column) -> F.Column:
    return year * 100 + month


def _month_int(text: str) -> int:
    y, m = text.split("-")
    return int(y) * 100 + int(m)


def service_files(lines: DataFrame, service: str) -> DataFrame:
    """Lines of the landed files under ``landing/<service>/``."""
    return lines.where(F.col("file_path").startswith(f"landing/{service}/"))


def write_quarantine(df: DataFrame, path: str) -> None:
    replace_dataset(df.select(*[F.col(c) for c in ("file_path", "line_no", "reason", "column")]), path)


# csv_to_parquet --------------------------------------------------------------

def csv_to_parquet(lines: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Convert landed yellow CSV files to typed Parquet, one dataset per file.

    Refused files (not .csv, bad header) and bad lines go to the quarantine
    dataset.  Each source file's rows are written as its own partition
    (``source_file=...``), so a rerun replaces exactly the files it converts; one
    landed again without a good line becomes empty.  Returns the written rows.
    """
    spark = lines.sparkSession
    yellow_lines = service_files(lines, "yellow")
    # one row per landed file, reused by the size check, both writes and the result
    files = landed.landed_files(yellow_lines, check_month=False).cache()
    parsed = landed.parse_service(yellow_lines, "yellow", files, check_month=False)
    good = landed.good_rows(parsed).select(
        *names(YELLOW_COLUMNS), F.col("file_path").alias("source_file"),
        F.col("line_no").alias("source_line"))
    try:
        write_partitions(good, out_path, ["source_file"])
        write_quarantine(landed.refused_files(files).unionByName(landed.bad_lines(parsed)),
                         quarantine_path)
        for path in files_without_rows(yellow_lines, files, spark.read.schema(QUARANTINE_DDL).parquet(quarantine_path)):
            replace_dataset(spark.createDataFrame([], ddl(YELLOW_COLUMNS) + ", source_line bigint"),
                            f"{out_path}/source_file={partition_name(path)}")
    finally:
        # a later run over newly landed files must not reuse this cache
        files.unpersist()
    schema = ddl(YELLOW_COLUMNS) + ", source_line bigint, source_file string"
    written = spark.read.schema(schema).parquet(out_path)
    converted = files.where(F.col("refusal").isNull()).select(F.col("file_path").alias("source_file"))
    written = written.join(converted, on="source_file", how="left_semi")
    return written.select(*names(YELLOW_COLUMNS), "source_file", "source_line")


def files_without_rows(lines: DataFrame, files: DataFrame, quarantine: DataFrame) -> list[str]:
    """Paths of accepted files all of whose data lines, if any, are in quarantine."""
    data = lines.where("line_no > 1").groupBy("file_path").agg(F.count("*").alias("n"))
    bad = quarantine.where("line_no is not null").groupBy("file_path").agg(F.count("*").alias("n_bad"))
    empty = (files.where("refusal is null").select("file_path").join(data, "file_path", "left").join(bad, "file_path", "left")
             .where("coalesce(n, 0) = coalesce(n_bad, 0)").select("file_path"))
    return [r.file_path for r in empty.collect()]


def partition_name(value: str) -> str:
    """A partition value as its folder is named: characters that paths reserve become ``%`` and their code."""
    return re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{}\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)


def csv_to_parquet_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    root = _out(spark, out_root)
    return csv_to_parquet(tables.landed_lines(spark, tables_dir), f"{root}/parquet/yellow",
                          f"{root}/quarantine/csv_to_parquet")


# quarantine, inventory, late rows, schema --------------------------------------

def landed_file_quarantine(lines: DataFrame) -> DataFrame:
    """Every refused landed file and every bad data line, with the reason."""
    return landed.quarantine(lines)


def landed_file_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_file_quarantine(tables.landed_lines(spark, tables_dir))


def landed_file_inventory(lines: DataFrame) -> DataFrame:
    """One row per landed file: service, period, acceptance and line counts."""
    counts = lines.groupBy("file_path").agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
    files = landed.landed_files(lines).select("file_path", "refusal",
                                              F.lit(True).alias("_has_header"))
    parsed = None
    for service in ("yellow", "green", "fhv", "zones"):
        part = landed.parse_service(lines, service).select("file_path", "bad_reason")
        parsed = part if parsed is None else parsed.unionByName(part)
    quality = parsed.groupBy("file_path").agg(
        F.count_if(F.col("bad_reason").isNull()).alias("good_lines"),
        F.count_if(F.col("bad_reason").isNotNull()).alias("bad_lines"))
    year, month = landed.name_year_month(F.col("file_path"))
    out = counts.join(files, on="file_path", how="left").join(quality, on="file_path", how="left")
    accepted = F.col("refusal").isNull() & F.coalesce(F.col("_has_header"), F.lit(False))
    return out.select(
        "file_path", landed.file_service(F.col("file_path")).alias("service"),
        year.alias("year"), month.alias("month"),
        accepted.alias("accepted"), "data_lines",
        F.coalesce("good_lines", F.lit(0)).cast("bigint").alias("good_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"))


def landed_file_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_file_inventory(tables.landed_lines(spark, tables_dir))


def late_rows_by_file(lines: DataFrame) -> DataFrame:
    """Per accepted trip file, parsed rows picked up outside the file's month."""
    pickup = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime",
              "fhv": "pickup_datetime"}
    files = landed.landed_files(lines)
    out = None
    for service, col in pickup.items():
        good = landed.good_rows(landed.parse_service(lines, service, files))
        first = F.make_date("year", "month", F.lit(1)).cast("timestamp_ntz")
        after = F.add_months(F.make_date("year", "month", F.lit(1)), 1).cast("timestamp_ntz")
        part = good.groupBy("file_path", "year", "month").agg(
            F.count(F.lit(1)).alias("good_rows"),
            F.count_if(F.col(col) < first).alias("rows_before"),
            F.count_if(F.col(col) >= after).alias("rows_after"))
        out = part if out is None else out.unionByName(part)
    return out


def late_rows_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rows_by_file(tables.landed_lines(spark, tables_dir))


def schema_infer_ddl(lines: DataFrame, services=("yellow", "green", "fhv")) -> DataFrame:
    """Infer a type per header column of each service's accepted files.

    The first of bigint, double, timestamp_ntz and string that every non-NULL
    field parses as; all-NULL columns are string.  One aggregate per service
    computes every column's flags in a single pass over its lines.
    """
    files = landed.landed_files(lines, check_month=False)
    out = None
    for service in services:
        cols = names(SERVICE_COLUMNS[service])
        accepted = files.where((F.col("service") == service) & F.col("refusal").isNull()).select(
            "file_path", F.size("header").alias("_width"),
            *[F.array_position("header", c).cast("int").alias(f"_pos_{c}") for c in cols])
        data = lines.where(F.col("line_no") > 1).select(
            "file_path", landed.split_fields(landed.strip_cr(F.col("line"))).alias("_f"))
        data = data.join(landed.broadcast_if_small(accepted), on="file_path", how="inner")
        data = data.where(F.size("_f") == F.col("_width"))
        texts = data.select(*[
            landed.null_token(landed.unquote(F.try_element_at("_f", F.col(f"_pos_{c}")))).alias(c)
            for c in cols])
        aggs = []
        for i, c in enumerate(cols):
            t = F.col(c)
            ts_ok = t.rlike(landed.TIMESTAMP_TEXT) & t.try_cast("timestamp_ntz").isNotNull()
            aggs += [F.bool_and(t.isNull() | t.rlike(landed.INTEGER_TEXT)).alias(f"b{i}"),
                     F.bool_and(t.isNull() | t.rlike(landed.DECIMAL_TEXT)).alias(f"d{i}"),
                     F.bool_and(t.isNull() | ts_ok).alias(f"t{i}"),
                     F.bool_or(t.isNotNull()).alias(f"v{i}"),
                     F.bool_or(t.isNull()).alias(f"n{i}")]
        flags = texts.agg(*aggs)
        rows = flags.select(F.inline(F.array(*[
            F.struct(F.lit(service).alias("service"), F.lit(c).alias("column_name"),
                     F.when(~F.coalesce(F.col(f"v{i}"), F.lit(False)), F.lit("string"))
                     .when(F.col(f"b{i}"), F.lit("bigint"))
                     .when(F.col(f"d{i}"), F.lit("double"))
                     .when(F.col(f"t{i}"), F.lit("timestamp_ntz"))
                     .otherwise(F.lit("string")).alias("inferred_type"),
                     F.coalesce(F.col(f"n{i}"), F.lit(False)).alias("nullable"))
            for i, c in enumerate(cols)])))
        # a service without an accepted file has no columns to report
        rows = rows.where(accepted.agg(F.count(F.lit(1))).scalar() > 0)
        out = rows if out is None else out.unionByName(rows)
    return out


def schema_infer_ddl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_infer_ddl(tables.landed_lines(spark, tables_dir))


def ddl_text(inferred: DataFrame, service: str) -> str:
    """CREATE TABLE text from inferred column types of one service (small result)."""
    rows = inferred.where(F.col("service") == service).collect()
    order = {c: i for i, c in enumerate(names(SERVICE_COLUMNS[service]))}
    rows = sorted(rows, key=lambda r: order.get(r["column_name"], len(order)))
    cols = ",\n  ".join(f"`{r['column_name']}` {r['inferred_type'].upper()}"
                        + ("" if r["nullable"] else " NOT NULL") for r in rows)
    return f"CREATE TABLE `{service}_tripdata` (\n  {cols}\n)"


# monthly table and trips-and-zones load ----------------------------------------

def month_files(lines: DataFrame, service: str, month: str) -> DataFrame:
    """Lines of the service's landed .csv pieces whose name carries ``_YYYY-MM.``."""
    name = landed.file_name(F.col("file_path"))
    return service_files(lines, service).where(
        name.contains(f"_{month}.") & F.col("file_path").endswith(".csv"))


def load_month_table(lines: DataFrame, month: str = "2021-01",
                     table: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Load every piece of one yellow month into table ``yellow_taxi_trip_YYYY_MM``.

    A rerun replaces the table; one that fails leaves the old rows.  With pieces present but no acceptable
    header among them the run fails; with no piece the table is empty.
    """
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}", month):
        raise ValueError(f"month must be YYYY-MM, got {month!r}")
    spark = lines.sparkSession
    table = table or f"yellow_taxi_trip_{month.replace('-', '_')}"
    pieces = month_files(lines, "yellow", month)
    files = landed.landed_files(pieces, check_month=False)
    summary = files.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col("refusal").isNull()).alias("ok")).first()
    if summary["n"] > 0 and summary["ok"] == 0:
        raise ValueError(f"no landed piece of {month} has a yellow header")
    parsed = landed.parse_service(pieces, "yellow", files, check_month=False)
    good = landed.good_rows(parsed).select(*names(YELLOW_COLUMNS))
    replace_table(good, table)
    if quarantine_path:
        write_quarantine(landed.refused_files(files).unionByName(landed.bad_lines(parsed)),
                         quarantine_path)
    return spark.table(table)


def load_month_table_job(spark: SparkSession, tables_dir: str, month: str = "2021-01",
                         out_root: str | None = None) -> DataFrame:
    root = _out(spark, out_root)
    return load_month_table(tables.landed_lines(spark, tables_dir), month,
                            quarantine_path=f"{root}/quarantine/load_month_table/{month}")


def zone_snapshots(lines: DataFrame) -> DataFrame:
    """The two newest accepted zone lookup files: ``file_path, snapshot, recency``.

    ``recency`` is 1 for the file with the latest date in its name and 2 for
    the latest date before it.  Each date is an aggregate used as a scalar
    subquery, not a ranking of all files in one task.
    """
    files = landed.landed_files(service_files(lines, "zones"), check_month=False)
    dated = files.where(F.col("refusal").isNull()).select(
        "file_path", F.try_to_date(F.regexp_extract(landed.file_name(F.col("file_path")),
                                                r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)).alias("snapshot"))
    newest = dated.agg(F.max("snapshot")).scalar()
    older = dated.where(F.col("snapshot") < newest).agg(F.max("snapshot")).scalar()
    both = dated.withColumn("_d1", newest).withColumn("_d2", older)
    recency = (F.when(F.col("snapshot") == F.col("_d1"), F.lit(1))
               .when(F.col("snapshot") == F.col("_d2"), F.lit(2)))
    ranked = both.select("file_path", "snapshot", recency.alias("recency"))
    # one file per rank: the greatest path among files of the same date
    pick = ranked.where(F.col("recency").isNotNull()).groupBy("recency").agg(
        F.max("file_path").alias("file_path"))
    return ranked.join(pick, on=["recency", "file_path"], how="left_semi").select(
        "file_path", "snapshot", "recency")


def parse_zone_file(lines: DataFrame, file_paths: DataFrame) -> DataFrame:
    """Rows of the zone lookup files listed in ``file_paths`` (column file_path)."""
    chosen = lines.join(file_paths.select("file_path"), on="file_path", how="left_semi")
    parsed = landed.parse_service(chosen, "zones", check_month=False)
    return parsed.select("file_path", *names(ZONE_COLUMNS))


def load_trips_and_zones(lines: DataFrame, trip_file: str, zone_file: str | None = None,
                         trips_table: str = "yellow_taxi_trips", zones_table: str = "zones",
                         quarantine_path: str | None = None) -> DataFrame:
    """Load one yellow CSV and a zone lookup CSV into two tables, replacing both.

    ``index`` is the zero-based data row number of the file (line_no - 2), so
    quarantined lines show as gaps.  A load that fails leaves the old rows of
    the table it was writing.
    """
    spark = lines.sparkSession
    trip_lines = lines.where(F.col("file_path") == trip_file)
    files = landed.landed_files(trip_lines, check_month=False)
    parsed = landed.parse_service(trip_lines, "yellow", files, check_month=False)
    trips = landed.good_rows(parsed).select((F.col("line_no") - 2).alias("index"),
                                            *names(YELLOW_COLUMNS))
    if zone_file is None:
        snapshot = zone_snapshots(lines).where(F.col("recency") == 1)
    else:
        snapshot = spark.range(1).select(F.lit(zone_file).alias("file_path"))
    zones = parse_zone_file(lines, snapshot).select(*names(ZONE_COLUMNS))
    replace_table(zones, zones_table)
    replace_table(trips, trips_table)
    if quarantine_path:
        write_quarantine(landed.refused_files(files).unionByName(landed.bad_lines(parsed)),
                         quarantine_path)
    return spark.table(trips_table)


def first_accepted_file(lines: DataFrame, service: str = "yellow", month: str = "2021-01") -> str | None:
    """Path of the first accepted .csv file, by name, that has a good line.

    Files of ``month`` come before those of any other month.
    """
    # grouped before the filter: pushed below the parse, it would repeat every field's expressions
    files = landed.parse_service(lines, service).groupBy("file_path").agg(F.bool_or(F.col("bad_reason").isNull()).alias("good"))
    other_month = ~landed.file_name(F.col("file_path")).contains(f"_{month}.")
    first = files.where("good").agg(F.min(F.struct(other_month.alias("other_month"), "file_path")).alias("first")).first()["first"]
    return first and first["file_path"]


def load_trips_and_zones_job(spark: SparkSession, tables_dir: str, trip_file: str | None = None,
                             zone_file: str | None = None, out_root: str | None = None) -> DataFrame:
    lines = tables.landed_lines(spark, tables_dir)
    trip_file = trip_file or first_accepted_file(lines) or ""
    root = _out(spark, out_root)
    return load_trips_and_zones(lines, trip_file, zone_file,
                                quarantine_path=f"{root}/quarantine/load_trips_and_zones")


# lake backfills and zone snapshot ---------------------------------------------

def _write_backfill_report(spark: SparkSession, files: DataFrame, first: str, last: str,
                           report_path: str) -> None:
    """Refused files and months in [first, last] without an accepted file."""
    months = (spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")),
        F.expr("INTERVAL 1 MONTH"))).alias("m"))
        .select(F.year("m").alias("year"), F.month("m").alias("month")))
    loaded = files.where(F.col("refusal").isNull()).select("year", "month")
    missing = months.join(loaded, on=["year", "month"], how="left_anti").select(
        F.lit(None).cast("string").alias("file_path"), "year", "month",
        F.lit("no_file").alias("issue"))
    refused = files.where(F.col("refusal").isNotNull()).select(
        "file_path", "year", "month", F.col("refusal").alias("issue"))
    replace_dataset(missing.unionByName(refused), report_path)


def lake_backfill(lines: DataFrame, service: str, first: str, last: str, lake_path: str,
                  quarantine_path: str, report_path: str | None = None) -> DataFrame:
    """Convert every month of a service in [first, last] into the lake.

    The lake is partitioned by ``year`` and ``month`` of the file name; all
    pieces of a month are written together and a rerun replaces exactly the
    months it loads; a month whose accepted files hold no good line becomes
    empty.  Refused files and bad lines go to quarantine; the
    report lists refused files and months in range that have no file.
    """
    spark = lines.sparkSession
    columns = SERVICE_COLUMNS[service]
    lo, hi = _month_int(first), _month_int(last)
    svc_lines = service_files(lines, service)
    files = landed.landed_files(svc_lines, check_month=True)
    in_range = _month_key(F.col("year"), F.col("month")).between(lo, hi)
    # one row per landed file, reused by the size check, the writes, the report and the result
    files = files.where(in_range | F.col("year").isNull()).cache()
    parsed = landed.parse_service(svc_lines, service, files)
    good = landed.good_rows(parsed).select(*names(columns), "year", "month")
    try:
        # one row per month in range
        months = files.where(F.col("refusal").isNull()).select("year", "month").distinct().collect()
        written = Observation()
        counts = [F.count_if((F.col("year") == y) & (F.col("month") == m)).alias(f"{y}-{m}") for y, m in months]
        write_partitions(good.observe(written, *counts) if counts else good, lake_path, ["year", "month"])
        for year, month in months:
            if not written.get[f"{year}-{month}"]:
                replace_dataset(spark.createDataFrame([], ddl(columns)), f"{lake_path}/year={year}/month={month}")
        write_quarantine(landed.refused_files(files).unionByName(landed.bad_lines(parsed)),
                         quarantine_path)
        if report_path:
            _write_backfill_report(spark, files, first, last, report_path)
    finally:
        # a later run over newly landed files must not reuse this cache
        files.unpersist()
    schema = ddl(columns) + ", year int, month int"
    out = spark.read.schema(schema).parquet(lake_path)
    # the months this run loaded (one row per month); months the lake holds from earlier
    # loads stay but are not returned
    loaded = files.where(F.col("refusal").isNull()).select("year", "month").distinct()
    return out.join(F.broadcast(loaded), on=["year", "month"], how="left_semi").select(
        *names(columns), "year", "month")


def lake_backfill_job(spark: SparkSession, tables_dir: str, first: str = "2019-01",
                      last: str = "2021-07", out_root: str | None = None) -> DataFrame:
    root = _out(spark, out_root)
    return lake_backfill(tables.landed_lines(spark, tables_dir), "yellow", first, last,
                         f"{root}/lake/yellow", f"{root}/quarantine/lake_backfill/yellow",
                         f"{root}/reports/lake_backfill/yellow")


def fhv_lake_backfill_job(spark: SparkSession, tables_dir: str, first: str = "2019-01",
                          last: str = "2019-12", out_root: str | None = None) -> DataFrame:
    root = _out(spark, out_root)
    return lake_backfill(tables.landed_lines(spark, tables_dir), "fhv", first, last,
                         f"{root}/lake/fhv", f"{root}/quarantine/lake_backfill/fhv",
                         f"{root}/reports/lake_backfill/fhv")


def green_lake_backfill_job(spark: SparkSession, tables_dir: str, first: str = "2019-01",
                            last: str = "2021-07", out_root: str | None = None) -> DataFrame:
    root = _out(spark, out_root)
    return lake_backfill(tables.landed_lines(spark, tables_dir), "green", first, last,
                         f"{root}/lake/green", f"{root}/quarantine/lake_backfill/green",
                         f"{root}/reports/lake_backfill/green")


def zone_snapshot(lines: DataFrame, lake_path: str) -> DataFrame:
    """Replace the lake's zone lookup with the newest landed snapshot."""
    spark = lines.sparkSession
    newest = zone_snapshots(lines).where(F.col("recency") == 1)
    zones = parse_zone_file(lines, newest).select(*names(ZONE_COLUMNS))
    replace_dataset(zones, lake_path)
    return spark.read.schema(ddl(ZONE_COLUMNS)).parquet(lake_path)


def zone_snapshot_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return zone_snapshot(tables.landed_lines(spark, tables_dir), f"{_out(spark, out_root)}/lake/zones")


def zone_snapshot_diff(lines: DataFrame) -> DataFrame:
    """Zones added, removed or changed between the two newest snapshots."""
    snaps = zone_snapshots(lines).where(F.col("recency") <= 2)
    rows = parse_zone_file(lines, snaps).join(snaps.select("file_path", "recency"), on="file_path")
    new = rows.where(F.col("recency") == 1).select(
        "LocationID", *[F.col(c).alias(f"new_{c}") for c in ("Borough", "Zone", "service_zone")])
    old = rows.where(F.col("recency") == 2).select(
        "LocationID", *[F.col(c).alias(f"old_{c}") for c in ("Borough", "Zone", "service_zone")])
    both = new.join(old, on="LocationID", how="full_outer").withColumn(
        "_in_new", F.col("new_Zone").isNotNull() | F.col("new_Borough").isNotNull())
    same = None
    for c in ("Borough", "Zone", "service_zone"):
        eq = F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}"))
        same = eq if same is None else same & eq
    new_ids = new.select("LocationID", F.lit(True).alias("_n"))
    old_ids = old.select("LocationID", F.lit(True).alias("_o"))
    both = both.join(new_ids, on="LocationID", how="left").join(old_ids, on="LocationID", how="left")
    change = (F.when(F.col("_o").isNull(), F.lit("added"))
              .when(F.col("_n").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return both.select("LocationID", change.alias("change"), F.col("old_Zone").alias("old_zone"),
                       F.col("new_Zone").alias("new_zone")).where(F.col("change").isNotNull())


def zone_snapshot_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_snapshot_diff(tables.landed_lines(spark, tables_dir))


# backfill manifest and external text table -------------------------------------

def backfill_manifest(lines: DataFrame, first: str = "2019-01", last: str = "2021-07",
                      services=("yellow", "green", "fhv")) -> DataFrame:
    """Expected file, table and lake names per service-month, with landed pieces."""
    spark = lines.sparkSession
    grid = (spark.range(1)
            .select(F.explode(F.array(*[F.lit(s) for s in services])).alias("service"))
            .select("service", F.explode(F.sequence(
                F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")),
                F.expr("INTERVAL 1 MONTH"))).alias("m")))
    name = landed.file_name(F.col("file_path"))
    heads = lines.where(F.col("line_no") == 1).select(
        "file_path", landed.file_service(F.col("file_path")).alias("service"),
        F.regexp_extract(name, r"_([0-9]{4}-[0-9]{2})\.", 1).alias("ym"))
    pieces = (heads.where(F.col("file_path").endswith(".csv") & (F.col("ym") != ""))
              .groupBy("service", "ym").agg(F.count(F.lit(1)).alias("pieces")))
    ym = F.date_format("m", "yyyy-MM")
    out = grid.withColumn("ym", ym).join(pieces, on=["service", "ym"], how="left")
    return out.select(
        "service", F.year("m").alias("year"), F.month("m").alias("month"),
        F.concat(F.col("service"), F.lit("_tripdata_"), ym, F.lit(".csv")).alias("file_name"),
        F.concat(F.col("service"), F.lit("_taxi_trip_"), F.date_format("m", "yyyy_MM")).alias("table_name"),
        F.concat(F.lit("raw/"), F.col("service"), F.lit("_tripdata/"), F.date_format("m", "yyyy"),
                 F.lit("/")).alias("lake_path"),
        F.coalesce("pieces", F.lit(0)).cast("bigint").alias("pieces"))


def backfill_manifest_job(spark: SparkSession, tables_dir: str, first: str = "2019-01",
                          last: str = "2021-07") -> DataFrame:
    return backfill_manifest(tables.landed_lines(spark, tables_dir), first, last)


def glob_regex(glob: str) -> str:
    """Anchored regex of a path glob: '*' and '?' stay within one path segment."""
    out = []
    for ch in glob:
        out.append("[^/]*" if ch == "*" else "[^/]" if ch == "?" else re.escape(ch))
    return "^" + "".join(out) + "$"


def external_table_csv(lines: DataFrame, glob: str = "landing/fhv/*/fhv_tripdata_2019*",
                       table: str = "external_fhv_tripdata") -> DataFrame:
    """Expose the for-hire files matching ``glob`` as a table of text columns.

    The table is a view over the landed lines: nothing is copied and every
    query reads the files again.  Fields map by header name; empty fields and
    missing trailing fields are NULL, extra fields are ignored.
    """
    matched = lines.where(F.col("file_path").rlike(glob_regex(glob)))
    heads = matched.where(F.col("line_no") == 1).select(
        "file_path", F.transform(landed.split_fields(landed.strip_cr(F.col("line"))),
                                 landed.unquote).alias("header"))
    cols = names(FHV_COLUMNS)
    heads = heads.select("file_path", *[F.array_position("header", c).cast("int").alias(f"_p{i}")
                                        for i, c in enumerate(cols)])
    data = matched.where(F.col("line_no") > 1).select(
        "file_path", landed.split_fields(landed.strip_cr(F.col("line"))).alias("_f"))
    data = data.join(landed.broadcast_if_small(heads), on="file_path", how="inner")
    values = []
    for i, c in enumerate(cols):
        pos = F.col(f"_p{i}")
        raw = F.when(pos > 0, F.try_element_at("_f", pos))
        text = landed.unquote(raw)
        values.append(F.when(text != "", text).alias(c))
    view = data.select(*values)
    view.createOrReplaceTempView(table)
    return lines.sparkSession.table(table)


def external_table_csv_job(spark: SparkSession, tables_dir: str,
                           glob: str = "landing/fhv/*/fhv_tripdata_2019*") -> DataFrame:
    return external_table_csv(tables.landed_lines(spark, tables_dir), glob)

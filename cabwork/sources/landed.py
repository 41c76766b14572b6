"""Parsing landed CSV files held as lines.

A landed file arrives as rows ``(file_path, line_no, line)``: line 1 is the
header, later lines are data.  The parse is written with built-in column
expressions only, so it runs inside the scan stage, in parallel over every
line, without a Python round trip:

* every line loses one trailing carriage return;
* fields split on commas outside double quotes, and a quoted field loses its
  quotes with ``""`` read as one quote;
* fields map to columns by header name, so files may order columns freely;
* empty, ``NA`` and ``N/A`` fields are NULL;
* integers take decimal text rounded half away from zero, doubles take
  decimal text, timestamps take ``yyyy-MM-dd HH:mm:ss``; other text is kept
  byte for byte.

A file is refused when its name does not end in ``.csv``, when the month in
its name is not 01-12 (if asked), or when its header is not exactly the
service's columns in some order.  In an accepted file a data line is bad when
its field count differs from the header's, or when a field fails its type;
the first failing column in header order is reported.

The per-file table (one row per landed file) is joined to the lines as a
broadcast after a size check, so the raw lines are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabwork.operators.joins import broadcast_if_small
from cabwork.schemas import SERVICE_COLUMNS

# Field texts read as NULL.
NULL_TOKENS = ["", "NA", "N/A"]

# Decimal text: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Whole-number text: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Timestamp text: 'yyyy-MM-dd HH:mm:ss'.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Year and month in a file name: the first '_YYYY-MM'.
NAME_MONTH = r"_([0-9]{4})-([0-9]{2})"

FILE_COLUMNS = ["file_path", "service", "year", "month", "is_csv", "header", "refusal"]


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Raw fields of a line, split on commas outside double quotes.

    Quotes cut the line into pieces, and counted from the end every other piece
    lies outside quotes. Its commas become line ends, which no line contains.
    So the time grows with the length of the line, however many quotes it has.
    """
    from_end = F.reverse(F.split(line, '"', -1))
    marked = F.reverse(F.transform(from_end, lambda piece, i: F.when(
        i % 2 == 0, F.replace(piece, F.lit(","), F.lit("\n"))).otherwise(piece)))
    return (F.when(F.instr(line, '"') == 0, F.split(line, ",", -1))
            .otherwise(F.split(F.array_join(marked, '"'), "\n", -1)))


def unquote(field: Column) -> Column:
    """A field without its surrounding quotes, ``""`` read as ``"``."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_replace(field, r'^"|"\z', ""), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def null_token(text: Column) -> Column:
    return F.when(text.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(text)


def parse_value(text: Column, dtype: str) -> tuple[Column, Column]:
    """(typed value, ok) of a field text; NULL text is a valid NULL.

    ``text`` should be a plain column reference: it is used several times.
    """
    if dtype == "string":
        return text, F.lit(True)
    if dtype == "bigint":
        value = F.when(text.rlike(DECIMAL_TEXT),
                       F.round(text.try_cast("decimal(38,18)"), 0).try_cast("bigint"))
    elif dtype == "double":
        value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    elif dtype == "timestamp_ntz":
        value = F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))
    else:
        raise ValueError(f"no parse rule for type {dtype}")
    return value, text.isNull() | value.isNotNull()


def file_service(path: Column) -> Column:
    """The path segment after ``landing/``."""
    return F.nullif(F.regexp_extract(path, r"^landing/([^/]+)/", 1), F.lit(""))


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def name_year_month(path: Column) -> tuple[Column, Column]:
    name = file_name(path)
    year = F.nullif(F.regexp_extract(name, NAME_MONTH, 1), F.lit("")).cast("int")
    month = F.nullif(F.regexp_extract(name, NAME_MONTH, 2), F.lit("")).cast("int")
    return year, month


def header_matches(header: Column, service: str) -> Column:
    """The header holds exactly the service's column names, in any order."""
    expected = F.array(*[F.lit(c) for c, _ in SERVICE_COLUMNS[service]])
    n = len(SERVICE_COLUMNS[service])
    return ((F.size(header) == n) & (F.size(F.array_distinct(header)) == n)
            & (F.size(F.array_except(header, expected)) == 0))


def landed_files(lines: DataFrame, check_month: bool = True) -> DataFrame:
    """One row per landed file with a header line, and why it is refused.

    ``refusal`` is 'not_csv', 'bad_month' (when ``check_month``),
    'bad_header' or NULL for an accepted file.  ``header`` holds the unquoted
    column names of line 1.
    """
    heads = lines.where(F.col("line_no") == 1).select(
        "file_path",
        F.transform(split_fields(strip_cr(F.col("line"))), unquote).alias("header"))
    year, month = name_year_month(F.col("file_path"))
    files = heads.select("file_path", file_service(F.col("file_path")).alias("service"),
                         year.alias("year"), month.alias("month"),
                         F.col("file_path").endswith(".csv").alias("is_csv"), "header")
    header_ok = None
    for service in SERVICE_COLUMNS:
        cond = F.when(F.col("service") == service, header_matches(F.col("header"), service))
        header_ok = cond if header_ok is None else header_ok.when(
            F.col("service") == service, header_matches(F.col("header"), service))
    header_ok = header_ok.otherwise(F.lit(False))
    refusal = F.when(~F.col("is_csv"), F.lit("not_csv"))
    if check_month:
        refusal = refusal.when(F.col("month").isNull() | ~F.col("month").between(1, 12),
                               F.lit("bad_month"))
    refusal = refusal.when(~header_ok, F.lit("bad_header"))
    return files.withColumn("refusal", refusal)


def parse_service(lines: DataFrame, service: str, files: DataFrame | None = None,
                  check_month: bool = True) -> DataFrame:
    """Parse the data lines of the accepted files of one service.

    Returns ``file_path, line_no, year, month``, the service's typed columns
    in declared order, ``bad_reason`` ('field_count', 'bad_value' or NULL for
    a good line) and ``bad_column`` (first failing column in header order).
    """
    columns = SERVICE_COLUMNS[service]
    if files is None:
        files = landed_files(lines, check_month)
    accepted = files.where((F.col("service") == service) & F.col("refusal").isNull())
    accepted = accepted.select(
        "file_path", "year", "month", F.size("header").alias("_width"),
        *[F.array_position("header", c).cast("int").alias(f"_pos_{c}") for c, _ in columns])
    # the prefix filter reaches the Parquet scan, so other services' lines are skipped
    data = lines.where((F.col("line_no") > 1) & F.col("file_path").startswith(f"landing/{service}/"))
    data = data.select("file_path", "line_no", split_fields(strip_cr(F.col("line"))).alias("_fields"))
    joined = data.join(broadcast_if_small(accepted), on="file_path", how="inner")
    return _typed_fields(joined, columns)


def sql_text(value: str) -> str:
    """A SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def value_sql(text: str, dtype: str) -> str:
    """SQL for the typed value of field text column ``text`` (NULL if it does not parse)."""
    if dtype == "string":
        return text
    if dtype == "bigint":
        return (f"CASE WHEN {text} RLIKE {sql_text(DECIMAL_TEXT)} "
                f"THEN try_cast(round(try_cast({text} AS DECIMAL(38,18)), 0) AS BIGINT) END")
    if dtype == "double":
        return f"CASE WHEN {text} RLIKE {sql_text(DECIMAL_TEXT)} THEN try_cast({text} AS DOUBLE) END"
    if dtype == "timestamp_ntz":
        return f"CASE WHEN {text} RLIKE {sql_text(TIMESTAMP_TEXT)} THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    raise ValueError(f"no parse rule for type {dtype}")


def _typed_fields(joined: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Type the fields of joined lines in stages.

    Each stage is its own projection over plain column references, so every
    field is extracted, unquoted, checked and cast exactly once; nesting the
    expressions would repeat sub-expressions per use and overflow generated
    code.  The stages are written as SQL expressions so the plan is built
    in a few calls rather than one call per expression node.
    """
    keys = ["file_path", "line_no", "year", "month"]
    pos = [f"`_pos_{c}`" for c, _ in columns]
    carry = keys + ["_n", "_width"] + [f"_pos_{c}" for c, _ in columns]
    carry_sql = [f"`{c}`" for c in carry]
    idx = range(len(columns))
    stage = joined.selectExpr(*[f"`{k}`" for k in keys], "size(_fields) AS _n", "_width", *pos,
                              *[f"try_element_at(_fields, {pos[i]}) AS _r{i}" for i in idx])
    stage = stage.selectExpr(*carry_sql, *[
        f"CASE WHEN length(_r{i}) >= 2 AND startswith(_r{i}, '\"') AND endswith(_r{i}, '\"') "
        f"THEN replace(substring(_r{i}, 2, length(_r{i}) - 2), '\"\"', '\"') ELSE _r{i} END AS _u{i}"
        for i in idx])
    tokens = ", ".join(sql_text(t) for t in NULL_TOKENS)
    stage = stage.selectExpr(*carry_sql, *[f"CASE WHEN _u{i} IN ({tokens}) THEN NULL ELSE _u{i} END AS _t{i}"
                                           for i in idx])
    stage = stage.selectExpr(*carry_sql, *[f"_t{i}" for i in idx],
                             *[f"{value_sql(f'_t{i}', dtype)} AS _v{i}" for i, (_, dtype) in zip(idx, columns)])
    failures = ", ".join(f"CASE WHEN _t{i} IS NOT NULL AND _v{i} IS NULL "
                         f"THEN named_struct('p', {pos[i]}, 'c', {sql_text(c)}) END"
                         for i, (c, _) in zip(idx, columns))
    stage = stage.selectExpr(
        *[f"`{k}`" for k in keys], "_n", "_width",
        *[f"CAST(CASE WHEN _n = _width THEN _v{i} END AS {dtype}) AS `{c}`"
          for i, (c, dtype) in zip(idx, columns)],
        f"CASE WHEN _n = _width THEN array_min(array_compact(array({failures}))).c END AS _first_bad")
    return stage.selectExpr(
        *[f"`{k}`" for k in keys], *[f"`{c}`" for c, _ in columns],
        "CASE WHEN _n <> _width THEN 'field_count' WHEN _first_bad IS NOT NULL THEN 'bad_value' END "
        "AS bad_reason", "_first_bad AS bad_column")


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("bad_reason").isNull()).drop("bad_reason", "bad_column")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows ``file_path, line_no, reason, column`` of bad data lines."""
    return parsed.where(F.col("bad_reason").isNotNull()).select(
        "file_path", "line_no", F.col("bad_reason").alias("reason"),
        F.col("bad_column").alias("column"))


def refused_files(files: DataFrame) -> DataFrame:
    """Quarantine rows of refused files: ``line_no`` NULL and the refusal."""
    return files.where(F.col("refusal").isNotNull()).select(
        "file_path", F.lit(None).cast("bigint").alias("line_no"),
        F.col("refusal").alias("reason"), F.lit(None).cast("string").alias("column"))


def quarantine(lines: DataFrame, services=("yellow", "green", "fhv", "zones"),
               check_month: bool = True) -> DataFrame:
    """Every refused file and every bad data line of the given services."""
    files = landed_files(lines, check_month).where(F.col("service").isin(list(services)))
    out = refused_files(files)
    for service in services:
        out = out.unionByName(bad_lines(parse_service(lines, service, files, check_month)))
    return out

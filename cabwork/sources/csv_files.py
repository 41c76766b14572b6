"""Reading CSV files directly, with the same field rules as landed lines.

Spark's CSV reader accepts one null token only and maps the columns of all
files by one header, so these readers split the lines themselves, many tasks
to a large file, map every field by its own file's header, turn the null
tokens into NULL, and type the columns afterwards:

* :func:`read_csv_typed` applies a declared column list, matched by header
  name so files may order columns freely, and fails on a value that does not
  parse (or keeps it aside, see ``on_bad``);
* :func:`read_csv_infer` infers each column's type in one distributed pass
  (the first of bigint, double, timestamp_ntz, string that fits every value).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwork.operators.joins import broadcast_if_small
from cabwork.sources.landed import (DECIMAL_TEXT, INTEGER_TEXT, NULL_TOKENS, TIMESTAMP_TEXT,
                                    parse_value, split_fields, strip_cr, unquote)


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the files below ``folder`` with their numbers: ``file_path, line_no, line``.

    ``file_path`` is relative to ``folder`` and ``line_no`` counts from 1. Large files are read in splits
    by many tasks: the lines of each split are counted, the counts before it are added up, and
    a line's place in its split gives the rest. Empty files have no lines; line ends are ``\\n``.
    """
    lines = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
             .select(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("file"),
                     F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"), "value"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file", "split").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    inside = F.regexp_replace("file", "^[a-z0-9]+:/*", "/")
    base = re.sub("^[a-z0-9]+:/*", "/", folder).rstrip("/") + "/"
    return (lines.join(splits, ["file", "split"])
            .select(F.substr(inside, F.instr(inside, base) + len(base)).alias("file_path"),
                    (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), F.col("value").alias("line")))


def read_csv_text(spark: SparkSession, path: str, null_tokens=NULL_TOKENS, required: list[str] | None = None) -> DataFrame:
    """All columns as text under their header names; null tokens become NULL.

    Each file's fields map by its own header, so files may order their columns differently. A column
    that a file lacks is NULL there, or an error if it is ``required``. Blank lines are skipped; a short line
    lacks its last fields and further fields of a long one are ignored.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_split"),
                     F.monotonically_increasing_id().alias("_place"), strip_cr(F.col("value")).alias("_line")))
    heads = (lines.where("_split = 0").groupBy("_file").agg(F.min_by("_line", "_place").alias("_line"), F.min("_place").alias("_first"))
             .select("_file", "_first", F.transform(split_fields(F.col("_line")), unquote).alias("_header")))
    headers = [r["_header"] for r in heads.select("_header").distinct().collect()]  # a few: most files share theirs
    for header in headers:
        if missing := [c for c in required or [] if c not in header]:
            raise ValueError(f"header {header} lacks columns {missing}")
    columns = list(dict.fromkeys(c for header in sorted(headers, key=len, reverse=True) for c in header))
    data = (lines.join(broadcast_if_small(heads), "_file").where("(_split != 0 or _place != _first) and _line != ''")
            .select("_header", split_fields(F.col("_line")).alias("_fields")))
    texts = []
    for name in columns:
        place = F.array_position("_header", F.lit(name)).cast("int")
        text = unquote(F.when(place > 0, F.try_element_at("_fields", place)))
        texts.append(F.when(~text.isin(list(null_tokens)), text).alias(name))
    return data.select(*texts)


def type_columns(text: DataFrame, columns: list[tuple[str, str]], on_bad: str = "fail") -> DataFrame:
    """Cast text columns to declared types, matched by name.

    ``on_bad='fail'`` stops the job at the first value that does not parse;
    ``'null'`` keeps the row with NULL in that field and names the first
    failing column in ``_bad_column``.
    """
    missing = [c for c, _ in columns if c not in text.columns]
    if missing:
        raise ValueError(f"header lacks columns {missing}")
    typed, failures = [], []
    for name, dtype in columns:
        value, ok = parse_value(F.col(f"`{name}`"), dtype)
        if on_bad == "fail":
            value = F.when(ok, value).otherwise(
                F.raise_error(F.concat(F.lit(f"bad {dtype} in column {name}: "), F.col(f"`{name}`"))))
        typed.append(value.cast(dtype).alias(name))
        failures.append(F.when(~ok, F.lit(name)))
    out = text.select(*typed, F.coalesce(*failures).alias("_bad_column")) if on_bad != "fail" \
        else text.select(*typed)
    return out


def read_csv_typed(spark: SparkSession, path: str, columns: list[tuple[str, str]],
                   on_bad: str = "fail", null_tokens=NULL_TOKENS) -> DataFrame:
    """Read headed CSV files into the declared columns (see module doc)."""
    return type_columns(read_csv_text(spark, path, null_tokens, [c for c, _ in columns]), columns, on_bad)


def infer_types(text: DataFrame) -> list[tuple[str, str]]:
    """Column types that fit every non-NULL value, from one aggregation pass.

    Only one row of flags per column reaches the driver.
    """
    aggs = []
    for i, c in enumerate(text.columns):
        t = F.col(f"`{c}`")
        ts_ok = t.rlike(TIMESTAMP_TEXT) & t.try_cast("timestamp_ntz").isNotNull()
        aggs += [F.bool_and(t.isNull() | t.rlike(INTEGER_TEXT)).alias(f"b{i}"),
                 F.bool_and(t.isNull() | t.rlike(DECIMAL_TEXT)).alias(f"d{i}"),
                 F.bool_and(t.isNull() | ts_ok).alias(f"t{i}"),
                 F.bool_or(t.isNotNull()).alias(f"v{i}")]
    flags = text.agg(*aggs).first()
    out = []
    for i, c in enumerate(text.columns):
        if not flags[f"v{i}"]:
            kind = "string"
        elif flags[f"b{i}"]:
            kind = "bigint"
        elif flags[f"d{i}"]:
            kind = "double"
        elif flags[f"t{i}"]:
            kind = "timestamp_ntz"
        else:
            kind = "string"
        out.append((c, kind))
    return out


def read_csv_infer(spark: SparkSession, path: str, null_tokens=NULL_TOKENS) -> DataFrame:
    """Read headed CSV files, inferring every column's type over all rows."""
    text = read_csv_text(spark, path, null_tokens)
    return type_columns(text, infer_types(text), on_bad="fail")


def schema_ddl(df: DataFrame) -> str:
    """The DDL column list of a DataFrame's schema, as a table definition would use."""
    return df.schema.toDDL()

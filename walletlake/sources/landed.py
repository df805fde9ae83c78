"""Headed CSV files: reading by header name, header checks, and writing.

Landed files do not share one header: columns come in any order, some
files carry extra columns and some lack required ones. Spark's CSV reader
binds columns by position from one header, so files are read as text lines
(file name, line number, text), each file's header line is split into
names, each data line is parsed with ``from_csv``, and fields are taken by
the position of their name in their own file's header. The same path
serves a table of lines that landed in a database.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import rules, schemas
from ..functions.columns import parse_timestamp
from ..operators.ordering import broadcast_if_small

# Marks an unquoted empty field while parsing, so it can be told from a quoted "".
_UNQUOTED_EMPTY = "\u0000"
CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": _UNQUOTED_EMPTY, "emptyValue": "", "multiLine": "true", "maxCharsPerColumn": "-1"}


class MissingColumnsError(ValueError):
    """A landed file lacks required columns."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """CSV records of the files under ``path`` as (file_name, line_no, line).

    A file's name is its own name or, when files are kept in per-name
    folders (``file_name=<name>/``), that folder's name. ``line_no`` is the
    line that a record begins on. A line break inside quotes belongs to the
    record: a line begins one if the quotes before it in its file are even in
    number. Every file split counts its own lines and quotes, and takes over
    the sums of the splits before it, so no file is sorted or read by one task.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    name = F.col("file_name") if "file_name" in text.columns else F.col("_metadata.file_name")
    split = ["_path", "_block"]
    lines = text.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("_quotes"),
    )
    totals = lines.groupBy(*split).agg(F.sum("_quotes").alias("_q"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*split, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_q", "_n")])
    in_split = Window.partitionBy(*split).orderBy("_row")
    counted = (
        lines.withColumn("_q", F.sum("_quotes").over(in_split) - F.col("_quotes"))
        .withColumn("_n", F.row_number().over(in_split))
        .join(broadcast_if_small(carried), split)
        .withColumn("line_no", (F.col("_n") + F.col("_n_before")).cast("int"))
        .withColumn("_begins", (F.col("_q") + F.col("_q_before")) % 2 == 0)
    )
    whole = F.col("_begins") & (F.col("_quotes") % 2 == 0)
    records = counted.where(whole).select("file_name", "line_no", "line")
    return records.unionByName(_joined_lines(counted.where(~whole))).withColumn("line", F.regexp_replace("line", "\r$", ""))


def _joined_lines(parts: DataFrame) -> DataFrame:
    """The records that run over several lines, each put together again.

    ``parts`` has only the lines of such records. One begins where ``_begins``
    holds and ends at the next line with an odd number of quotes.
    """
    begin = F.max(F.when(F.col("_begins"), F.col("line_no")))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.groupBy("_path", "_block").agg(begin.alias("_last")).withColumn("_last", F.max("_last").over(earlier))
    so_far = begin.over(Window.partitionBy("_path", "_block").orderBy("line_no"))
    numbered = parts.withColumn("_first", so_far).join(broadcast_if_small(carried), ["_path", "_block"]).withColumn("_first", F.coalesce("_first", "_last"))
    lines = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = numbered.groupBy("file_name", "_path", "_first").agg(F.array_join(lines["line"], "\n").alias("line"))
    return joined.select("file_name", F.col("_first").alias("line_no"), "line")


def headers(lines: DataFrame) -> DataFrame:
    """(file_name, names): each file's header line split at commas."""
    return lines.filter(F.col("line_no") == 1).select("file_name", F.split("line", ",", -1).alias("names"))


def missing_columns(lines: DataFrame, required: Sequence[str] = schemas.REQUIRED_COLUMNS) -> DataFrame:
    """(file_name, missing_column) for each file and required column its header lacks.

    Names match exactly, case and spaces included.
    """
    req = F.array(*[F.lit(c) for c in required])
    return headers(lines).select("file_name", F.explode(F.array_except(req, F.col("names"))).alias("missing_column"))


def _field(names: Column, fields: Column, name: str) -> Column:
    pos = F.array_position(names, F.lit(name)).cast("int")
    return F.when(pos > 0, F.get(fields, pos - 1))


def landed_fields(lines: DataFrame, columns: Sequence[str], missing_tokens: Sequence[str] = tuple(rules.MISSING_TOKENS)) -> DataFrame:
    """(file_name, line_no, <columns> as text) for each data line of each file.

    A column absent from a file's header is NULL; fields equal to a missing
    token are NULL. Files are joined to their own header (one row per file).
    """
    hdr = headers(lines)
    width = hdr.agg(F.max(F.size("names"))).first()[0] or 1  # the widest header; fields beyond it have no name
    parse_schema = ", ".join(f"_c{i} STRING" for i in range(width))
    data = lines.filter(F.col("line_no") > 1).withColumn(
        "_fields", F.from_csv(F.col("line"), parse_schema, CSV_OPTIONS)
    )
    data = data.select("file_name", "line_no", F.array(*[F.col(f"_fields._c{i}") for i in range(width)]).alias("_fields"))
    joined = data.join(broadcast_if_small(hdr), "file_name")
    cols = []
    for c in columns:
        v = _field(F.col("names"), F.col("_fields"), c)
        missing = v.isNull() | (v == F.lit(_UNQUOTED_EMPTY))
        if missing_tokens:
            missing = missing | v.isin(list(missing_tokens))
        cols.append(F.when(~missing, v).alias(c))
    return joined.select("file_name", "line_no", *cols)


def _typed(text: Column, field: T.StructField) -> Column:
    dt = field.dataType
    if isinstance(dt, T.StringType):
        return text
    if isinstance(dt, T.TimestampNTZType):
        return parse_timestamp(text, field.name)
    if isinstance(dt, (T.IntegerType, T.LongType)):
        return text.cast("decimal(38,6)").cast(dt)
    return text.cast(dt)


def typed_rows(fields: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text fields to the declared schema (no inference)."""
    return fields.select("file_name", "line_no", *[_typed(F.col(f.name), f).alias(f.name) for f in schema.fields])


def read_landed(lines: DataFrame, schema: T.StructType = T.StructType(schemas.TRANSACTION_FIELDS), required: Sequence[str] = schemas.REQUIRED_COLUMNS, missing_tokens: Sequence[str] = tuple(rules.MISSING_TOKENS)):
    """Typed rows of every file whose header has the required columns.

    Returns ``(rows, rejected)``: ``rejected`` lists (file_name,
    missing_column); none of a rejected file's lines is loaded.
    """
    if not required:
        rows = typed_rows(landed_fields(lines, schema.fieldNames(), missing_tokens), schema)
        return rows, None
    rejected = missing_columns(lines, required)
    accepted = lines.join(rejected.select("file_name").distinct(), "file_name", "left_anti")
    rows = typed_rows(landed_fields(accepted, schema.fieldNames(), missing_tokens), schema)
    return rows, rejected


def require_columns(lines: DataFrame, required: Sequence[str] = schemas.REQUIRED_COLUMNS) -> None:
    """Raise naming each file's missing required columns; pass when none is missing."""
    missing = (
        missing_columns(lines, required)
        .groupBy("file_name")
        .agg(F.array_sort(F.collect_list("missing_column")).alias("cols"))
        .orderBy("file_name")
        .collect()
    )
    if missing:
        detail = "; ".join(f"{r['file_name']}: {', '.join(r['cols'])}" for r in missing)
        raise MissingColumnsError(f"files lack required columns: {detail}")


def read_csv(spark: SparkSession, path: str, schema: T.StructType = T.StructType(schemas.TRANSACTION_FIELDS), strict: bool = False):
    """Read headed CSV files under ``path`` binding columns by header name.

    Returns ``(rows, rejected)`` as :func:`read_landed`; with ``strict`` a
    file lacking a required column raises instead.
    """
    lines = read_lines(spark, path)
    if strict:
        require_columns(lines)
    return read_landed(lines, schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files that read back by name to the same rows.

    Timestamps keep microseconds, text keeps leading and trailing spaces,
    fields with commas, quotes or line breaks are quoted, NULL is an unquoted
    empty field and an empty string a quoted one.
    """
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back files written by :func:`write_csv` into ``schema`` (text kept exactly)."""
    lines = read_lines(spark, path)
    rows, _ = read_landed(lines, schema, required=(), missing_tokens=())
    return rows.select(*schema.fieldNames())

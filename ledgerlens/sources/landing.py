"""CSV landing files, as lines, to typed bronze rows.

Landing files are read as lines ``(file_name, line)``; the parse is
a pure per-line projection (no shuffle), so it runs wherever the lines are.
Columns are taken by position.  Headers are skipped: line 1 of each file where lines
have a ``line_no``, else the lines that hold the column names.  So files are
read in splits, and a large one is shared by many tasks.  Empty lines are skipped and a trailing
carriage return is part of the line break.  Fields split on commas and a
field wrapped in double quotes loses them.  Unparsable numeric cells become
NULL, never an error; :func:`validation_report` says which and why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import BRONZE

_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_NOT_A_NUMBER = r"^\s*(?i:nan)\s*$"
_INFINITE = r"^\s*([+-]?)(?i:inf|infinity)\s*$"

N_FIELDS = len(BRONZE.fields)


def csv_scan_typed(spark: SparkSession, path: str, schema=BRONZE, mode: str = "PERMISSIVE") -> DataFrame:
    """Spark's own CSV reader under the declared schema, columns by position.

    No schema inference; header names are ignored.  In PERMISSIVE mode an
    unparsable cell becomes NULL.  Spark's reader also trims nothing and
    honours quoting; :func:`parse_bronze` is the stricter line-level parse
    with the validation report beside it.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", mode)
        .option("enforceSchema", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_landing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV files under ``path`` (``file_name, line``), in no particular order."""
    return file_lines(spark.read.option("lineSep", "\n").text(path))


def file_lines(text: DataFrame) -> DataFrame:
    """Rows of Spark's text source, batch or stream, as landing lines."""
    return text.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def is_header(line: Column) -> Column:
    """Whether a line holds the column names, in any case, also after a byte-order mark."""
    names = ",".join(BRONZE.fieldNames()).lower()
    return F.lower(F.regexp_replace(line, "^\ufeff|\r$", "")) == names


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields: headers and empty lines removed, quotes stripped."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    fields = F.transform(F.split(text, ",", -1), lambda f: F.regexp_replace(f, '^"(.*)"$', "$1"))
    place = [c for c in ("file_name", "line_no") if c in lines.columns]
    header = F.col("line_no") == 1 if "line_no" in place else is_header(F.col("line"))
    return (
        lines.filter(~header)
        .withColumn("_text", text)
        .filter(F.col("_text") != "")
        .select(*place, fields.alias("fields"))
    )


def _cell(i: int) -> Column:
    return F.get(F.col("fields"), i)


def integer_cell(cell: Column) -> Column:
    """An integer numeral (spaces around allowed) as int; anything else NULL."""
    return F.when(cell.rlike(_INTEGER), F.trim(cell).try_cast("int"))


def decimal_cell(cell: Column) -> Column:
    """A decimal numeral (exponent allowed), NaN or Infinity as double; anything else NULL."""
    sign = F.regexp_extract(cell, _INFINITE, 1)
    return (
        F.when(cell.rlike(_DECIMAL), F.trim(cell).try_cast("double"))
        .when(cell.rlike(_NOT_A_NUMBER), F.lit(float("nan")))
        .when(cell.rlike(_INFINITE), F.when(sign == "-", F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def _typed(i: int, field) -> Column:
    cell = _cell(i)
    kind = field.dataType.typeName()
    if kind == "integer":
        value = integer_cell(cell)
    elif kind == "double":
        value = decimal_cell(cell)
    else:
        value = F.nullif(cell, F.lit(""))
    return value.cast(field.dataType).alias(field.name)


def parse_bronze(lines: DataFrame) -> DataFrame:
    """Typed bronze rows, one per data line, under the fixed 11-column schema."""
    d = data_lines(lines)
    return d.select(*[_typed(i, f) for i, f in enumerate(BRONZE.fields)])


def parse_bronze_with_source(lines: DataFrame) -> DataFrame:
    """As :func:`parse_bronze`, keeping ``file_name``."""
    d = data_lines(lines)
    return d.select("file_name", *[_typed(i, f) for i, f in enumerate(BRONZE.fields)])


def validation_report(lines: DataFrame) -> DataFrame:
    """Data lines that do not fit the schema: wrong field count or unparsable numeric cells.  Lines need a ``line_no``."""
    d = data_lines(lines)
    bad = []
    for i, f in enumerate(BRONZE.fields):
        kind = f.dataType.typeName()
        if kind not in ("integer", "double"):
            continue
        cell = _cell(i)
        parsed = integer_cell(cell) if kind == "integer" else decimal_cell(cell)
        failing = cell.isNotNull() & (cell != "") & parsed.isNull()
        bad.append(F.when(failing, F.lit(f.name)))
    n_fields = F.size("fields")
    report = d.select(
        "file_name",
        "line_no",
        n_fields.cast("int").alias("n_fields"),
        F.concat_ws(",", *bad).alias("bad_columns"),
    )
    return report.filter((F.col("n_fields") != N_FIELDS) | (F.col("bad_columns") != "")).withColumn(
        "reason", F.when(F.col("n_fields") != N_FIELDS, F.lit("field_count")).otherwise(F.lit("bad_cell"))
    )

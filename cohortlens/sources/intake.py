"""Raw semicolon-delimited intake files: parse, validate, infer types, load.

Delivered files arrive as ``(file_name, line_no, line)`` rows.  All work is
column expressions over those rows, so files are parsed by every executor in
parallel and a 40,000-character junk line costs one row, nothing more.

* A line is cleaned by removing a leading byte-order mark and a trailing
  carriage return.
* Blank lines and header lines (equal to the header after cleaning) are
  skipped; every other line is a *data line*.
* A data line splits on ';' into fields; double quotes around a field are
  removed.
* Field i feeds the i-th enrolment column in that column's type: integers
  must be plain digits with an optional sign, doubles use a point as decimal
  mark (an exponent is allowed), timestamps are ``yyyy-MM-dd HH:mm:ss`` read
  as UTC.  An empty or missing field is null; text is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.schema import ENROLMENT_COLUMNS, INTAKE_HEADER
from cohortlens.sources.tables import read_enrolment_lines

BOM = "\ufeff"
INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
FIELD_COUNT = len(ENROLMENT_COLUMNS)

QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"


def _whole(pattern: str) -> str:
    """The pattern with its end at the very end of the text; ``$`` would also match before a last line break."""
    return pattern.removesuffix("$") + r"\z"


def cleaned_text(line: str | Column = "line") -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, f"^{BOM}", ""), "\r$", "")


def is_blank(text: Column) -> Column:
    return F.regexp_like(text, F.lit(r"^\s*$"))


def data_lines(lines: DataFrame, header: str = INTAKE_HEADER) -> DataFrame:
    """Lines that are neither blank nor a header, with the cleaned ``text``."""
    text = cleaned_text("line")
    return lines.select("file_name", "line_no", "line", text.alias("text")).where(
        ~is_blank(F.col("text")) & (F.col("text") != F.lit(header))
    )


def split_fields(text: str | Column = "text") -> Column:
    """The fields of a data line, with double quotes around a field removed."""
    c = F.col(text) if isinstance(text, str) else text
    return F.transform(F.split(c, ";", -1), lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))


def _parse_timestamp_utc(field: Column) -> Column:
    return F.try_to_timestamp(F.concat(field, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def parse_field(field: Column, dtype: T.DataType) -> Column:
    """The field in ``dtype``; null when empty or when it does not parse."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(F.regexp_like(field, F.lit(_whole(INT_PATTERN))), field.try_cast(dtype))
    if isinstance(dtype, T.DoubleType):
        return F.when(F.regexp_like(field, F.lit(_whole(DOUBLE_PATTERN))), field.try_cast(dtype))
    if isinstance(dtype, T.TimestampType):
        return F.when(F.regexp_like(field, F.lit(_whole(TIMESTAMP_PATTERN))), _parse_timestamp_utc(field))
    return F.when(field != F.lit(""), field)


def _fields_frame(lines: DataFrame, header: str) -> DataFrame:
    return data_lines(lines, header).select("file_name", "line_no", "line", split_fields("text").alias("fields"))


def typed_columns(fields: str = "fields") -> list[Column]:
    """The 40 enrolment columns parsed from a fields array (missing fields are null)."""
    return [
        parse_field(F.get(F.col(fields), i), dtype).cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(ENROLMENT_COLUMNS)
    ]


def scan_lines(lines: DataFrame, header: str = INTAKE_HEADER) -> DataFrame:
    """Every data line as a typed enrolment row, keyed by ``file_name, line_no``.

    Fields that do not parse are null; fields past the 40th are ignored.
    """
    return _fields_frame(lines, header).select("file_name", "line_no", *typed_columns())


def classify_lines(lines: DataFrame, header: str = INTAKE_HEADER) -> DataFrame:
    """Data lines with their typed columns and a rejection ``reason``.

    ``reason`` is 'field_count' when the line does not split into exactly 40
    fields, 'bad_value' when a non-empty field does not parse in its column's
    type, and null for an accepted line.  Outcome text is not checked.
    """
    parsed = _fields_frame(lines, header).select("file_name", "line_no", "line", "fields", *typed_columns())
    bad = F.lit(False)
    for i, (name, dtype) in enumerate(ENROLMENT_COLUMNS):
        if not isinstance(dtype, T.StringType):
            bad = bad | ((F.get(F.col("fields"), i) != F.lit("")) & F.col(name).isNull())
    reason = (
        F.when(F.size("fields") != F.lit(FIELD_COUNT), F.lit("field_count"))
        .when(bad, F.lit("bad_value"))
    )
    return parsed.select("file_name", "line_no", "line", reason.alias("reason"), *[n for n, _ in ENROLMENT_COLUMNS])


def quarantined_lines(lines: DataFrame, header: str = INTAKE_HEADER) -> DataFrame:
    """Rejected data lines as stored, with the reason."""
    return classify_lines(lines, header).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def infer_schema(lines: DataFrame, header: str = INTAKE_HEADER) -> DataFrame:
    """Infer a type per header column from the data lines that have exactly 40 fields.

    A column is int when every non-empty value is an integer in 32-bit range,
    else bigint when all fit 64 bits, else double when all are numbers with
    an optional point and exponent, else timestamp when all are
    ``yyyy-MM-dd HH:mm:ss``, else string; a column without values is string.
    Fields are exploded with their position and reduced by one grouped
    aggregation over the 40 positions, which Spark combines map-side.
    """
    names = header.split(";")
    rows = _fields_frame(lines, header).where(F.size("fields") == F.lit(len(names)))
    values = rows.select(F.posexplode("fields").alias("pos", "v")).where(F.col("v") != F.lit(""))
    v = F.col("v")
    integer = F.regexp_like(v, F.lit(_whole(INT_PATTERN)))
    flags = values.groupBy("pos").agg(
        F.bool_and(integer & v.try_cast(T.IntegerType()).isNotNull()).alias("is_int"),
        F.bool_and(integer & v.try_cast(T.LongType()).isNotNull()).alias("is_long"),
        F.bool_and(F.regexp_like(v, F.lit(_whole(DOUBLE_PATTERN)))).alias("is_double"),
        F.bool_and(F.regexp_like(v, F.lit(_whole(TIMESTAMP_PATTERN))) & _parse_timestamp_utc(v).isNotNull()).alias("is_ts"),
    )
    inferred = (
        F.when(F.col("is_int").isNull(), F.lit("string"))
        .when(F.col("is_int"), F.lit("int"))
        .when(F.col("is_long"), F.lit("bigint"))
        .when(F.col("is_double"), F.lit("double"))
        .when(F.col("is_ts"), F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )
    spark = lines.sparkSession
    header_cols = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "pos int, column string")
    return (
        header_cols.join(flags, "pos", "left")
        .select((F.col("pos") + 1).cast(T.IntegerType()).alias("position"), "column", inferred.alias("inferred_type"))
        .orderBy("position")
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    """The typed rows of the lines that pass validation."""
    return classified.where(F.col("reason").isNull()).select(*[n for n, _ in ENROLMENT_COLUMNS])


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The lines that fail validation, as stored, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def validate_intake(lines: DataFrame, output_dir: str, header: str = INTAKE_HEADER) -> DataFrame:
    """Part the data lines into a typed table and a quarantine table, and return the latter read back.

    Writes ``<output>/classified`` (every data line with its typed columns and
    reason), from which ``<output>/enrolments`` and ``<output>/quarantine`` are
    derived, so the text is parsed once.  A rerun replaces all three.
    """
    spark = lines.sparkSession
    classified = classify_lines(lines, header)
    classified.write.mode("overwrite").parquet(f"{output_dir}/classified")
    stored = spark.read.schema(classified.schema).parquet(f"{output_dir}/classified")
    accepted_rows(stored).write.mode("overwrite").parquet(f"{output_dir}/enrolments")
    rejected_lines(stored).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{output_dir}/quarantine")


def intake_load_job(spark: SparkSession, lines_path: str, output_dir: str, header: str = INTAKE_HEADER) -> DataFrame:
    """Load delivered intake lines into a typed enrolment table and a quarantine table.

    Writes the tables of :func:`validate_intake` and returns ``data_lines,
    loaded_rows, quarantined_rows`` per delivered file.  A file with only a
    header or blank lines has a row of zeros.
    """
    lines = read_enrolment_lines(spark, lines_path)
    validate_intake(lines, output_dir, header)
    judged = spark.read.parquet(f"{output_dir}/classified").select("file_name", F.lit(1).alias("data"), F.col("reason").isNotNull().cast("int").alias("bad"))
    delivered = lines.select("file_name", F.lit(0).alias("data"), F.lit(0).alias("bad"))
    counts = judged.unionByName(delivered).groupBy("file_name").agg(
        F.sum("data").alias("data_lines"),
        F.sum(F.col("data") - F.col("bad")).alias("loaded_rows"),
        F.sum("bad").alias("quarantined_rows"),
    )
    counts.write.mode("overwrite").parquet(f"{output_dir}/file_counts")
    return spark.read.schema(
        "file_name string, data_lines bigint, loaded_rows bigint, quarantined_rows bigint"
    ).parquet(f"{output_dir}/file_counts")


# --- Reference SQL (DuckDB, over a view named enrolment_lines) ---------------------------------

def _sql_quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_SQL_DATA_LINES = f"""
WITH l AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS text
  FROM enrolment_lines
), d AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(text, ';'), lambda f: regexp_replace(f, '^"(.*)"$', '\\1')) AS fields
  FROM l
  WHERE NOT regexp_full_match(text, '\\s*') AND text <> {_sql_quote(INTAKE_HEADER)}
)"""

_SQL_TYPES = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.DoubleType: "DOUBLE", T.TimestampType: "TIMESTAMP"}


def _sql_field(i: int, dtype: T.DataType) -> str:
    f = f"fields[{i + 1}]"
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS {_SQL_TYPES[type(dtype)]}) END"
    if isinstance(dtype, T.DoubleType):
        pattern = DOUBLE_PATTERN[1:-1]
        return f"CASE WHEN regexp_full_match({f}, '{pattern}') THEN TRY_CAST({f} AS DOUBLE) END"
    if isinstance(dtype, T.TimestampType):
        pattern = TIMESTAMP_PATTERN[1:-1]
        return f"CASE WHEN regexp_full_match({f}, '{pattern}') THEN TRY_CAST({f} AS TIMESTAMP) END"
    return f"CASE WHEN {f} <> '' THEN {f} END"


_SQL_TYPED = ",\n       ".join(f"{_sql_field(i, t)} AS {n}" for i, (n, t) in enumerate(ENROLMENT_COLUMNS))

SCAN_LINES_SQL = f"""{_SQL_DATA_LINES}
SELECT file_name, line_no,
       {_SQL_TYPED}
FROM d
"""

_SQL_BAD = " OR ".join(
    f"(coalesce(fields[{i + 1}], '') <> '' AND ({_sql_field(i, t)}) IS NULL)"
    for i, (n, t) in enumerate(ENROLMENT_COLUMNS)
    if not isinstance(t, T.StringType)
)

QUARANTINED_LINES_SQL = f"""{_SQL_DATA_LINES},
r AS (
  SELECT file_name, line_no, line,
         CASE WHEN len(fields) <> {FIELD_COUNT} THEN 'field_count'
              WHEN {_SQL_BAD} THEN 'bad_value' END AS reason
  FROM d
)
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""

_SQL_NAMES = ", ".join(f"({i}, {_sql_quote(n)})" for i, n in enumerate(INTAKE_HEADER.split(";")))

INFER_SCHEMA_SQL = f"""{_SQL_DATA_LINES},
v AS (
  SELECT unnest(generate_series(0, {FIELD_COUNT - 1})) AS pos, fields FROM d WHERE len(fields) = {FIELD_COUNT}
), x AS (SELECT pos, fields[pos + 1] AS v FROM v),
f AS (
  SELECT pos,
         bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS is_int,
         bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS is_long,
         bool_and(regexp_full_match(v, '{DOUBLE_PATTERN[1:-1]}')) AS is_double,
         bool_and(regexp_full_match(v, '{TIMESTAMP_PATTERN[1:-1]}') AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL) AS is_ts
  FROM x WHERE v <> '' GROUP BY pos
), names(pos, name) AS (VALUES {_SQL_NAMES})
SELECT CAST(names.pos + 1 AS INTEGER) AS position, names.name AS "column",
       CASE WHEN f.is_int IS NULL THEN 'string' WHEN f.is_int THEN 'int' WHEN f.is_long THEN 'bigint'
            WHEN f.is_double THEN 'double' WHEN f.is_ts THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM names LEFT JOIN f ON f.pos = names.pos
ORDER BY position
"""

INTAKE_FILE_COUNTS_SQL = f"""{_SQL_DATA_LINES},
r AS (
  SELECT file_name,
         CASE WHEN len(fields) <> {FIELD_COUNT} THEN 'field_count'
              WHEN {_SQL_BAD} THEN 'bad_value' END AS reason
  FROM d
)
SELECT f.file_name, count(r.file_name) AS data_lines,
       count(r.file_name) FILTER (WHERE reason IS NULL) AS loaded_rows,
       count(r.file_name) FILTER (WHERE reason IS NOT NULL) AS quarantined_rows
FROM (SELECT DISTINCT file_name FROM enrolment_lines) f LEFT JOIN r ON r.file_name = f.file_name GROUP BY f.file_name
"""

ACCEPTED_ROWS_SQL = f"""{_SQL_DATA_LINES},
r AS (
  SELECT *, CASE WHEN len(fields) <> {FIELD_COUNT} THEN 'field_count'
                 WHEN {_SQL_BAD} THEN 'bad_value' END AS reason
  FROM d
)
SELECT {", ".join(f"{_sql_field(i, t)} AS {n}" for i, (n, t) in enumerate(ENROLMENT_COLUMNS))}
FROM r WHERE reason IS NULL
"""

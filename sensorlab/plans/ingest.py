"""Ingest jobs for delivered CSV reading files.

Lines are parsed and written once, as a table with one partition for the typed
readings and one for the quarantine of rejected lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlab.sources import delivered_csv as csv
from sensorlab.sources import tables
from sensorlab.sources.csv_files import TIME_FORMAT, csv_scan
from sensorlab.sources.sinks import written
from sensorlab.sources.upsert import BUCKETS, upsert_latest_group
from sensorlab.workspace import join_path, run_dir


def parsed_lines(spark: SparkSession, lines: DataFrame, features, folder: str) -> DataFrame:
    """Parse ``lines`` once into the table ``lines`` of ``folder``, accepted and rejected ones apart."""
    parsed = csv.parse_lines(lines, features)
    path = join_path(folder, "lines")
    # Only a rejected line keeps its text.
    rejected = F.col("reason").isNotNull()
    (parsed.withColumn("line", F.when(rejected, F.col("line"))).withColumn("accepted", ~rejected)
     .write.partitionBy("accepted").parquet(path))
    return spark.read.schema(parsed.schema.add("accepted", "boolean")).parquet(path)


def ingest(spark: SparkSession, lines: DataFrame, features, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines``; write and return (readings, quarantine) under ``folder``."""
    parsed = parsed_lines(spark, lines, features, folder)
    return csv.accepted(parsed.where("accepted"), features), csv.rejected(parsed.where("not accepted"))


def readings_csv_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed readings from every delivered line, bad lines quarantined."""
    features = tables.sensor_columns(spark, tables_dir)
    folder = out_dir if out_dir is not None else run_dir(spark, "readings_csv_ingest")
    good, _ = ingest(spark, tables.reading_files(spark, tables_dir), features, folder)
    return good


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered lines that fail to parse, with the reason for each."""
    features = tables.sensor_columns(spark, tables_dir)
    return csv.rejected(csv.parse_lines(tables.reading_files(spark, tables_dir), features))


def readings_file_merge(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                        quarantine_path: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Upsert each file's latest delivery into the readings table, replacing older deliveries.

    Running it again over the same or more deliveries gives the table the
    whole input defines; rejected lines of the kept deliveries go to the
    quarantine table.  ``buckets`` fixes how both tables are partitioned; keep
    it for every later run.
    """
    features = tables.sensor_columns(spark, tables_dir)
    folder = run_dir(spark, "readings_file_merge")
    path = table_path if table_path is not None else join_path(folder, "readings")
    qpath = quarantine_path if quarantine_path is not None else join_path(folder, "quarantine")
    lines = csv.latest_deliveries(tables.reading_files(spark, tables_dir))
    parsed = parsed_lines(spark, lines, features, folder)
    key = ("file_name", "received_at")
    upsert_latest_group(spark, qpath, csv.rejected(parsed.where("not accepted")), *key, lines, buckets)
    return upsert_latest_group(spark, path, csv.accepted(parsed.where("accepted"), features), *key, lines, buckets)


def load_readings_csv(spark: SparkSession, path: str, features, out_dir: str | None = None, key: str = "record_id",
                      texts=("unit_code", "status")) -> DataFrame:
    """Load a folder of CSV readings by its header and keep it as a typed table.

    Types are inferred from the values, except where a value could mislead:
    sensors are doubles even if all their numbers are whole, the key is a
    long, and ``texts`` stay as written.  Quoted texts may hold line breaks, so
    a file is read by one task; deliver large data as many files.
    """
    fixed = {key: T.LongType(), **dict.fromkeys(texts, T.StringType()), **dict.fromkeys(features, T.DoubleType())}
    # With a null value that no text has, only unquoted empty fields are null and quoted ones are empty texts.
    options = {"multiLine": True, "escape": '"', "timestampFormat": TIME_FORMAT, "nullValue": "\uffff\0"}
    inferred = csv_scan(spark, path, **options).schema
    schema = T.StructType([T.StructField(f.name, fixed.get(f.name, f.dataType)) for f in inferred])
    return written(spark, csv_scan(spark, path, schema, **options), "load_readings_csv", out_dir, "readings")


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed, line by line, when a file was delivered again."""
    return csv.redelivered_changes(tables.reading_files(spark, tables_dir))


def csv_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inferred type of each column of every delivery."""
    return csv.schema_inference(tables.reading_files(spark, tables_dir))


def file_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's header checked against the sensor catalogue plus status."""
    features = tables.sensor_columns(spark, tables_dir)
    return csv.header_check(tables.reading_files(spark, tables_dir), features)


# Reference SQL (DuckDB) for the ingest jobs.
_SENSOR_NAMES = ["power_range_sensor_1", "power_range_sensor_2", "power_range_sensor_3",
                 "power_range_sensor_4", "pressure_sensor_1", "pressure_sensor_2",
                 "pressure_sensor_3", "pressure_sensor_4", "vibration_sensor_1",
                 "vibration_sensor_2", "vibration_sensor_3", "vibration_sensor_4"]
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_UNQUOTE = ("lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
            "THEN substr(f, 2, length(f) - 2) ELSE f END")

_BODY = f"""
raw AS (
  SELECT file_name, received_at, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t0
  FROM reading_files),
lines AS (
  SELECT *, CASE WHEN line_no = 1 AND starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS t
  FROM raw),
hdr AS (
  SELECT file_name, received_at, t AS header_text,
         list_transform(string_split(t, ','), {_UNQUOTE}) AS names
  FROM lines WHERE line_no = 1),
body AS (
  SELECT l.file_name, l.received_at, l.line_no, l.line, h.names,
         list_transform(string_split(l.t, ','), {_UNQUOTE}) AS fs
  FROM lines l JOIN hdr h USING (file_name, received_at)
  WHERE l.line_no > 1 AND l.t <> '' AND l.t <> h.header_text)"""


def _sensor_sql(i: int, name: str) -> tuple[str, str]:
    t = f"trim(fs[list_position(names, '{name}')])"
    value = (f"CASE WHEN {t} IS NULL OR {t} = '' THEN NULL WHEN {t} = 'NaN' THEN 'NaN'::DOUBLE "
             f"WHEN regexp_full_match({t}, '{_NUMBER}') THEN {t}::DOUBLE END AS {name}")
    bad = f"({t} IS NOT NULL AND {t} <> '' AND {t} <> 'NaN' AND NOT regexp_full_match({t}, '{_NUMBER}'))"
    return value, bad


_VALUES = [_sensor_sql(i, n) for i, n in enumerate(_SENSOR_NAMES)]

_PARSED = f"""
WITH {_BODY},
parsed AS (
  SELECT file_name, received_at, line_no, line,
         CASE WHEN len(fs) <> 13 THEN 'field_count'
              WHEN {' OR '.join(b for _, b in _VALUES)} THEN 'bad_number' END AS reason,
         nullif(fs[list_position(names, 'status')], '') AS status,
         {', '.join(v for v, _ in _VALUES)}
  FROM body)"""

READINGS_CSV_INGEST_SQL = f"""{_PARSED}
SELECT file_name, received_at, line_no, status, {', '.join(_SENSOR_NAMES)}
FROM parsed WHERE reason IS NULL
"""

INGEST_REJECTS_SQL = f"""{_PARSED}
SELECT file_name, received_at, line_no, reason, line FROM parsed WHERE reason IS NOT NULL
"""

READINGS_FILE_MERGE_SQL = f"""{_PARSED}
SELECT file_name, received_at, line_no, status, {', '.join(_SENSOR_NAMES)}
FROM parsed WHERE reason IS NULL
  AND received_at = (SELECT max(received_at) FROM reading_files r WHERE r.file_name = parsed.file_name)
"""

REDELIVERY_CHANGES_SQL = """
WITH pairs AS (
  SELECT * FROM (
    SELECT file_name, received_at,
           lag(received_at) OVER (PARTITION BY file_name ORDER BY received_at) AS previous_received_at
    FROM (SELECT DISTINCT file_name, received_at FROM reading_files))
  WHERE previous_received_at IS NOT NULL),
new AS (SELECT p.*, line_no, line FROM reading_files JOIN pairs p USING (file_name, received_at)),
old AS (SELECT p.*, line_no, line FROM reading_files r
        JOIN pairs p ON r.file_name = p.file_name AND r.received_at = p.previous_received_at)
SELECT file_name, received_at, previous_received_at, line_no,
       CASE WHEN old.line IS NULL THEN 'added' WHEN new.line IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.line AS old_line, new.line AS new_line
FROM new FULL JOIN old USING (file_name, received_at, previous_received_at, line_no)
WHERE old.line IS DISTINCT FROM new.line
"""

_INT = "[+-]?[0-9]+"

CSV_SCHEMA_INFERENCE_SQL = f"""
WITH {_BODY},
cells AS (
  SELECT file_name, received_at, CAST(p AS INTEGER) AS position, trim(fs[p]) AS v
  FROM (SELECT *, unnest(range(1, 14)) AS p FROM body WHERE len(fs) = 13)),
kinds AS (
  SELECT file_name, received_at, position,
         bool_and(regexp_full_match(v, '{_INT}') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS all_int,
         bool_and(regexp_full_match(v, '{_NUMBER}') OR v = 'NaN') AS all_num
  FROM cells WHERE v <> '' GROUP BY ALL),
positions AS (
  SELECT file_name, received_at, CAST(p AS INTEGER) AS position, names[p] AS column_name
  FROM (SELECT *, unnest(range(1, len(names) + 1)) AS p FROM hdr))
SELECT p.file_name, p.received_at, p.position, p.column_name,
       CASE WHEN k.all_int THEN 'int' WHEN k.all_num THEN 'double' ELSE 'string' END AS inferred_type
FROM positions p LEFT JOIN kinds k USING (file_name, received_at, position)
"""

_EXPECTED = "['status', " + ", ".join(f"'{n}'" for n in _SENSOR_NAMES) + "]"

FILE_HEADER_CHECK_SQL = f"""
WITH {_BODY}
SELECT file_name, received_at,
       CAST(nullif(list_position(names, 'status'), 0) AS INTEGER) AS status_position,
       list_filter({_EXPECTED}, lambda e: NOT list_contains(names, e)) AS missing_columns,
       list_filter(names, lambda n: NOT list_contains({_EXPECTED}, n)) AS unexpected_columns,
       len(list_filter({_EXPECTED}, lambda e: NOT list_contains(names, e))) = 0
         AND len(list_filter(names, lambda n: NOT list_contains({_EXPECTED}, n))) = 0
         AND len(names) = 13 AS header_ok
FROM hdr
"""

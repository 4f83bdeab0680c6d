"""Employee import jobs: delimited and JSON-lines files into typed catalog
tables, partition appends, positional appends and a conflict report.

Input is a table of file lines ``(path, line_no, line)`` as produced by
:func:`quarry.sources.files.number_lines`, so every rejected line can
be quarantined with its file and line number. Lines are parsed with column
expressions (split, regex guards, ``from_json``) in one narrow pass.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.session import read_table, scratch_path
from quarry.sources.files import LINE_PLACE, number_lines, number_placed_lines
from quarry.sources.tables import (
    append_rows,
    create_external_table,
    insert_partition,
    overwrite_table,
    qualified,
    write_table,
)

CSV_HEADER = "EmployeeID,FirstName,Title,State,Laptop"
MORE_NAMES_HEADER = "EmployeeID,FirstName,Title,State,Preference"
FIELDS = ["EmployeeID", "FirstName", "Title", "State", "Laptop"]
JSON_FIELDS = ["EmployeeID", "FirstName", "Laptop", "State", "Title"]


def parse_delimited(
    lines: DataFrame, headers: list[str], sep: str = ",", kept: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Typed employee rows and quarantined lines from delimited lines.

    Every line equal to a header and every empty line is removed wherever it
    stands. A line is valid with exactly five fields (split on every ``sep``,
    no trimming, no quote handling) and a first field of digits within 64-bit
    range. Returns ``(rows, quarantine(path, line_no, line, reason))``; rows
    begin with the columns ``kept`` of ``lines``.
    """
    fields = F.split(F.col("line"), sep, -1)
    body = lines.where(~F.col("line").isin(*headers) & (F.col("line") != ""))
    ident = F.when(fields[0].rlike(r"\A[0-9]+\z"), fields[0].try_cast("bigint"))
    tagged = body.select(
        "path", "line_no", "line",
        ident.alias("EmployeeID"),
        *[F.when(F.size(fields) == 5, fields[i]).alias(name) for i, name in enumerate(FIELDS) if i > 0],
        F.when(F.size(fields) != 5, F.lit("field count"))
        .when(ident.isNull(), F.lit("employee id"))
        .alias("reason"),
    )
    rows = tagged.where(F.col("reason").isNull()).select(*kept, *FIELDS)
    quarantine = tagged.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    return rows, quarantine


def parse_json_lines(lines: DataFrame, kept: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Typed rows (columns in name order) and quarantined lines from JSON lines.

    A missing key or JSON null gives NULL. ``EmployeeID`` is kept when it is
    an integer number or a string of digits; anything else gives NULL.
    """
    schema = "EmployeeID string, FirstName string, Laptop string, State string, Title string, _corrupt string"
    parsed = lines.where("line <> ''").select(
        "path", "line_no", "line",
        F.from_json("line", schema, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}).alias("j"),
    )
    # Strict JSON: one object with quoted names and nothing after it.
    whole = F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]")))
    strict = F.schema_of_variant(F.try_variant_get(whole, "$[0]", "variant")).startswith("OBJECT")
    strict = strict & F.try_variant_get(whole, "$[1]", "variant").isNull()
    is_object = F.coalesce(strict, F.lit(False)) & F.col("j").isNotNull() & F.col("j._corrupt").isNull()
    ident = F.col("j.EmployeeID")
    number = F.schema_of_variant(F.try_variant_get(F.try_parse_json("line"), "$.EmployeeID", "variant")) == "BIGINT"
    rows = parsed.where(is_object).select(
        *kept,
        F.when(number | ident.rlike(r"\A[0-9]+\z"), ident.try_cast("bigint")).alias("EmployeeID"),
        *[F.col(f"j.{c}").alias(c) for c in JSON_FIELDS[1:]],
    )
    quarantine = parsed.where(~is_object).select("path", "line_no", "line", F.lit("not a JSON object").alias("reason"))
    return rows, quarantine


def _of_kind(lines: DataFrame, suffix: str) -> DataFrame:
    return lines.where(F.col("path").endswith(suffix))


def import_csv(lines: DataFrame, table: str = "employees") -> DataFrame:
    """Overwrite the managed ORC employee table with the valid ``.csv`` lines;
    quarantine the rest. Returns the table."""
    return import_csv_lines(_of_kind(lines, ".csv"), table)


def import_csv_lines(lines: DataFrame, table: str = "employees") -> DataFrame:
    """Overwrite the managed ORC employee table with the valid lines of
    employee CSV files (header and empty lines removed); quarantine the rest
    with path, line number and reason. Returns the table."""
    rows, quarantine = parse_delimited(lines, [CSV_HEADER])
    full = overwrite_table(rows, table, fmt="orc")
    write_table(quarantine, f"{table.split('.')[-1]}_quarantine", fmt="parquet")
    return lines.sparkSession.table(full)


def import_csv_folder(
    spark: SparkSession,
    folder: str,
    table: str = "employees",
    origin: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Import a folder of employee CSV files.

    The folder is registered as an external table of raw lines if it has none
    yet. The table, named for the folder, is read with line numbers, new files
    included, and the valid lines replace the rows of the managed ORC table.
    Where the files are parts of others, ``origin`` turns path and line number
    into those of the whole files.
    """
    name = f"employee_csv_{hashlib.md5(folder.encode()).hexdigest()[:12]}"
    options = {"recursiveFileLookup": "true", "lineSep": "\n"}
    source = create_external_table(spark, name, "line string", folder, fmt="text", options=options)
    spark.catalog.refreshTable(source)
    lines = number_lines(spark.table(source), "line")
    return import_csv_lines(origin(lines) if origin else lines, table)


def parse_drop(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed employee rows and quarantined lines of ``.csv``, ``.txt`` and ``.json`` files.

    Rows keep their path and line number; the Preference column of ``.txt``
    files lands in Laptop. All other lines are quarantined with a reason,
    JSON objects without a plain number as EmployeeID among them.
    """
    place = ("path", "line_no")
    delimited = F.col("path").endswith(".csv") | F.col("path").endswith(".txt")
    rows, bad = parse_delimited(lines.where(delimited), [CSV_HEADER, MORE_NAMES_HEADER], kept=place)
    objects, no_objects = parse_json_lines(_of_kind(lines, ".json"), kept=(*place, "line"))
    # A minus sign makes no plain number, not even before a zero.
    minus_zero = (F.col("EmployeeID") == 0) & F.col("line").rlike(r'"EmployeeID"\s*:\s*-0')
    plain = F.coalesce((F.col("EmployeeID") >= 0) & ~minus_zero, F.lit(False))
    reason = F.lit("employee id").alias("reason")
    quarantine = bad.union(no_objects).union(objects.where(~plain).select(*place, "line", reason)).union(
        lines.where(~delimited & ~F.col("path").endswith(".json")).select(*place, "line", F.lit("file kind"))
    )
    return rows.unionByName(objects.where(plain).drop("line")), quarantine


def import_drop(lines: DataFrame, table: str = "employee_drop") -> DataFrame:
    """Replace an employee table by one delivery of files, see ``parse_drop``. Returns the table."""
    loaded, quarantine = parse_drop(lines)
    full = overwrite_table(loaded, table, fmt="orc")
    write_table(quarantine, f"{table.split('.')[-1]}_quarantine", fmt="parquet")
    return lines.sparkSession.table(full)


def load_new_files(
    spark: SparkSession,
    folder: str,
    table_dir: str,
    checkpoint: str,
    origin: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Add the employee files that have come to ``folder`` since the last run to the table at ``table_dir``.

    The stream's checkpoint records the files already loaded. Each run that
    finds new ones writes a partition of its own, ``rows/run=<n>``, and one of
    quarantined lines beside it; earlier ones are never touched. A run that
    breaks off is repeated with the same files and replaces its own partition
    only. ``origin`` is as in ``import_csv_folder``.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = number_placed_lines(batch)
        loaded, quarantine = parse_drop(origin(lines) if origin else lines)
        for name, part in (("rows", loaded), ("quarantine", quarantine)):
            part.write.mode("overwrite").parquet(f"{table_dir}/{name}/run={batch_id + 1}")

    # Files may be older than those of earlier runs.
    files = spark.readStream.option("recursiveFileLookup", True).option("lineSep", "\n").option("maxFileAge", "36500d").text(folder)
    writer = files.selectExpr(*LINE_PLACE, "value AS line").writeStream.foreachBatch(load)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def loaded_employees(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows loaded so far, with the ``run`` that added them."""
    schema = "path string, line_no bigint, EmployeeID bigint, FirstName string, Title string, State string, Laptop string, run int"
    rows = spark.read.schema(schema).parquet(f"{table_dir}/rows")
    return rows.select("run", *[c for c in rows.columns if c != "run"])


def append_more_names(lines: DataFrame, table: str) -> DataFrame:
    """Append valid ``.txt`` lines to an existing employee table by position
    (their Preference column lands in Laptop). Returns the table."""
    rows, quarantine = parse_delimited(_of_kind(lines, ".txt"), [CSV_HEADER, MORE_NAMES_HEADER])
    full = append_rows(rows, table)
    write_table(quarantine, f"{table.split('.')[-1]}_more_quarantine", fmt="parquet")
    return lines.sparkSession.table(full)


def record_conflicts(records: DataFrame) -> DataFrame:
    """``EmployeeID, n_records, n_variants, n_laptops`` for employees whose
    records disagree (two or more distinct FirstName, Title, State, Laptop)."""
    variant = F.struct("FirstName", "Title", "State", "Laptop")
    per_emp = records.groupBy("EmployeeID").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct(variant).alias("n_variants"),
        F.count_distinct("Laptop").alias("n_laptops"),
    )
    return per_emp.where(F.col("n_variants") >= 2)


# --- jobs over the tables of a data folder -----------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_files")


def _fresh(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:8]}"


def csv_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ``.csv`` employee lines in a managed ORC table."""
    return import_csv(_lines(spark, data_dir), "employees")


def parquet_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a managed and an external Parquet employee table; return the external one."""
    rows, _ = parse_delimited(_of_kind(_lines(spark, data_dir), ".csv"), [CSV_HEADER])
    overwrite_table(rows, "employees_parquet", fmt="parquet")
    location = scratch_path(spark, "employees-external")
    external = overwrite_table(rows, _fresh("employees_external"), fmt="parquet", location=location)
    return spark.table(external)


def state_partition_append_job(spark: SparkSession, data_dir: str, state: str = "PA") -> DataFrame:
    """Append one state's employees to its partition of a fresh state-partitioned table."""
    rows, _ = parse_delimited(_of_kind(_lines(spark, data_dir), ".csv"), [CSV_HEADER])
    chosen = rows.where(F.col("State") == state).select("EmployeeID", "FirstName", "Title", "Laptop")
    full = insert_partition(chosen, _fresh("employees_by_state"), "State", state)
    return spark.table(full).where(F.col("State") == state)


def json_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the ``.json`` employee lines; other lines quarantined."""
    rows, quarantine = parse_json_lines(_of_kind(_lines(spark, data_dir), ".json"))
    write_table(quarantine, "employees_json_quarantine", fmt="parquet")
    return rows


def more_names_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee table after appending the ``.txt`` files by position."""
    lines = _lines(spark, data_dir)
    table = _fresh("employees_all")
    import_csv(lines, table)
    return append_more_names(lines, qualified(spark, table))


def drop_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One delivery of employee files of all kinds in one table."""
    return import_drop(read_table(spark, data_dir, "staff_drop_lines"))


def record_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose records disagree across import files."""
    return record_conflicts(more_names_append_job(spark, data_dir))


# --- the same results as DuckDB SQL over the tables, registered as views by name ---

_CSV_ROWS = """
WITH l AS (
  SELECT string_split(line, ',') AS f FROM staff_files
  WHERE path LIKE '%.csv' AND line <> 'EmployeeID,FirstName,Title,State,Laptop' AND line <> ''
),
csv_rows AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS EmployeeID, f[2] AS FirstName, f[3] AS Title, f[4] AS State, f[5] AS Laptop
  FROM l WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
),
lt AS (
  SELECT string_split(line, ',') AS f FROM staff_files
  WHERE path LIKE '%.txt' AND line NOT IN ('EmployeeID,FirstName,Title,State,Laptop',
                                           'EmployeeID,FirstName,Title,State,Preference') AND line <> ''
),
all_rows AS (
  SELECT * FROM csv_rows
  UNION ALL
  SELECT TRY_CAST(f[1] AS BIGINT), f[2], f[3], f[4], f[5]
  FROM lt WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
)
"""

CSV_IMPORT_SQL = _CSV_ROWS + "SELECT * FROM csv_rows"

PARQUET_TABLES_SQL = CSV_IMPORT_SQL

STATE_PARTITION_APPEND_SQL = _CSV_ROWS + """
SELECT EmployeeID, FirstName, Title, Laptop, State FROM csv_rows WHERE State = 'PA'"""

MORE_NAMES_APPEND_SQL = _CSV_ROWS + "SELECT * FROM all_rows"

RECORD_CONFLICTS_SQL = _CSV_ROWS + """
SELECT EmployeeID, CAST(COUNT(*) AS BIGINT) AS n_records,
       CAST(COUNT(DISTINCT (FirstName, Title, State, Laptop)) AS BIGINT) AS n_variants,
       CAST(COUNT(DISTINCT Laptop) AS BIGINT) AS n_laptops
FROM all_rows GROUP BY EmployeeID
HAVING COUNT(DISTINCT (FirstName, Title, State, Laptop)) >= 2"""

JSON_IMPORT_SQL = """
SELECT CASE WHEN json_type(line, '$.EmployeeID') IN ('UBIGINT', 'BIGINT')
                 AND regexp_full_match(json_extract(line, '$.EmployeeID')::VARCHAR, '[0-9]+')
            THEN TRY_CAST(json_extract(line, '$.EmployeeID')::VARCHAR AS BIGINT)
            WHEN json_type(line, '$.EmployeeID') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(line, '$.EmployeeID'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(line, '$.EmployeeID') AS BIGINT) END AS EmployeeID,
       json_extract_string(line, '$.FirstName') AS FirstName,
       json_extract_string(line, '$.Laptop') AS Laptop,
       json_extract_string(line, '$.State') AS State,
       json_extract_string(line, '$.Title') AS Title
FROM staff_files
WHERE path LIKE '%.json' AND trim(line) <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'"""

DROP_IMPORT_SQL = """
WITH f AS (
  SELECT *, string_split(line, ',') AS f FROM staff_drop_lines WHERE path LIKE '%.csv' OR path LIKE '%.txt'
),
j AS (
  SELECT path, line_no, line, json_extract(line, '$.EmployeeID')::VARCHAR AS id
  FROM staff_drop_lines WHERE path LIKE '%.json' AND json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT path, line_no, TRY_CAST(f[1] AS BIGINT) AS EmployeeID, f[2] AS FirstName, f[3] AS Title, f[4] AS State, f[5] AS Laptop
FROM f WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
UNION ALL
SELECT path, line_no, TRY_CAST(trim(id, '"') AS BIGINT), json_extract_string(line, '$.FirstName'),
       json_extract_string(line, '$.Title'), json_extract_string(line, '$.State'), json_extract_string(line, '$.Laptop')
FROM j WHERE regexp_full_match(id, '[0-9]+|"[0-9]+"') AND TRY_CAST(trim(id, '"') AS BIGINT) IS NOT NULL"""

"""Landed delimited transaction files: typed read, quarantine and curation.

Input is a line table ``(file_name, line_no, line)`` with one row per physical
line of each landed file. A file's delimiter is tab when its first line holds a
tab, else comma. Lines are split without quoting and bound by position to the
eleven transaction columns; ``\\N`` and missing cells are null.

The per-file delimiter is a one-row-per-file table joined back on
``file_name``. It is made first, so its size is known when the join is planned:
it is broadcast when small, and raw text isn't shuffled. With very many files
the join is a shuffle join with skew splitting, so a file with a third of all
lines is still read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parsing import NULL_TOKEN, is_bad_double, is_bad_int, parse_double, parse_int
from ledgerline.sources.tables import RAW_TX_SCHEMA, TX_COLUMNS, TX_DOUBLE_COLUMNS, TX_INT_COLUMNS

LINEAGE = ["file_name", "line_no"]


def file_delimiters(lines: DataFrame) -> DataFrame:
    """One row per file: its delimiter, decided by its first line."""
    return (lines.filter(F.col("line_no") == 1)
            .select("file_name",
                    F.when(F.col("line").contains("\t"), F.lit("\t")).otherwise(F.lit(",")).alias("_delim")))


def _split_lines(lines: DataFrame) -> DataFrame:
    """Attach delimiter, drop one trailing CR, skip empty and header lines, split."""
    delims = file_delimiters(lines).persist()
    delims.count()
    header = (F.when(F.col("_delim") == "\t", F.lit("\t".join(TX_COLUMNS)))
              .otherwise(F.lit(",".join(TX_COLUMNS))))
    joined = (lines.join(delims, "file_name", "left")
              .withColumn("_delim", F.coalesce(F.col("_delim"), F.lit(",")))
              .withColumn("line", F.regexp_replace(F.col("line"), r"\r\z", "")))
    kept = joined.filter((F.col("line") != "") & (F.col("line") != header))
    return kept.withColumn("_cells", F.when(F.col("_delim") == "\t", split_cells(F.col("line"), "\t"))
                           .otherwise(split_cells(F.col("line"), ",")))


def split_cells(line: Column, delimiter: str) -> Column:
    """The cells of a line, without the spaces around them."""
    return F.transform(F.split(line, delimiter, -1), lambda c: F.trim(c))


def _cell(i: int) -> Column:
    raw = F.get(F.col("_cells"), i)
    return F.when(raw != NULL_TOKEN, raw)


def _typed(name: str, raw: Column) -> Column:
    if name in TX_INT_COLUMNS:
        return parse_int(raw)
    if name in TX_DOUBLE_COLUMNS:
        return parse_double(raw)
    return raw


def _bad(name: str, raw: Column) -> Column:
    if name in TX_INT_COLUMNS:
        return is_bad_int(raw)
    if name in TX_DOUBLE_COLUMNS:
        return is_bad_double(raw)
    return F.lit(False)


def _typed_columns() -> list[Column]:
    return [_typed(c, _cell(i)).cast(RAW_TX_SCHEMA[c].dataType).alias(c) for i, c in enumerate(TX_COLUMNS)]


def classify_cells(split: DataFrame) -> DataFrame:
    """Judge rows by their array of cells, ``_cells``: the typed transaction columns, ``reason`` and ``column``.

    ``reason`` is null for a clean transaction. Else it is ``field_count`` for other
    than eleven cells, ``bad_cell`` for a cell that does not parse (``column`` names
    the first), or ``null_step`` for a missing hour (``column`` is ``step``).
    """
    n_cells = F.size(F.col("_cells"))
    first_bad = F.coalesce(*[F.when(_bad(c, _cell(i)), F.lit(c)) for i, c in enumerate(TX_COLUMNS)])
    judged = split.select(*[c for c in split.columns if not c.startswith("_")], *_typed_columns(),
                          n_cells.alias("_n_cells"), first_bad.alias("_first_bad"))
    reason = (F.when(F.col("_n_cells") != len(TX_COLUMNS), F.lit("field_count"))
              .when(F.col("_first_bad").isNotNull(), F.lit("bad_cell"))
              .when(F.col("step").isNull(), F.lit("null_step")))
    column = (F.when(F.col("reason") == "bad_cell", F.col("_first_bad"))
              .when(F.col("reason") == "null_step", F.lit("step")))
    return judged.withColumn("reason", reason).withColumn("column", column).drop("_n_cells", "_first_bad")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every landed line but empty ones and headers, with its typed cells and what :func:`classify_cells` found."""
    return classify_cells(_split_lines(lines).select(*LINEAGE, "line", "_cells"))


def bad_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*LINEAGE, "line", "reason", "column")


def clean_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*LINEAGE, *TX_COLUMNS)


def read_landed_transactions(lines: DataFrame) -> DataFrame:
    """Every non-empty, non-header line as a typed row; bad cells become null.

    Short lines give nulls for the missing cells and extra cells are ignored.
    """
    return _split_lines(lines).select(*LINEAGE, *_typed_columns())


def quarantine_raw_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become a clean row, with the reason and the column at fault."""
    return bad_lines(classify_lines(lines))


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Clean lines only, typed, with ``file_name`` and ``line_no`` kept for lineage."""
    return clean_lines(classify_lines(lines))


def delimiter_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines, tab and comma counts, the delimiter they imply, and
    whether the file extension agrees."""
    line = F.col("line")
    tabs = F.length(line) - F.length(F.replace(line, F.lit("\t"), F.lit("")))
    commas = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(tabs).cast("bigint").alias("tab_count"),
        F.sum(commas).cast("bigint").alias("comma_count"))
    delimiter = (F.when(F.col("tab_count") > F.col("comma_count"), F.lit("tab"))
                 .when(F.col("comma_count") > F.col("tab_count"), F.lit("comma"))
                 .otherwise(F.lit("unknown")))
    name = F.col("file_name")
    matches = ((name.endswith(".tsv") & (F.col("delimiter") == "tab"))
               | (name.endswith(".csv") & (F.col("delimiter") == "comma")))
    return (per_file.withColumn("delimiter", delimiter)
            .withColumn("extension_matches", F.coalesce(matches, F.lit(False))))


DELIMITER_AUDIT_SQL = """
WITH f AS (
  SELECT file_name, count(*) AS lines,
         CAST(sum(length(line) - length(replace(line, chr(9), ''))) AS BIGINT) AS tab_count,
         CAST(sum(length(line) - length(replace(line, ',', ''))) AS BIGINT) AS comma_count
  FROM payment_files GROUP BY file_name),
d AS (
  SELECT *, CASE WHEN tab_count > comma_count THEN 'tab'
                 WHEN comma_count > tab_count THEN 'comma' ELSE 'unknown' END AS delimiter
  FROM f)
SELECT file_name, lines, tab_count, comma_count, delimiter,
       (suffix(file_name, '.tsv') AND delimiter = 'tab') OR (suffix(file_name, '.csv') AND delimiter = 'comma')
         AS extension_matches
FROM d
"""


def read_delimited(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read a folder of delimited text files with the fixed eleven-column schema.

    The header line is skipped, there is no quoting, ``\\N`` is null, cells are
    trimmed and unparsable cells become null (permissive mode).
    """
    return (spark.read.schema(RAW_TX_SCHEMA)
            .option("sep", sep).option("header", True).option("quote", "")
            .option("nullValue", NULL_TOKEN).option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
            .csv(path))


def _landed_sql_base() -> str:
    """Common SQL steps: per-file delimiter, CR drop, header/empty skip, split, trim."""
    header = ("CASE WHEN delim = chr(9) THEN " + " || chr(9) || ".join(f"'{c}'" for c in TX_COLUMNS)
              + " ELSE '" + ",".join(TX_COLUMNS) + "' END")
    return f"""
WITH d AS (
  SELECT file_name, CASE WHEN strpos(line, chr(9)) > 0 THEN chr(9) ELSE ',' END AS delim
  FROM payment_files WHERE line_no = 1),
l AS (
  SELECT p.file_name, p.line_no, p.line AS raw_line,
         CASE WHEN suffix(p.line, chr(13)) THEN left(p.line, length(p.line) - 1) ELSE p.line END AS body,
         coalesce(d.delim, ',') AS delim
  FROM payment_files p LEFT JOIN d ON p.file_name = d.file_name),
k AS (
  SELECT file_name, line_no, body, list_transform(string_split(body, delim), lambda x: trim(x)) AS cells
  FROM l WHERE body <> '' AND body <> {header}),
c AS (
  SELECT file_name, line_no, body, len(cells) AS n_cells,
         {", ".join(f"CASE WHEN cells[{i + 1}] <> '\\N' THEN cells[{i + 1}] END AS c_{c}" for i, c in enumerate(TX_COLUMNS))}
  FROM k)"""


def _sql_int(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS INTEGER) END"


def _sql_double(col: str) -> str:
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (f"CASE WHEN regexp_full_match({col}, '{pattern}') AND isfinite(TRY_CAST({col} AS DOUBLE)) "
            f"THEN TRY_CAST({col} AS DOUBLE) END")


def _sql_typed(c: str) -> str:
    if c in TX_INT_COLUMNS:
        return _sql_int(f"c_{c}")
    if c in TX_DOUBLE_COLUMNS:
        return _sql_double(f"c_{c}")
    return f"c_{c}"


def _sql_bad(c: str) -> str:
    return f"(c_{c} IS NOT NULL AND ({_sql_typed(c)}) IS NULL)"


READ_LANDED_TRANSACTIONS_SQL = _landed_sql_base() + f"""
SELECT file_name, line_no, {", ".join(f"{_sql_typed(c)} AS {c}" for c in TX_COLUMNS)}
FROM c
"""

_FIRST_BAD_SQL = "coalesce(" + ", ".join(
    f"CASE WHEN {_sql_bad(c)} THEN '{c}' END" for c in TX_COLUMNS if c not in ("type", "nameOrig", "nameDest")) + ")"

_REASONS_SQL = f"""
q AS (
  SELECT file_name, line_no, body AS line,
         CASE WHEN n_cells <> 11 THEN 'field_count'
              WHEN {_FIRST_BAD_SQL} IS NOT NULL THEN 'bad_cell'
              WHEN ({_sql_int("c_step")}) IS NULL THEN 'null_step' END AS reason,
         CASE WHEN n_cells <> 11 THEN NULL
              WHEN {_FIRST_BAD_SQL} IS NOT NULL THEN {_FIRST_BAD_SQL}
              WHEN ({_sql_int("c_step")}) IS NULL THEN 'step' END AS "column",
         {", ".join(f"{_sql_typed(c)} AS {c}" for c in TX_COLUMNS)}
  FROM c)"""

QUARANTINE_RAW_LINES_SQL = _landed_sql_base() + "," + _REASONS_SQL + """
SELECT file_name, line_no, line, reason, "column" FROM q WHERE reason IS NOT NULL
"""

CURATE_TRANSACTIONS_SQL = _landed_sql_base() + "," + _REASONS_SQL + f"""
SELECT file_name, line_no, {", ".join(TX_COLUMNS)} FROM q WHERE reason IS NULL
"""


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Quarantined lines per file, reason and column: an ingest quality report."""
    return (quarantine_raw_lines(lines)
            .groupBy("file_name", "reason", "column").agg(F.count(F.lit(1)).alias("lines")))


QUARANTINE_SUMMARY_SQL = _landed_sql_base() + "," + _REASONS_SQL + """
SELECT file_name, reason, "column", count(*) AS lines FROM q WHERE reason IS NOT NULL
GROUP BY file_name, reason, "column"
"""

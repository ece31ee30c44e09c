"""The landing zone: yearly source CSV files, seen as a listing of files and
a table of their physical lines.

Files sit under ``landing/year=YYYY/``; the year comes from the folder.  Each
file has one header line with the 22 source column names and then one record
per line, except that a double-quoted field may hold line breaks, so one
record can span several physical lines.

A double quote opens a field only as its first character, and is text
anywhere else.  Inside a quoted field a doubled quote is one quote; what
follows the closing quote, up to the next comma, is text again.

Records are rebuilt from lines without giving any task a whole file and
without sorting the text:

1. A line without quotes leaves an open field open and a closed one closed.
   For the others, two patterns tell whether a field is open after the line,
   if none was open before it and if one was.  Only these few facts are
   sorted, in blocks of ``block_lines`` lines, and the blocks are chained.
2. That gives the line ranges of records that span several lines, and with
   them how far record numbers lag behind line numbers after each range.
3. The lines are joined with these ranges.  Lines outside them are records by
   themselves; the others are grouped and joined with line breaks.

A field still open at the end of its file, or after ``max_record_lines`` lines,
was opened by a stray quote.  Each line from there on is then a record by
itself, so that one bad character cannot swallow the rest of a file.

Empty fields, ``NULL`` and ``null`` become null; everything else is kept
exactly, spaces included.  Short records are padded with nulls and extra
fields dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.schemas import SOURCE_NAMES
from rxlake.session import stage_parquet

LANDING_ROOT = "landing"
NULL_TOKENS = ["", "NULL", "null"]
DEFAULT_BLOCK_LINES = 1 << 16
EXPECTED_YEARS = list(range(2019, 2025))
MAX_RECORD_LINES = 10_000
#: Lines looked up together when lines are joined with record ranges.
_RANGE_LINES = 1 << 12

# Parts of a CSV line.  Possessive repeats keep long texts off the stack.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
_CLOSED_FIELDS = rf'(?:(?:"{_INSIDE}"[^,]*+|[^",][^,]*+|),)*+'
_OPENS = rf'{_CLOSED_FIELDS}"{_INSIDE}\z'
OPEN_IF_CLOSED_BEFORE = rf"\A{_OPENS}"
OPEN_IF_OPEN_BEFORE = rf'\A{_INSIDE}(?:\z|"[^,]*+,{_OPENS})'
#: One field with the comma before it.
FIELD_PATTERN = rf',(?:"{_INSIDE}(?:"[^,]*+)?+|[^,]*+)'


def _year_pattern(root: str) -> str:
    return "^" + root.rstrip("/") + "/year=([0-9]+)/"


def folder_year(path: Column, root: str = LANDING_ROOT) -> Column:
    """The year of a landing path ``<root>/year=YYYY/...``; null elsewhere."""
    text = F.regexp_extract(path, _year_pattern(root), 1)
    return F.when(text != "", text.try_cast("int"))


def is_csv_name(path: Column) -> Column:
    """True when a path ends in ``.csv``, case ignored."""
    return F.lower(path).endswith(".csv")


def csv_files(files: DataFrame, root: str = LANDING_ROOT, year: int | None = None) -> DataFrame:
    """Listed CSV files: file_path, report_year (from a ``year=YYYY`` folder,
    null outside one) and size_bytes.  With ``year``, only that year's folder."""
    listed = files.select(
        F.col("path").alias("file_path"),
        folder_year(F.col("path"), root).alias("report_year"),
        "size_bytes",
    ).where(is_csv_name(F.col("file_path")))
    if year is not None:
        listed = listed.where(F.col("report_year") == F.lit(int(year)))
    return listed


def landing_inventory(
    files: DataFrame, years: list[int] | None = None, root: str = LANDING_ROOT
) -> DataFrame:
    """Per expected year: each listed file with its size and status, or one
    ``missing`` row when the year has no file at all."""
    expected = [int(y) for y in (years if years is not None else EXPECTED_YEARS)]
    spark = files.sparkSession
    wanted = spark.createDataFrame([(y,) for y in expected], "year int")
    listed = files.select(
        folder_year(F.col("path"), root).alias("year"), "path", "size_bytes"
    ).where(F.col("year").isin(expected))
    status = (
        F.when(F.col("path").isNull(), F.lit("missing"))
        .when(is_csv_name(F.col("path")) & (F.col("size_bytes") > 0), F.lit("ok"))
        .when(is_csv_name(F.col("path")), F.lit("empty"))
        .otherwise(F.lit("not_csv"))
    )
    # ``wanted`` holds one row per expected year.
    return F.broadcast(wanted).join(listed, "year", "left").select(
        "year", "path", F.col("size_bytes").cast("bigint"),
        (F.col("size_bytes") / F.lit(1073741824.0)).alias("size_gib"),
        status.alias("status"),
    )


def _clean_lines(lines: DataFrame) -> DataFrame:
    """Drop a byte-order mark before the first line and a carriage return at
    the end of every line."""
    line = F.col("line")
    text = F.when((F.col("line_number") == 1) & line.startswith("\ufeff"), F.substr(line, F.lit(2))).otherwise(line)
    return lines.select("file_path", "line_number", text.alias("line")).withColumn(
        "line", F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line))


def header_validation(files: DataFrame, lines: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Per listed CSV file with at least one line: header field count,
    whether the names match the 22 source columns (case ignored, in order),
    and whether the file holds nothing but its header."""
    listed = csv_files(files, root).select("file_path", "report_year")
    # Two lines tell whether a file holds more than its header.
    mine = lines.where(F.col("line_number") <= 2).join(listed.select("file_path"), "file_path", "left_semi")
    header = _clean_lines(mine.where(F.col("line_number") == 1)).select(
        "file_path", F.split("line", ",", -1).alias("fields")
    )
    extent = mine.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))
    expected = F.array(*[F.lit(n) for n in SOURCE_NAMES])
    return listed.join(header, "file_path").join(extent, "file_path").select(
        "file_path",
        F.col("report_year").cast("int"),
        F.size("fields").cast("int").alias("header_fields"),
        (F.transform("fields", F.lower) == expected).alias("header_ok"),
        (F.col("n_lines") == 1).alias("header_only"),
    )


def _with_state(rows: DataFrame, within: list[str], order: str) -> DataFrame:
    """Adds whether a field is open before each row, if none was open at the start
    of its group (``from_closed``) and if one was (``from_open``).

    Each row tells what it leaves behind a closed field (``if_closed``) and an open
    one (``if_open``), as 0 or 1.  A row where both are the same settles the state;
    one that turns both round counts as a flip."""
    upto = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    flip = (F.col("if_closed") > F.col("if_open")).cast("int")
    settled = F.when(F.col("if_closed") == F.col("if_open"), (F.col("if_closed") + F.col("flips")) % 2)
    last = F.last(settled, ignorenulls=True).over(before)
    flips = F.col("flips") - flip
    return rows.withColumn("flips", F.sum(flip).over(upto)).select(
        *rows.columns,
        ((F.coalesce(last, F.lit(0)) + flips) % 2).alias("from_closed"),
        ((F.coalesce(last, F.lit(1)) + flips) % 2).alias("from_open"))


def _after(before: Column) -> Column:
    return F.when(before == 0, F.col("if_closed")).otherwise(F.col("if_open"))


def spanning_ranges(clean: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES,
                    max_record_lines: int = MAX_RECORD_LINES) -> DataFrame:
    """Line ranges (file_path, first, last) of the records that span several lines."""
    quoted = clean.where(F.col("line").contains('"')).select(
        "file_path", "line_number",
        F.floor((F.col("line_number") - 1) / F.lit(int(block_lines))).alias("block"),
        F.col("line").rlike(OPEN_IF_CLOSED_BEFORE).cast("int").alias("if_closed"),
        F.col("line").rlike(OPEN_IF_OPEN_BEFORE).cast("int").alias("if_open"))
    local = _with_state(quoted, ["file_path", "block"], "line_number")
    blocks = local.groupBy("file_path", "block").agg(
        F.max_by(_after(F.col("from_closed")), "line_number").alias("if_closed"),
        F.max_by(_after(F.col("from_open")), "line_number").alias("if_open"))
    entries = _with_state(blocks, ["file_path"], "block").select(
        "file_path", "block", F.col("from_closed").alias("entry"))
    was = F.when(F.col("entry") == 0, F.col("from_closed")).otherwise(F.col("from_open"))
    turns = local.join(entries, ["file_path", "block"]).withColumn("was", was).select(
        "file_path", "line_number", "was", _after(F.col("was")).alias("now")).where("was <> now")
    # Two rows per record that spans lines are left: where it opens and where it closes.
    following = F.lead("line_number").over(Window.partitionBy("file_path").orderBy("line_number"))
    return turns.select("file_path", F.col("line_number").alias("first"), following.alias("last"), "now").where(
        (F.col("now") == 1) & (F.col("last") - F.col("first") < F.lit(int(max_record_lines)))).drop("now")


def _part(line_number: str) -> Column:
    return F.floor(F.col(line_number) / F.lit(_RANGE_LINES))


def assemble_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES,
                     max_record_lines: int = MAX_RECORD_LINES) -> DataFrame:
    """Physical lines (file_path, line_number, line) to records
    (file_path, ordinal, text); ordinal 1 is the file's first record."""
    clean = _clean_lines(lines)
    one = F.lit(1).cast("bigint")
    whole = lines.groupBy("file_path").agg(F.max("line_number").alias("end")).select(
        "file_path", one.alias("first"), one.alias("last"), "end")
    ranges = spanning_ranges(clean, block_lines, max_record_lines).withColumn("end", F.lit(None).cast("bigint"))
    in_file = Window.partitionBy("file_path").orderBy("first")
    # A stretch is a range and the single lines after it.
    stretches = whole.unionByName(ranges).groupBy("file_path", "first").agg(
        F.max("last").alias("last"), F.max("end").alias("end")
    ).select(
        "file_path", "first", "last",
        F.coalesce(F.lead("first").over(in_file) - 1, F.first("end").over(in_file)).alias("until"),
        F.coalesce(F.sum(F.col("last") - F.col("first")).over(in_file.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("lag"))
    # Written once: both kinds of records below must see the same ranges, and Spark
    # then knows their size when it chooses how to join them.
    looked_up = stage_parquet(stretches, "record-ranges").withColumn("part", F.explode(F.sequence(_part("first"), _part("until"))))
    placed = clean.withColumn("part", _part("line_number")).join(looked_up, ["file_path", "part"]).where(
        F.col("line_number").between(F.col("first"), F.col("until")))
    spans = (F.col("line_number") <= F.col("last")) & (F.col("first") < F.col("last"))
    single = placed.where(~spans).select(
        "file_path", (F.col("line_number") - F.col("lag") - (F.col("last") - F.col("first"))).alias("ordinal"),
        F.col("line").alias("text"))
    joined = placed.where(spans).groupBy("file_path", (F.col("first") - F.col("lag")).alias("ordinal")).agg(
        F.array_sort(F.collect_list(F.struct("line_number", "line"))).alias("parts")
    ).select("file_path", "ordinal", F.array_join(F.col("parts.line"), "\n").alias("text"))
    return single.unionByName(joined)


def split_fields(text: Column) -> Column:
    """The fields of a record's text, without their quotes."""
    opening = rf'\A,"({_INSIDE})"?+'

    def value(field: Column) -> Column:
        inside = F.replace(F.regexp_extract(field, opening, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith(',"'), F.concat(inside, F.regexp_replace(field, opening, ""))).otherwise(
            F.substr(field, F.lit(2)))

    quoted = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), F.lit(0))
    return F.when(text.contains('"'), F.transform(quoted, value)).otherwise(F.split(text, ",", -1))


def records_from_lines(
    lines: DataFrame, root: str = LANDING_ROOT, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Data records of the CSV files whose lines are given: file_path,
    record_number, report_year and the 22 fields as text."""
    records = assemble_records(lines.select("file_path", "line_number", "line"), block_lines)
    data = records.where((F.col("ordinal") > 1) & (F.col("text") != ""))
    # Nulls are set in the array: as 22 conditions on single columns they took most of the parse.
    fields = F.transform(split_fields(F.col("text")), lambda f: F.when(~f.isin(NULL_TOKENS), f))
    return data.withColumn("fields", fields).select(
        "file_path",
        (F.col("ordinal") - 1).cast("bigint").alias("record_number"),
        folder_year(F.col("file_path"), root).alias("report_year"),
        *[F.get("fields", F.lit(i)).alias(n) for i, n in enumerate(SOURCE_NAMES)],
    )


def csv_dialect_scan(
    files: DataFrame,
    lines: DataFrame,
    year: int | None = None,
    root: str = LANDING_ROOT,
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """Every data record of the listed CSV files (of one year, if given):
    file_path, record_number, report_year and the 22 fields as text."""
    listed = csv_files(files, root, year).select("file_path")
    mine = lines
    if year is not None:
        mine = mine.where(F.col("file_path").startswith(f"{root.rstrip('/')}/year={int(year)}/"))
    mine = mine.join(listed, "file_path", "left_semi")
    return records_from_lines(mine, root, block_lines)


def csv_year_scan(
    files: DataFrame,
    lines: DataFrame,
    year: int = 2024,
    root: str = LANDING_ROOT,
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """One year's records as the 23 untyped columns the lake stores."""
    scanned = csv_dialect_scan(files, lines, year, root, block_lines)
    return scanned.select(F.lit(int(year)).cast("int").alias("report_year"), *SOURCE_NAMES)


# Plain SQL of the same results over ``rx_landing_files`` and ``rx_landing_lines``.
LANDING_INVENTORY_SQL = """
WITH years AS (SELECT range AS year FROM range(2019, 2025)),
listed AS (
  SELECT CAST(regexp_extract(path, '^landing/year=([0-9]+)/', 1) AS INTEGER) AS year, path, size_bytes
  FROM rx_landing_files WHERE regexp_matches(path, '^landing/year=[0-9]+/'))
SELECT CAST(y.year AS INTEGER) AS year, l.path, CAST(l.size_bytes AS BIGINT) AS size_bytes,
       l.size_bytes / 1073741824.0 AS size_gib,
       CASE WHEN l.path IS NULL THEN 'missing'
            WHEN lower(l.path) LIKE '%.csv' AND l.size_bytes > 0 THEN 'ok'
            WHEN lower(l.path) LIKE '%.csv' THEN 'empty' ELSE 'not_csv' END AS status
FROM years y LEFT JOIN listed l ON l.year = y.year
"""

HEADER_VALIDATION_SQL = f"""
WITH csv AS (SELECT path FROM rx_landing_files WHERE lower(path) LIKE '%.csv'),
heads AS (
  SELECT file_path, string_split(regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', ''), ',') AS fields
  FROM rx_landing_lines WHERE line_number = 1),
extent AS (SELECT file_path, COUNT(*) AS n FROM rx_landing_lines GROUP BY file_path)
SELECT h.file_path, TRY_CAST(NULLIF(regexp_extract(h.file_path, '^landing/year=([0-9]+)/', 1), '') AS INTEGER) AS report_year,
       CAST(len(h.fields) AS INTEGER) AS header_fields,
       list_transform(h.fields, lambda x: lower(x)) = {[n for n in SOURCE_NAMES]} AS header_ok,
       e.n = 1 AS header_only
FROM heads h JOIN csv c ON c.path = h.file_path JOIN extent e ON e.file_path = h.file_path
"""

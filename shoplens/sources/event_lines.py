"""Parse delivered CSV export lines into typed events, quarantining lines that fail.

Input rows are ``(file_name, line_no, line)``: one text line of a delivered file,
line 1 being the header. The rules:

* a file delivered twice counts once (copies share file name and line number);
* if the header starts with ``Unnamed: 0`` every line carries a leading index
  field, which is dropped;
* trailing carriage returns are ignored and empty lines are skipped;
* fields are split on commas; double quotes enclose a field ("" inside is a quote);
* a good line has exactly nine fields: time 'YYYY-MM-DD HH:MM:SS UTC', event type,
  product id, category id, category code, brand, price, user id, session; the ids
  are whole numbers within 64 bits, the price a decimal number, and an empty text
  field is null;
* every other non-empty line after the header is quarantined unchanged.

All of it is native column expressions: a regular expression splits the fields and
a round trip (joining them back must give the line) proves the split consumed the
whole line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.stored_order import broadcast_if_small
from shoplens.schema import EVENT_COLUMNS

# Header prefix of files that carry a leftover pandas index column.
INDEX_HEADER_PREFIX = "Unnamed: 0"
# One field, preceded by its comma: a quoted field or a run of non-comma, non-quote text.
FIELD_PATTERN = r',("(?:[^"]|"")*"|[^,"]*)'
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"
WHOLE_NUMBER_PATTERN = r"^[+-]?\d+$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss z"

LINE_COLUMNS = ["file_name", "line_no", "line"]
TYPED_COLUMNS = ["file_name", "line_no"] + EVENT_COLUMNS


def _text(line: Column) -> Column:
    return F.regexp_replace(line, "\r+\\z", "")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _text_or_null(field: Column) -> Column:
    return F.when(field == F.lit(""), F.lit(None).cast("string")).otherwise(field)


def _number(field: Column, pattern: str, type_name: str) -> Column:
    return F.when(field.rlike(pattern), field.try_cast(type_name))


def _typed(fields: Column) -> dict[str, Column]:
    f = [F.get(fields, F.lit(i)) for i in range(9)]
    return {
        "event_time": F.when(f[0].rlike(TIME_PATTERN), F.try_to_timestamp(f[0], F.lit(EXPORT_TIME_FORMAT))),
        "event_type": _text_or_null(f[1]),
        "product_id": _number(f[2], WHOLE_NUMBER_PATTERN, "bigint"),
        "category_id": _number(f[3], WHOLE_NUMBER_PATTERN, "bigint"),
        "category_code": _text_or_null(f[4]),
        "brand": _text_or_null(f[5]),
        "price": _number(f[6], DECIMAL_PATTERN, "double"),
        "user_id": _number(f[7], WHOLE_NUMBER_PATTERN, "bigint"),
        "user_session": _text_or_null(f[8]),
    }


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a re-delivered file counts once."""
    return lines.select(*LINE_COLUMNS).dropDuplicates(["file_name", "line_no"])


def classify_lines(lines: DataFrame, files: int | None = None) -> DataFrame:
    """Every non-empty data line with its parsed values and a ``_good`` flag.

    ``lines`` should already be distinct per (file_name, line_no). The per-file index
    flag comes from the header rows joined back on the file name. That table has one
    short row per file; given the file count ``files`` it is broadcast when within the
    limit, so a very large file never concentrates in one shuffle partition. Otherwise
    (or when the count is unknown) the join is left to adaptive execution, which
    broadcasts small sides and splits skewed partitions.
    """
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.col("line").startswith(INDEX_HEADER_PREFIX).alias("_indexed")
    )
    if files is not None:
        headers = broadcast_if_small(headers, files)
    data = (
        lines.filter(F.col("line_no") != 1)
        .withColumn("_text", _text(F.col("line")))
        .filter(F.col("_text") != F.lit(""))
        .join(headers, "file_name", "left")
        .withColumn("_indexed", F.coalesce("_indexed", F.lit(False)))
    )
    split = data.withColumn("_all", F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(FIELD_PATTERN), 1))
    event_fields = F.when(F.col("_indexed"), F.slice("_all", 2, F.greatest(F.size("_all") - 1, F.lit(1)))).otherwise(
        F.col("_all")
    )
    fields = split.select(
        *LINE_COLUMNS,
        (F.concat_ws(",", "_all") == F.col("_text")).alias("_whole"),
        (F.size("_all") == F.when(F.col("_indexed"), F.lit(10)).otherwise(F.lit(9))).alias("_nine"),
        F.transform(event_fields, _unquote).alias("_f"),
    )
    typed = fields.withColumns(_typed(F.col("_f")))
    good = F.col("_whole") & F.col("_nine")
    for c in ["event_time", "product_id", "category_id", "price", "user_id"]:
        good = good & F.col(c).isNotNull()
    return typed.withColumn("_good", good)


def parse_event_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed good rows and the quarantined bad lines of a set of export lines."""
    classified = classify_lines(distinct_lines(lines))
    good = classified.filter(F.col("_good")).select(*TYPED_COLUMNS)
    bad = classified.filter(~F.col("_good")).select(*LINE_COLUMNS)
    return good, bad


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Export lines of the CSV files at ``path``, numbered within each file, however large it is.

    Files are read in splits, each by its own task. Line numbers need the lines of the
    earlier splits of the same file: one small row per split, summed up file by file.
    """
    splits = (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        )
    )
    sizes = splits.groupBy("file_name", "_start").agg(F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    known = broadcast_if_small(sizes.select("file_name", "_start", "_first", "_before"), sizes.count())
    line_no = F.col("_before") + F.col("_row") - F.col("_first") + 1
    return splits.join(known, ["file_name", "_start"]).select("file_name", line_no.cast("bigint").alias("line_no"), "line")


def lines_from_files(files: DataFrame, root: str | None = None) -> DataFrame:
    """Export lines from whole-file text rows (``spark.read.text(path, wholetext=True)``).

    Adds the 1-based line number of each line. The file name is the path read from
    the hidden ``_metadata`` column, relative to ``root`` when given (so a landing
    folder can move without renaming its files). Works on batch and streaming reads.
    Each file is one row here, so a single file must fit in one task; batch jobs read
    larger ones with :func:`read_numbered_lines`.
    """
    path = F.col("_metadata.file_path")
    if root is not None:
        path = F.regexp_replace(path, "^.*?\\Q" + root.rstrip("/") + "\\E/", "")
    with_name = files.select(path.alias("file_name"), "value")
    parts = F.posexplode(F.split(F.regexp_replace("value", "\n\\z", ""), "\n"))
    return with_name.select("file_name", parts.alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )

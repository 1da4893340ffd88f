"""Delivered CSV sales files: parsing, validation, quarantine and loading.

Files arrive as rows of (file_name, line_no, line_text). Parsing happens per line with
built-in string and regex expressions, so every executor validates its own share of the
lines and nothing passes through the driver:

- line 1 of each file is a header and is ignored; one trailing carriage return is dropped
  and blank lines, those of white space only, are skipped;
- a line splits on commas, with double quotes around a field that holds commas or
  doubled quotes; a data line needs exactly 46 fields, bound to columns by position;
- an empty field, quoted or not, is NULL; integers, decimals and dates must parse exactly
  and fit their type, and strings must fit their length in characters.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schema import SALES_COLUMN_NAMES, SALES_COLUMNS, SALES_SCHEMA

# One field after a leading comma: quoted (with "" for a quote), unquoted, or empty.
# Possessive repeats keep long fields from exhausting the regex engine's stack.
_FIELD = r'("(?:[^"]++|"")*+"|[^,"][^,]*+|)'
_FIELD_AFTER_COMMA = "," + _FIELD
_WHOLE_LINE = "^(?:" + _FIELD_AFTER_COMMA + r")++\z"
_INT_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_BOM = "\ufeff"

EXPECTED_HEADER = ",".join(SALES_COLUMN_NAMES)

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"


def _strip_cr(text: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(text, r"\r\z", "")


def _value_error(value: Column, dtype: Column, max_len: Column) -> Column:
    """NULL when the value is acceptable for a column of ``dtype``, else the reason it is not."""
    decimal_ok = None
    for target in sorted({t for _, t, _ in SALES_COLUMNS if t.startswith("decimal")}):
        # Judged on the text, since a cast rounds digits away before they can be compared.
        scale = int(target.rstrip(")").split(",")[1])
        fits = value.try_cast(target).isNotNull() & ~value.rlike(rf"\.[0-9]{{{scale}}}[0-9]*[1-9]")
        decimal_ok = (decimal_ok if decimal_ok is not None else F).when(dtype == target, fits)
    ok = (
        F.when(dtype == "int", value.rlike(_INT_TEXT) & value.try_cast("int").isNotNull())
        .when(dtype == "date", value.rlike(_DATE_TEXT) & F.try_to_date(value, "yyyy-MM-dd").isNotNull())
        .when(dtype.startswith("decimal"), value.rlike(_DECIMAL_TEXT) & decimal_ok)
    )
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(dtype == "string", F.when(F.char_length(value) > max_len, F.lit(TOO_LONG)))
        .when(~F.coalesce(ok, F.lit(False)), F.lit(BAD_VALUE))
    )


def _column_specs() -> Column:
    """The load schema as an array of (position, type, length limit, name) structs."""
    return F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("pos"),
                F.lit(dtype).alias("dtype"),
                F.lit(max_len).cast("int").alias("max_len"),
                F.lit(name).alias("name"),
            )
            for i, (name, dtype, max_len) in enumerate(SALES_COLUMNS)
        ]
    )


def _typed(value: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    if dtype == "string":
        return value
    return value.try_cast(dtype)


def parse_feed_lines(feed: DataFrame) -> DataFrame:
    """Classify every delivered line and type the data lines.

    Adds ``kind`` ('header', 'blank' or 'data'), ``reason`` and ``column`` (NULL for a
    valid data line), and the 46 typed sales columns (meaningful for valid data lines).
    The per-column checks run as one lambda over the column specs, so the generated code
    stays small however many columns the schema has.
    """
    text = _strip_cr(F.col("line_text"))
    with_fields = feed.select(
        "file_name",
        "line_no",
        "line_text",
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(text.rlike(r"^\s*\z"), F.lit("blank"))
        .otherwise(F.lit("data"))
        .alias("kind"),
        F.concat(F.lit(","), text).alias("_text"),
    )
    split_ok = F.col("_text").rlike(_WHOLE_LINE)
    raw = F.regexp_extract_all(F.col("_text"), F.lit(_FIELD_AFTER_COMMA), 1)
    fields = with_fields.select(
        "*",
        (split_ok & (F.size(raw) == len(SALES_COLUMNS))).alias("_shape_ok"),
        F.transform(raw, _field_value).alias("_values"),
        _column_specs().alias("_specs"),
    )
    # The values enter the lambda as its argument, zipped with the column specs, so a
    # filter pushed below this projection still splits each line once, not once per column.
    checks = F.transform(
        F.arrays_zip(F.col("_values"), F.col("_specs")),
        lambda z: F.struct(
            _value_error(z["_values"], z["_specs"]["dtype"], z["_specs"]["max_len"]).alias("r"),
            z["_specs"]["name"].alias("c"),
        ),
    )
    failures = F.filter(checks, lambda e: e["r"].isNotNull())
    is_data = F.col("kind") == "data"
    # One struct per line holds the verdict, so a filter on it carries the checks once.
    verdict = (
        F.when(~is_data, F.lit(None).cast("struct<r:string,c:string>"))
        .when(~F.col("_shape_ok"), F.struct(F.lit(FIELD_COUNT).alias("r"), F.lit(None).cast("string").alias("c")))
        .otherwise(F.get(failures, 0))
    )
    checked = fields.select("*", verdict.alias("_verdict"))
    values = [F.get(F.col("_values"), i) for i in range(len(SALES_COLUMNS))]
    return checked.select(
        "file_name",
        "line_no",
        "line_text",
        "kind",
        F.col("_verdict")["r"].alias("reason"),
        F.col("_verdict")["c"].alias("column"),
        *[_typed(v, dtype).alias(name) for v, (name, dtype, _) in zip(values, SALES_COLUMNS)],
    )


def _field_value(raw: Column) -> Column:
    """A raw field as its value: surrounding quotes removed, doubled quotes undone, empty as NULL."""
    stripped = F.regexp_replace(F.regexp_replace(raw, '^"', ""), '"$', "")
    unquoted = F.when(raw.startswith('"'), F.regexp_replace(stripped, '""', '"')).otherwise(raw)
    return F.nullif(unquoted, F.lit(""))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the CSV file, or of all files in the folder, at ``path``: file_name, line_no, line_text.

    Large files are read in splits; the number of lines in a file's earlier splits (one row
    per split) gives every line its number.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line_text"),
    )
    splits = lines.groupBy("file_name", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    line_no = F.col("_id") - F.col("_first") + F.col("_before") + 1
    return lines.join(splits, ["file_name", "_start"]).select("file_name", line_no.alias("line_no"), "line_text")


def _unique_lines(feed: DataFrame) -> DataFrame:
    """Collapse rows equal in all three columns, so a file delivered twice counts once."""
    return feed.select("file_name", "line_no", "line_text").distinct()


def ingest_sales_files(feed: DataFrame) -> DataFrame:
    """Valid data lines of the delivered files, each delivered line once: file, line number, 46 columns."""
    parsed = parse_feed_lines(_unique_lines(feed))
    return parsed.where((F.col("kind") == "data") & F.col("reason").isNull()).select(
        "file_name", "line_no", *SALES_COLUMN_NAMES
    )


@contextmanager
def unloaded_lines(feed: DataFrame, root: str) -> Iterator[DataFrame]:
    """The valid delivered lines that no earlier load under ``root`` took, for use in a ``with`` block.

    They are parsed once and stored in ``<root>/sales``, invalid ones with their reason in
    ``<root>/quarantine``, both under a new ``load_id``. The lines taken, valid or not, are
    recorded when the block ends. If it fails, or the run stops, they are not, and the next load
    takes them again. Gives file, line number and the 46 columns.
    """
    spark = feed.sparkSession
    # A leading letter keeps the folder value a string when partitions are discovered.
    load_id = "L" + uuid.uuid4().hex
    done = recorded_lines(spark, root).select("file_name", "line_no", "digest")
    digest = F.sha2(F.coalesce("line_text", F.lit("")), 256)
    keys = ["file_name", "line_no", "digest"]
    fresh = _unique_lines(feed).withColumn("digest", digest).join(done, keys, "left_anti")
    # Digests are enough to record the lines, so their text isn't shuffled a second time.
    taken = feed.select("file_name", "line_no", F.unhex(digest).alias("hash")).distinct()
    taken = taken.select("file_name", "line_no", F.lower(F.hex("hash")).alias("digest")).join(done, keys, "left_anti")
    # Both writes read one parsed copy of the lines; a lost executor's share is re-parsed
    # from the lineage.
    parsed = parse_feed_lines(fresh).where(F.col("kind") == "data").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *SALES_COLUMN_NAMES)
        rejects = parsed.where(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "line_text", "reason", "column"
        )
        valid.write.mode("overwrite").parquet(f"{root}/sales/load_id={load_id}")
        rejects.write.mode("overwrite").parquet(f"{root}/quarantine/load_id={load_id}")
    finally:
        parsed.unpersist()
    yield spark.read.schema(valid.schema).parquet(f"{root}/sales/load_id={load_id}")
    taken.write.mode("overwrite").parquet(f"{root}/loaded_lines/load_id={load_id}")


def append_feed_files(feed: DataFrame, root: str) -> DataFrame:
    """Load the delivered lines not loaded before into the sales table kept under ``root``.

    Only loads whose lines are recorded are part of the table, so a run that stops early leaves
    nothing visible, no line is ever loaded twice, and a file delivered again with new lines
    adds just those. Returns the lines this run appended: file, line number and the 46 columns.
    """
    with unloaded_lines(feed, root) as lines:
        return lines


# The rows of the sales table built from delivered files: source file, line number, 46 columns.
LOADED_LINE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())] + list(SALES_SCHEMA.fields)
)


def _read_loads(spark: SparkSession, folder: str, empty: T.StructType) -> DataFrame:
    """Everything stored under ``folder`` by load; an empty table before the first load."""
    try:
        return spark.read.option("basePath", folder).parquet(f"{folder}/load_id=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], empty)


def recorded_lines(spark: SparkSession, root: str) -> DataFrame:
    """File, line number and SHA-256 digest of every line that a recorded load took, with its load_id."""
    columns = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    columns += [T.StructField("digest", T.StringType()), T.StructField("load_id", T.StringType())]
    return _read_loads(spark, f"{root}/loaded_lines", T.StructType(columns))


def loaded_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the recorded loads under ``root``: the sales table built by ``append_feed_files``."""
    loads = recorded_lines(spark, root).select(F.col("load_id").cast("string").alias("load_id")).distinct()
    load_id = T.StructField("load_id", T.StringType())
    lines = _read_loads(spark, f"{root}/sales", T.StructType([*LOADED_LINE_SCHEMA.fields, load_id]))
    lines = lines.withColumn("load_id", F.col("load_id").cast("string"))
    return lines.join(loads, "load_id", "left_semi").drop("load_id")


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Invalid data lines with the kind of failure and the first failing column."""
    parsed = parse_feed_lines(_unique_lines(feed))
    return parsed.where((F.col("kind") == "data") & F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line_text", "reason", "column"
    )


def feed_file_summary(feed: DataFrame) -> DataFrame:
    """One control row per file: deliveries, data lines, accepted and rejected, header check, line range."""
    deliveries = feed.groupBy("file_name").agg(
        F.count(F.when(F.col("line_no") == 1, 1)).alias("deliveries"),
    )
    parsed = parse_feed_lines(_unique_lines(feed))
    header = F.regexp_replace(_strip_cr(F.col("line_text")), "^" + _BOM, "")
    is_data = F.col("kind") == "data"
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.when(is_data, 1)).alias("data_lines"),
        F.count(F.when(is_data & F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(is_data & F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.bool_and(F.when(F.col("line_no") == 1, header == F.lit(EXPECTED_HEADER))).alias("header_matches"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    return deliveries.join(per_file, "file_name").select(
        "file_name",
        "deliveries",
        "data_lines",
        "accepted",
        "rejected",
        "header_matches",
        "first_line_no",
        "last_line_no",
    )


class InvalidFeedError(ValueError):
    """Raised when a bulk load meets a line that fails validation."""


def validated_sales_lines(feed: DataFrame) -> DataFrame:
    """Every delivered data line, repeats kept, typed to the 46 columns; fails if any line is invalid.

    The failure is raised by the executors while the rows are computed, so no output is
    produced from a feed holding an invalid line.
    """
    parsed = parse_feed_lines(feed).where(F.col("kind") == "data")
    message = F.concat(
        F.lit("invalid line in delivered sales file: "),
        F.col("file_name"),
        F.lit(" line "),
        F.col("line_no").cast("string"),
        F.lit(": "),
        F.col("reason"),
        F.lit(" "),
        F.coalesce(F.col("column"), F.lit("")),
    )
    # The check is a row filter, which column pruning never removes, so even a bare
    # count of the result fails on an invalid line.
    check = F.coalesce(F.when(F.col("reason").isNotNull(), F.raise_error(message)).cast("boolean"), F.lit(True))
    return parsed.where(check).select(*SALES_COLUMN_NAMES)


def load_sales_csv(feed: DataFrame, table: str | None = None) -> DataFrame:
    """Bulk-load the delivered files as typed order lines, all or nothing.

    Every column of every data line is validated first, in one distributed pass; the
    first invalid line found aborts the load with ``InvalidFeedError`` and nothing is
    written. On success the typed lines are stored as ``table`` when given (replacing it)
    and returned. Values are kept as delivered, repeats included.
    """
    parsed = parse_feed_lines(feed).where(F.col("kind") == "data")
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "column").limit(1)
    first_bad = bad.collect()
    if first_bad:
        row = first_bad[0]
        raise InvalidFeedError(
            f"invalid line {row['line_no']} in {row['file_name']}: {row['reason']} {row['column'] or ''}".strip()
        )
    lines = parsed.select(*SALES_COLUMN_NAMES)
    if table is not None:
        from orderlens.sources.tables import replace_sales_table

        return replace_sales_table(lines, table)
    return lines

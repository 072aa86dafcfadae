"""CSV input with declared schemas, keeping every value and setting aside unparsable rows.

Values must survive byte for byte: leading and trailing white space, tabs, line breaks inside
quoted fields, non-ASCII text, bare double quotes and NaN.  That needs explicit options on
both sides (Spark's CSV writer trims white space by default, and line breaks inside fields
need multi-line parsing).  Timestamps are written and read with microseconds.

Multi-line parsing reads each file in one task.  The writer therefore starts a new file after
``ROWS_PER_FILE`` rows, and input with files above ``WHOLE_FILE_BYTES`` is first searched for fields that
span lines: without any, every line is a record and the files are split over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tillscope.sources.tables import work_folder

CORRUPT = "_corrupt_record"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

ROWS_PER_FILE = 250_000
WHOLE_FILE_BYTES = 128 * 1024**2

# A line that is a record by itself: every field is quoted from end to end or does not start with a quote.
# Blank lines and carriage returns are left to multi-line parsing, which treats them differently.
_FIELD = r'(?:(?:"[^"\r]*+")++|[^",\r][^,\r]*+)?+'
RECORD_LINE = rf"\A(?=[\x00-\x20]*+[^\x00-\x20]){_FIELD}(?:,{_FIELD})*+\z"

WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "maxRecordsPerFile": str(ROWS_PER_FILE),
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "lineSep": "\n",
}

# On read, an unquoted empty field is null and a quoted empty field ("") is the empty
# string.  Spark maps both to null when ``nullValue`` is the empty string, so reading uses a
# NUL character as the null marker: the parser reports unquoted empty fields as that marker.
READ_NULL_MARKER = "\u0000"

READ_OPTIONS = {
    **CSV_OPTIONS,
    "nullValue": READ_NULL_MARKER,
    "emptyValue": "",
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}


@dataclass
class CsvRead:
    rows: DataFrame  # parsed rows with the declared schema
    rejected: DataFrame  # one row per unparsable record: its raw text in ``raw_line``


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as header CSV that ``read_csv`` reads back unchanged."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def needs_multi_line(spark: SparkSession, path: str) -> bool:
    """False when the files at ``path`` are too large for one task each and each of their lines is a record."""
    largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
    if (largest or 0) <= WHOLE_FILE_BYTES:
        return True
    lines = spark.read.option("lineSep", "\n").text(path)
    return not lines.agg(F.bool_and(F.col("value").rlike(RECORD_LINE))).first()[0]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    timestamp_format: str | None = None,
    absent: tuple[str, ...] = (),
    infer_schema: bool = False,
    multi_line: bool | None = None,
) -> CsvRead:
    """Read header CSV with ``schema``; rows whose fields do not parse go to ``rejected``.

    Every record is parsed once with all its columns and stored as Parquet in the shared folder.
    A query over a few columns of the result therefore never brings a rejected record back, as it
    would on the CSV files, where Spark parses only the selected columns.  ``timestamp_format``
    replaces the default of microseconds after a ``T``; ``absent`` names columns of ``schema`` that
    the files do not have, which become null.  ``multi_line`` says whether fields may hold line breaks; by
    default they may, and :func:`needs_multi_line` finds out whether large files can be split all the same.

    ``infer_schema=True`` ignores ``schema`` and lets Spark guess the types (opt-in only: it
    costs an extra pass over the data and the guessed types can change from file to file).
    """
    if multi_line is None:
        multi_line = needs_multi_line(spark, path)
    options = READ_OPTIONS | {"multiLine": str(multi_line).lower()}
    if timestamp_format:
        options["timestampNTZFormat"] = timestamp_format
    if infer_schema:
        raw = spark.read.options(**options).option("inferSchema", "true").csv(path)
        return CsvRead(raw, spark.createDataFrame([], "raw_line string"))
    present = [f for f in schema.fields if f.name not in absent]
    record = StructType([*present, StructField(CORRUPT, StringType(), True)])
    parsed = spark.read.options(**options).schema(record).csv(path)
    folder = work_folder(spark, "csv")
    parsed.withColumn("rejected", F.col(CORRUPT).isNotNull()).write.partitionBy("rejected").parquet(folder)
    stored = spark.read.schema(StructType([*record.fields, StructField("rejected", BooleanType())])).parquet(folder)
    columns = [F.lit(None).cast(f.dataType).alias(f.name) if f.name in absent else F.col(f.name) for f in schema.fields]
    return CsvRead(
        stored.filter(~F.col("rejected")).select(*columns),
        stored.filter("rejected").select(F.col(CORRUPT).alias("raw_line"), *columns),
    )


def ingest_csv(spark: SparkSession, path: str, schema: StructType, rejects_path: str, **options) -> CsvRead:
    """As :func:`read_csv`, and append the rejected records (raw text plus whatever fields did
    parse) to the table at ``rejects_path``, which ``rejected`` then reads."""
    parsed = read_csv(spark, path, schema, **options)
    parsed.rejected.write.mode("append").parquet(rejects_path)
    return CsvRead(parsed.rows, spark.read.schema(parsed.rejected.schema).parquet(rejects_path))

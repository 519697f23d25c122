"""Readers and writers for the raw exports and job outputs.

Readers return lazy DataFrames; nothing is collected.  Declared schemas are
preferred over inference (inference costs an extra pass over the input).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# The marker title-database exports use for a missing value.
TSV_NULL_MARKER = r"\N"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str, skip_header: bool = False) -> DataFrame:
    """One row per text line, column ``line``; optionally without each file's first line.

    Skipping the header reads the text as a one-column CSV with no quote
    handling, which drops exactly the first line of every file.  That reader
    also drops blank lines, so audits that must count blank lines keep the
    default ``skip_header=False``.
    """
    if not skip_header:
        return spark.read.text(path).withColumnRenamed("value", "line")
    return (
        spark.read.option("header", True)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema("line string")
        .csv(path)
    )


def read_csv_strings(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Header CSV with every column a string; doubled quotes and line breaks inside quotes are honoured.

    A file that may hold such line breaks is read by one task.  Set
    ``multi_line`` to False for large files without them, which are then split.
    """
    return _csv_reader(spark, multi_line).option("inferSchema", False).csv(path)


def read_tsv(spark: SparkSession, path: str, null_value: str | None = TSV_NULL_MARKER) -> DataFrame:
    """Header tab-separated file, every column a string, quotes taken literally.

    Quote handling is off because titles contain unbalanced quotes that would
    otherwise swallow the following tabs.  ``null_value`` (``\\N`` by default)
    becomes NULL at ingest.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", "\t")
        .option("quote", "")
        .option("escape", "")
        .option("inferSchema", False)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = True) -> DataFrame:
    """Header CSV file or folder of parts, with a declared schema or, failing that, inferred types.

    ``multi_line`` is as in ``read_csv_strings``.
    """
    reader = _csv_reader(spark, multi_line)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Header CSV file or folder of parts with types inferred (costs an extra pass over the input)."""
    return read_csv_typed(spark, path, None, multi_line)


def _csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    """Quotes are doubled inside quotes; a quoted empty text stays empty and a bare one is NULL."""
    return spark.read.options(header=True, escape='"', nullValue="\u0000", emptyValue="", multiLine=multi_line)


def _csv_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    """Text is written with its outer spaces, empty text as ``""``, and nested columns as JSON."""
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType))]
    flat = df.withColumns({c: F.to_json(F.col(f"`{c}`")) for c in nested})
    return flat.write.mode(mode).options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Multi-part CSV folder with a header in each part; ``mode`` 'overwrite' or 'error'."""
    _csv_writer(df, mode).csv(path)


def write_csv_single(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One CSV part file with one header, for small results.

    ``repartition(1)`` adds a shuffle into one task but keeps the upstream
    stages parallel (``coalesce(1)`` would collapse them too).
    """
    _csv_writer(df.repartition(1), mode).csv(path)


def write_key_value(df: DataFrame, key: str, value: str, path: str, mode: str = "overwrite") -> None:
    """``key<TAB>value`` text lines, globally sorted by key across the part files."""
    (
        df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"), F.col(key).alias("_k"))
        .orderBy("_k")
        .select("value")
        .write.mode(mode)
        .text(path)
    )


def register_tables(spark: SparkSession, specs: Mapping[str, DataFrame]) -> None:
    """Expose DataFrames (for instance from the readers above) as named views for SQL."""
    for name, df in specs.items():
        df.createOrReplaceTempView(name)

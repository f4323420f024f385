"""Readers and writers for landed files and curated tables.

Readers always take a declared schema where one exists, so a scan never runs an
inference job and never lets a partition column change type. Writers replace
their target: Spark's file commit protocol only publishes a task's files when
the job commits, so a rerun after a stop replaces the partial output instead of
appending to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.schemas import snake_case


def table_path(source_dir: str, name: str) -> str:
    """Location of a landed table called ``name`` inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, source_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a landed Parquet table with its declared schema (no inference)."""
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def files_by_header(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """The files below ``paths``, in groups that share their first line.

    Tasks read the lines and keep one per file. Empty files are left out.
    """
    lines = spark.read.text(list(paths)).where("_metadata.file_block_start = 0")
    places = lines.select(F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("place"))
    groups: dict[str, list[str]] = {}
    for path, header in places.groupBy("path").agg(F.min_by("value", "place")).orderBy("path").collect():
        groups.setdefault(header, []).append(unquote(path))
    return [groups[header] for header in sorted(groups)]


def read_csv_text(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = ",",
    multi_line: bool = False,
    columns: Sequence[str] | None = None,
    with_file: bool = False,
) -> DataFrame:
    """Read header CSV files with every column as text.

    Headers are mapped to snake case ('APR DRG Code' becomes 'apr_drg_code').
    Spark takes one header per read and maps the other files' cells by
    position, so files are grouped by their header line, each group is read at
    once and the groups are combined by column name: files may order their
    columns differently or carry extra ones (missing columns are NULL), also
    within one folder. Doubled quotes inside quoted cells are read as one quote, and
    ``multi_line`` allows line breaks inside quoted cells. With ``with_file``
    each row also carries its file's name (``_file_name``), modification time
    (``_file_modified``) and path (``_file_path``), and its place in the read:
    the start of its block (``_block_start``) and a rising number (``_read_order``).
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)
    )
    meta = []
    if with_file:
        meta = [
            F.col("_metadata.file_name").alias("_file_name"),
            F.col("_metadata.file_modification_time").alias("_file_modified"),
            F.col("_metadata.file_path").alias("_file_path"),
            F.col("_metadata.file_block_start").alias("_block_start"),
            F.monotonically_increasing_id().alias("_read_order"),
        ]
    listed = [paths] if isinstance(paths, str) else list(paths)
    if not listed:
        raise ValueError("read_csv_text needs at least one path")
    parts = []
    for files in files_by_header(spark, listed) or [listed]:
        part = reader.csv(files)
        parts.append(part.select([F.col(f"`{c}`").cast("string").alias(snake_case(c)) for c in part.columns] + meta))
    df = parts[0]
    for part in parts[1:]:
        df = df.unionByName(part, allowMissingColumns=True)
    if columns is not None:
        present = set(df.columns)
        df = df.select(
            [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
        )
    return df


#: Files that a task may keep open while it writes a partitioned table.
OPEN_FILES = 64
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Write partitioned tables without sorting them, as long as this lasts.

    By default a task sorts all its rows by partition, to have one file open at a time, and
    spills them when they do not fit. Here it keeps a file open for each partition instead,
    and sorts only the rows that are left once ``OPEN_FILES`` are open. The session's
    setting is put back afterwards; a limit of its own stays as it is.
    """
    before = spark.conf.get(OPEN_FILES_SETTING)
    if int(before) > 0:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a curated table with its declared schema and column order.

    Partition columns are recovered from directory names with the declared
    type (a text severity '04' does not silently become 4 by inference), and
    the declared column order is restored, since Spark moves partition columns
    last.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select([f.name for f in schema.fields])


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    balance_files: bool = False,
) -> None:
    """Replace the table at ``path`` with ``df``.

    With ``partition_by`` the table gets one directory per value, NULL
    included. The whole table is replaced (static overwrite), whatever the
    session's partition overwrite mode. ``balance_files`` adds a rebalancing
    shuffle on the partition column so each task writes files of one value;
    adaptive execution splits large values across tasks and merges small ones.

    Folder names cannot tell empty text from NULL. So a text column stays in the
    files as it is, and the folders are named after a copy, ``<column>_folder``.
    """
    if partition_by is not None and isinstance(df.schema[partition_by].dataType, T.StringType):
        df = df.withColumn(f"{partition_by}_folder", F.col(partition_by))
        partition_by = f"{partition_by}_folder"
    if partition_by is not None and balance_files:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    with open_partitions(df.sparkSession):
        writer.parquet(path)


def read_by_extension(spark: SparkSession, path: str, infer_types: bool = True) -> DataFrame:
    """Open a landed file by its extension, for exploration.

    '.csv' is read with a header and, with ``infer_types``, inferred column
    types. '.json' is taken as a column-oriented document
    ``{column: {row index: value}}`` and reshaped to one row per index.
    """
    lower = path.lower().rstrip("/")
    if lower.endswith(".csv"):
        df = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("inferSchema", infer_types)
            .csv(path)
        )
        return df.select([F.col(f"`{c}`").alias(snake_case(c)) for c in df.columns])
    if lower.endswith(".json"):
        from wardbook.sources.column_json import column_json_to_rows, infer_cell_types

        docs = spark.read.text(path, wholetext=True).select(
            F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")
        )
        rows = column_json_to_rows(docs, columns=None)
        return infer_cell_types(rows) if infer_types else rows
    raise ValueError(f"cannot tell the format of {path!r} from its extension")

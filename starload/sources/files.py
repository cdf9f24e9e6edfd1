"""File listing helpers and metadata predicates that let Spark prune files before opening them."""

import uuid
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.values import sql_literal

FILE_VERSION = ["file_path", "file_size", "modified_at"]

# Files above this size are too large to load into a single row.
SPLIT_THRESHOLD_BYTES = 32 * 1024 * 1024

# File extensions that Spark recognises as compressed.
_COMPRESSED_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

# Estimated cost of opening a file, in bytes of text parsed. Spark's default of 4 MB limits a task to 32 files.
_OPEN_COST = {"spark.sql.files.openCostInBytes": str(32 * 1024)}
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def scan_files(
    spark: SparkSession, path: str, file_format: str, **options: str
) -> DataFrame:
    """Read a file source with its ``_metadata`` column, packing as many small files into each task as will fit.

    A scan is partitioned using the config of the session that created it. To leave other scans unaffected, this one
    is created in a separate session and passed back through a global temp view.
    """
    scan_session = spark.newSession()
    view_name = f"files_{uuid.uuid4().hex}"
    for key, value in (
        _OPEN_COST | spark.conf.getAll
    ).items() - scan_session.conf.getAll.items():
        # Keys without the "spark." prefix configure the file systems.
        if scan_session.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    scan_session.read.load(str(path), file_format, **options).select(
        "*", "_metadata"
    ).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the non-empty files at ``path``; ``content`` is read only if it is selected."""
    return scan_files(spark, path, "binaryFile")


def list_file_versions(spark: SparkSession, path: str) -> DataFrame:
    """List each file's ``file_path``, ``file_size`` and ``modified_at``; size and timestamp are 0 for empty files."""
    files_df = list_files(spark, path)
    # The binaryFile source returns no rows for empty files, but inputFiles() includes them.
    paths = [uri.replace(":///", ":/", 1) for uri in files_df.inputFiles()]
    paths_df = spark.createDataFrame(
        pa.table({"file_path": pa.array(paths, pa.string())})
    )
    return paths_df.join(_select_file_versions(files_df), "file_path", "left").fillna(0)


def stream_file_versions(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = 20_000
) -> DataFrame:
    """Stream the ``list_file_versions`` columns for non-empty files arriving in ``input_dir``, without opening them.

    If ``files_per_batch`` is None, a micro-batch includes all pending files. Spark would launch one listing task per
    file, so the listing parallelism is capped unless the session already configures it.
    """
    parallelism = spark.sparkContext.defaultParallelism
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, max(parallelism, 64))
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    # By default the source ignores files that are a week older than the newest one it has seen.
    reader = spark.readStream.options(maxFileAge="36500d")
    rate_limit = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    return _select_file_versions(
        reader.load(str(input_dir), "binaryFile", schema, **rate_limit)
    ).coalesce(parallelism)


def is_among_files(paths: Collection[str] | None) -> Column:
    """Build a predicate matching rows whose source file is in ``paths``; None matches all files."""
    if not paths:
        return F.lit(paths is None)
    # A single SQL expression is much faster to build than one Column per path.
    return F.expr(f"_metadata.file_path IN ({', '.join(map(sql_literal, paths))})")


def is_read_by_lines(threshold_bytes: int) -> Column:
    """Build a predicate matching rows from large files, or from compressed files, whose uncompressed size is unknown."""
    return (F.col("_metadata.file_size") > threshold_bytes) | F.col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_PATTERN)


def _select_file_versions(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        "_metadata.file_path", "length", F.unix_millis("modificationTime")
    ).toDF(*FILE_VERSION)

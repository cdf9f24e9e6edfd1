"""Read CSV exports: a header followed by one record per Kafka message, with quoted JSON cells."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources.csv_grammar import RECORD, with_cells
from starload.sources.files import (
    SPLIT_THRESHOLD_BYTES,
    is_among_files,
    is_read_by_lines,
    list_files,
)
from starload.sources.lines import read_lines
from starload.sources.split_csv import read_in_splits

# Maps export header names to output column names.
CELL_LABELS = {"metadata": "metadata_json", "value": "value_json"}
CELL_COLUMNS = tuple(CELL_LABELS.values())


def read_csv_records(
    spark: SparkSession,
    path: str,
    only: Collection[str] | None = None,
    split_above: int = SPLIT_THRESHOLD_BYTES,
) -> DataFrame:
    """Read the files at ``path`` into one row per record: ``file_path``, ``record_no``, ``header`` and ``cells``.

    ``record_no`` starts at 1 in each file, and empty lines are skipped. ``header`` holds the names from each file's
    own first record, trimmed and lowercased; duplicate names are suffixed with their column number. If given,
    ``only`` lists the ``file_path`` values to read, and no other file is opened.

    Files of up to ``split_above`` bytes are parsed whole, while larger ones are split across tasks.
    Both readers follow ``csv_grammar``, so file size affects the query plan but not the result.
    """
    files_df = list_files(spark, path)
    is_selected = is_among_files(only)
    use_line_reader = is_read_by_lines(split_above)
    text = F.col("content").cast("string")
    text = F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)
    small_files_df = files_df.where(is_selected & ~use_line_reader)
    small_files_df = small_files_df.select(
        "_metadata.file_path",
        F.regexp_extract_all(text, F.lit(RECORD), 0).alias("records"),
    )
    small_files_df = _deduplicate_header(
        small_files_df.withColumn("header", F.get("records", 0))
    )
    records_df = small_files_df.select(
        "file_path",
        "header",
        F.posexplode_outer("records").alias("record_no", "record"),
    )
    records_df = records_df.where(F.col("record_no") > 0).withColumn(
        "record_no", F.col("record_no").cast("bigint")
    )
    if not files_df.where(is_selected & use_line_reader).select("length").isEmpty():
        records_df = records_df.unionByName(
            _deduplicate_header(
                read_in_splits(read_lines(spark, path, is_selected & use_line_reader))
            )
        )
    return with_cells(records_df, "record", "cells").select(
        "file_path", "record_no", "header", "cells"
    )


def read_csv_cells(
    spark: SparkSession,
    path: str,
    numbered: bool = False,
    by_header: bool = True,
    only: Collection[str] | None = None,
    split_above: int = SPLIT_THRESHOLD_BYTES,
) -> DataFrame:
    """Apply ``export_cells`` to the output of ``read_csv_records``, keeping ``record_no`` if ``numbered`` is set."""
    cells_df = export_cells(read_csv_records(spark, path, only, split_above), by_header)
    return cells_df if numbered else cells_df.drop("record_no")


def export_cells(records_df: DataFrame, by_header: bool = True) -> DataFrame:
    """Replace ``header`` and ``cells`` with ``CELL_COLUMNS``; empty or missing cells become null, extras are ignored.

    Cells are resolved by each file's header, and the read fails if a record's header lacks either required name.
    If ``by_header`` is false, the first two cells are used regardless of their names.
    """
    if not by_header:
        cell_exprs = {
            column: F.nullif(F.get("cells", index), F.lit(""))
            for index, column in enumerate(CELL_COLUMNS)
        }
        return records_df.withColumns(cell_exprs).drop("header", "cells")

    def get_required_cell(label: str) -> Column:
        error_message = F.concat(
            "file_path",
            F.lit(f" has no column {label}; other layouts need an inferred schema"),
        )
        return F.when(
            F.array_contains("header", label), get_cell_by_name(label)
        ).otherwise(F.raise_error(error_message))

    return records_df.withColumns(
        {column: get_required_cell(label) for label, column in CELL_LABELS.items()}
    ).drop("header", "cells")


def get_cell_by_name(label: str) -> Column:
    """Look up a cell by header name, returning null if it is empty or the file has no such column."""
    return F.nullif(
        F.get("cells", F.array_position("header", label).cast("int") - 1), F.lit("")
    )


def _deduplicate_header(df: DataFrame) -> DataFrame:
    def suffix_if_duplicate(name: Column, index: Column) -> Column:
        return F.when(F.array_position("header", name) > index, name).otherwise(
            F.concat_ws("_", name, index + 1)
        )

    df = with_cells(df, "header", "header")
    df = df.withColumn(
        "header", F.transform("header", lambda name: F.lower(F.trim(name)))
    )
    return df.withColumn("header", F.transform("header", suffix_if_duplicate))

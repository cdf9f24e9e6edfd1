"""Restore CSV files that were archived as the rows of a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.session import create_folder, qualify_path, new_scratch_path


def unpack_files(files: DataFrame, folder: str | None = None) -> str:
    """Write each ``csv_text`` to ``<file_id>.csv`` from the executors and return the output directory.

    ``folder`` defaults to a new scratch directory. The files are written with Arrow because Spark's
    text writer would append a newline, altering truncated files.
    """
    spark = files.sparkSession
    folder = (
        qualify_path(spark, folder) if folder else new_scratch_path(spark, "exports")
    )
    create_folder(spark, folder)

    def write_partition(batches):
        import uuid
        from urllib.parse import quote

        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(
            quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
        )
        for batch in batches:
            for file_id, text in zip(batch["file_id"].to_pylist(), batch["csv_text"]):
                # Readers skip hidden files, so they never see a partial write from a failed task.
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{root}/{file_id}.csv")
        yield from ()

    write_df = files.select("file_id", "csv_text").mapInArrow(
        write_partition, "file_id bigint"
    )
    write_df.write.format("noop").mode("append").save()
    return folder


def archived_file_id(path: Column | str = "file_path") -> Column:
    """Extract the ``file_id`` from the path of a file written by ``unpack_files``."""
    return F.regexp_extract(path, r"(-?[0-9]+)\.csv\z", 1).cast("bigint")

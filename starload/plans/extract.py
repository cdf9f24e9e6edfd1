"""The extract step: parse CSV files of JSON cells into flat, typed records."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from starload.operators.json_decode import Field, decode_json
from starload.sources.csv_files import CELL_COLUMNS, read_csv_cells

METADATA_CELL, VALUE_CELL = CELL_COLUMNS

# Export schema: each output column with the name and type of its source JSON field.
METADATA_FIELDS = (
    Field("kafka_offset", "offset", "bigint"),
    Field("kafka_partition", "partition", "int"),
    Field("topic", "topic"),
    Field("create_time", "CreateTime", "bigint"),
    Field("host", "host", within="key"),
)
VALUE_FIELDS = (
    Field("log_type", "type"),
    Field("raw_message", "rawMessage"),
    Field("remote_address", "remoteAddress"),
    Field("facility", "facility", "int"),
    Field("log_level", "level", "int"),
    Field("log_timestamp", "timestamp", "bigint"),
    Field("message", "message"),
)
# Fields in the value cell that devices rarely populate.
SPARSE_FIELDS = (
    Field("app_name", "appName"),
    Field("device_event_class_id", "deviceEventClassId"),
    Field("device_product", "deviceProduct"),
    Field("device_vendor", "deviceVendor"),
    Field("device_version", "deviceVersion"),
    Field("cef_extension", "extension"),
    Field("message_id", "messageId"),
    Field("cef_name", "name"),
    Field("process_id", "processId"),
    Field("received_date", "receivedDate"),
    Field("severity", "severity"),
    Field("structured_data", "structuredData"),
    Field("syslog_tag", "tag"),
    Field("syslog_version", "version"),
)

CELL_FIELDS = {METADATA_CELL: METADATA_FIELDS, VALUE_CELL: VALUE_FIELDS + SPARSE_FIELDS}
ALL_FIELDS = METADATA_FIELDS + VALUE_FIELDS + SPARSE_FIELDS

MAIN_COLUMNS = tuple(field.column for field in METADATA_FIELDS + VALUE_FIELDS)
SPARSE_COLUMNS = tuple(field.column for field in SPARSE_FIELDS)

# Maps each column to its JSON field name in the export.
EXPORT_NAMES = {field.column: field.name for field in ALL_FIELDS}


def decode_cells(
    cells: DataFrame, columns: Collection[str] | None = None, diagnose: bool = False
) -> DataFrame:
    """Add the record columns decoded from the JSON cells, parsing only ``columns`` if given."""
    selected_fields = {
        cell: [field for field in fields if columns is None or field.column in columns]
        for cell, fields in CELL_FIELDS.items()
    }
    return decode_json(cells, selected_fields, diagnose)


def decode_records(
    cells: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Replace the JSON cells with the decoded record columns."""
    return decode_cells(cells, columns).drop(*CELL_COLUMNS)


def extract(
    spark: SparkSession, path: str, columns: Collection[str] | None = None
) -> DataFrame:
    """Read the CSV files at ``path`` into one flat row per record, including malformed records."""
    return decode_records(read_csv_cells(spark, path).drop("file_path"), columns)

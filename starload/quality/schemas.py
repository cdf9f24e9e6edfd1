"""Schema inference for the JSON cells, with checks for schema drift and data loss from sampled schemas."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.values import or_empty, quoted
from starload.operators.columns import deduplicate_names, distinct_values, stack
from starload.operators.json_decode import Field, decode_json
from starload.operators.json_profile import (
    field_kinds,
    field_types,
    infer_fields,
    json_fields,
    json_objects,
)
from starload.operators.structs import MAX_FIELDS, collect_fields
from starload.sources.csv_files import CELL_LABELS

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Matches any JSON with a literal or escaped dot in a field name, with few false positives.
_DOTTED_NAME = r'\.[^".]*+(?:"\s*:|(?<=\\)")|\\u002[eE]'


def build_schema_report(export_df: DataFrame) -> DataFrame:
    """Report each field path in both JSON cells, with its type and how often it is present and non-null.

    A dotted field name can collide with a nested field's path. In that case, a second scan separates the rows
    with dotted names, so that a cell containing both forms is counted once. Both values contribute to the inferred type.
    """
    path = F.array_join("names", ".")
    types_df = field_kinds(export_df, CELL_LABELS).withColumn("path", path)
    path_variants_df = types_df.groupBy("cell", "path").agg(
        F.size(F.collect_set("names")).alias("count")
    )
    if path_variants_df.where(F.col("count") > 1).isEmpty():
        return field_types(types_df, "path")

    json_columns = list(CELL_LABELS.values())
    content_hash = F.when(
        F.concat_ws(" ", *json_columns).rlike(_DOTTED_NAME),
        F.sha2(F.to_json(F.struct(*json_columns)), 256),
    )
    types_df = field_kinds(
        export_df.withColumn("content", content_hash), CELL_LABELS, by=["content"]
    ).withColumn("path", path)
    nulls_last_window = Window.partitionBy("content", "cell", "path").orderBy(
        F.col("kind").isNull()
    )
    deduplicated_count = F.when(
        F.row_number().over(nulls_last_window) == 1, F.col("cells")
    ).otherwise(0)
    dotted_df = types_df.where(F.col("content").isNotNull()).withColumn(
        "cells", deduplicated_count
    )
    return field_types(
        types_df.where(F.col("content").isNull()).unionByName(dotted_df), "path"
    )


def detect_schema_drift(export_df: DataFrame) -> DataFrame:
    """Find the top-level fields that were added, were removed or changed type since the previous batch."""
    batch_numbers = distinct_values(export_df, "batch_no")
    types_df = (
        json_fields(json_objects(export_df, CELL_LABELS, keep=["batch_no"]))
        .select("batch_no", "cell", "field", "kind")
        .dropna(subset="kind")
        .distinct()
    )
    sorted_batches = F.lit(batch_numbers).cast("array<int>")
    next_batch_no = F.get(
        sorted_batches, F.array_position(sorted_batches, F.col("batch_no")).cast("int")
    )
    # Emit each batch's types twice: as its own "after" state and as the next batch's "before" state.
    stacked_df = stack(
        types_df,
        [
            {"compared": "batch_no", "is_own": F.lit(True)},
            {"compared": next_batch_no, "is_own": F.lit(False)},
        ],
        keep=["cell", "field", "kind"],
    )

    def concat_types(condition):
        return or_empty(
            F.array_join(
                F.sort_array(F.collect_set(F.when(condition, F.col("kind")))), ","
            )
        )

    comparison_df = (
        stacked_df.where(F.col("compared") > F.get(sorted_batches, 0))
        .groupBy(F.col("compared").alias("batch_no"), "cell", "field")
        .agg(
            concat_types(~F.col("is_own")).alias("kinds_before"),
            concat_types(F.col("is_own")).alias("kinds_after"),
        )
    )
    types_before = F.col("kinds_before")
    types_after = F.col("kinds_after")
    drift = (
        F.when(types_before == "", "added")
        .when(types_after == "", "removed")
        .otherwise("retyped")
    )
    return comparison_df.where(types_before != types_after).withColumn("drift", drift)


def find_fields_missing_from_first_record(
    records: DataFrame, file_col: str
) -> DataFrame:
    """Find the populated fields in each file that a schema inferred from its first record would miss."""
    is_first = F.col("record_no") == 1
    objects_df = json_objects(records, CELL_LABELS, keep=[file_col, "record_no"])
    fields_df = json_fields(
        objects_df.withColumn("usable", is_first & F.col("members").isNotNull()),
        keep_empty=True,
    )
    counts_df = fields_df.groupBy(file_col, "cell", "field").agg(
        F.max(is_first).alias("sampled"),
        F.max("usable").alias("usable"),
        F.count("kind").alias("lost_values"),
    )
    return (
        counts_df.withColumn(
            "sample_usable", F.max("usable").over(Window.partitionBy(file_col, "cell"))
        )
        .where(~F.col("sampled") & (F.col("lost_values") > 0))
        .select(file_col, "cell", "field", "sample_usable", "lost_values")
    )


def plan_flat_columns(
    export_df: DataFrame, reserved: list[str], max_fields: int = MAX_FIELDS
) -> dict[str, list[Field]]:
    """Map each cell label to its inferred top-level fields, each with a unique column name.

    The Kafka key is replaced by its host field, which also overrides the host in the value. Names that
    occur in both cells are prefixed with the cell label, and remaining collisions get a numeric suffix.
    Nested and mixed-type values are kept as JSON strings.
    """
    specs_by_cell = {label: {} for label in CELL_LABELS}
    for row in collect_fields(
        infer_fields(export_df, CELL_LABELS, nested=False), max_fields
    ):
        data_type = (
            row.data_type
            if row.data_type in ("bigint", "double", "boolean")
            else "string"
        )
        specs_by_cell[row.cell][row.names[0]] = (data_type, None)
    if specs_by_cell["metadata"].pop("key", None):
        specs_by_cell["metadata"]["host"] = ("string", "key")
    specs_by_cell["value"].pop("host", None)

    shared_names = set.intersection(
        *[
            {name.translate(_ASCII_LOWER) for name in fields}
            for fields in specs_by_cell.values()
        ]
    )
    source_fields = [
        (label, name) for label, fields in specs_by_cell.items() for name in fields
    ]
    candidate_names = [
        (
            name
            if name and name.translate(_ASCII_LOWER) not in shared_names
            else f"{label}_{name}"
        )
        for label, name in source_fields
    ]
    fields_by_cell = {label: [] for label in specs_by_cell}
    for column, (label, name) in zip(
        deduplicate_names(candidate_names, taken=reserved), source_fields
    ):
        fields_by_cell[label].append(Field(column, name, *specs_by_cell[label][name]))
    return fields_by_cell


def flatten_all(
    export_df: DataFrame, fields_by_cell: dict[str, list[Field]]
) -> DataFrame:
    """Replace the JSON cells with the flat columns defined in ``fields_by_cell``."""
    flat_df = decode_json(
        export_df,
        {CELL_LABELS[label]: fields for label, fields in fields_by_cell.items()},
    )
    passthrough_columns = [
        name for name in export_df.columns if name not in CELL_LABELS.values()
    ]
    return flat_df.select(
        *passthrough_columns,
        *[
            quoted(field.column)
            for fields in fields_by_cell.values()
            for field in fields
        ],
    )


def count_populated_values(
    flat_df: DataFrame, fields_by_cell: dict[str, list[Field]]
) -> DataFrame:
    """Count the non-null values in each column defined in ``fields_by_cell``."""
    column_counts = [
        F.struct(F.lit(field.column), F.lit(label), F.count(quoted(field.column)))
        for label, fields in fields_by_cell.items()
        for field in fields
    ]
    report = F.array(*column_counts).cast(
        "array<struct<column_name: string, cell: string, non_null: bigint>>"
    )
    return flat_df.agg(report.alias("report"), F.count("*")).select(F.inline("report"))

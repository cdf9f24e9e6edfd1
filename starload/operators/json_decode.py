"""Decode JSON cells into flat, typed columns from a declared list of fields."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from starload.functions import json_text
from starload.functions.json_text import (
    SENTINEL_FIELD,
    get_parsed_object,
    has_parse_errors,
    parse_with_sentinel,
)
from starload.functions.values import any_of, evaluate_once, quoted
from starload.operators.columns import with_columns_once

COLUMN_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}

# JSON literal types accepted by each column type, as reported by schema_of_variant.
_ACCEPTED_TYPES = {
    "int": ["BIGINT"],
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
}

# Matches numbers the parser may have reformatted, either standalone or nested in an object or array.
_NUMBER_PATTERN = r'(?:-?[0-9]++\.[0-9]++(?:E-?[0-9]++)?|0|"-?Infinity")'
_REWRITTEN_NUMBER_PATTERN = (
    rf"\A(?:{_NUMBER_PATTERN}\z|(?=[{{\[])(?s:.*?)[:,\[]{_NUMBER_PATTERN}[,}}\]])"
)

_TYPE_MISMATCH = "misfit"


@dataclass(frozen=True)
class Field:
    """Maps the JSON field ``name``, optionally nested in the object ``within``, to the output ``column``.

    ``type`` is a key of ``COLUMN_TYPES``, or an array or struct type.
    """

    column: str
    name: str
    type: str | ArrayType | StructType = "string"
    within: str | None = None

    @property
    def data_type(self) -> DataType:
        return COLUMN_TYPES.get(self.type, self.type)


def decode_json(
    df: DataFrame, cell_fields: Mapping[str, Sequence[Field]], diagnose: bool = False
) -> DataFrame:
    """Add a column for each declared field of each JSON cell, parsing only those fields in a single pass.

    A cell that is not exactly one JSON object yields null for all its fields. A value that does not
    match its column type becomes null without affecting other fields. String columns accept any value
    as JSON text and preserve number formatting. Keys are case-sensitive, and the last duplicate key
    is used. The rare cells with parse errors or reformatted numbers are parsed a second time.

    ``diagnose`` adds the flags ``<cell>_readable`` and ``<cell>_mistyped`` to explain null values.
    """
    parse_columns = {}
    first_pass_columns = {}
    checked_columns = {}
    columns = [F.col(quoted(name)) for name in df.columns]
    for cell, fields in cell_fields.items():
        parsed, first_pass, decoded = (
            F.col(f"_{step}_{cell}") for step in ("parsed", "first", "once_checked")
        )
        parse_columns[f"_parsed_{cell}"] = parse_with_sentinel(
            cell, _build_parse_schema(fields)
        )
        first_pass_columns[f"_first_{cell}"] = get_parsed_object(parsed).cast(
            _build_parse_schema(fields, numbered=True)
        )
        checked_columns[f"_checked_{cell}"] = _reparse_if_ambiguous(
            cell, parsed, first_pass, fields
        )

        mismatches = [decoded[_TYPE_MISMATCH].isNotNull()]
        for index, field in enumerate(fields):
            value, is_mismatch = _cast_and_check_type(
                _get_numbered_field(decoded, index, field), field
            )
            columns.append(value.alias(field.column))
            mismatches.append(is_mismatch)
        if diagnose:
            columns.append(decoded.isNotNull().alias(f"{cell}_readable"))
            columns.append(
                (decoded.isNotNull() & any_of(mismatches)).alias(f"{cell}_mistyped")
            )
    # Projections use codegen but generator inputs are interpreted, so build the structs before the generator.
    parsed_df = (
        with_columns_once(df, parse_columns)
        .withColumns(first_pass_columns)
        .withColumns(checked_columns)
    )
    return with_columns_once(
        parsed_df, {f"_once{name}": F.col(name) for name in checked_columns}
    ).select(columns)


def _build_parse_schema(fields: Sequence[Field], numbered: bool = False) -> StructType:
    """Build the parse schema; ``numbered`` uses positional field names to avoid case-insensitive collisions."""
    field_types: dict[str, DataType] = {}
    for index, field in enumerate(fields):
        name = f"f{index}" if numbered else field.name
        # A variant accepts any value and preserves its JSON type, which distinguishes "6" from 6.
        dtype = VariantType() if field.type in _ACCEPTED_TYPES else StringType()
        if field.within is None:
            field_types[name] = dtype
        else:
            field_types.setdefault(
                f"in_{field.within}" if numbered else field.within, StructType()
            ).add(name, dtype)
    trailing_field = (
        StructField(_TYPE_MISMATCH, StringType()) if numbered else SENTINEL_FIELD
    )
    return StructType(
        [
            *(StructField(name, dtype) for name, dtype in field_types.items()),
            trailing_field,
        ]
    )


def _get_numbered_field(struct: Column, index: int, field: Field) -> Column:
    return (struct if field.within is None else struct[f"in_{field.within}"])[
        f"f{index}"
    ]


def _reparse_if_ambiguous(
    cell: str, parsed: Column, first_pass: Column, fields: Sequence[Field]
) -> Column:
    """Return the numbered struct ``first_pass``, or reparse on parse errors or possibly reformatted numbers."""
    texts = [
        _get_numbered_field(first_pass, index, field)
        for index, field in enumerate(fields)
        if field.type not in _ACCEPTED_TYPES
    ]
    reparsed = evaluate_once(
        json_text.parse_tagged_members(cell),
        lambda members: _build_struct_from_members(members, fields),
    )
    return F.when(
        has_parse_errors(parsed) | any_of(map(_may_be_rewritten, texts)), reparsed
    ).otherwise(first_pass)


def _may_be_rewritten(text: Column) -> Column:
    # The comparisons are far cheaper than the regex and rule out any value that starts with a letter.
    return ((text < ":") | text.startswith("{") | text.startswith("[")) & text.rlike(
        _REWRITTEN_NUMBER_PATTERN
    )


def _build_struct_from_members(members: Column, fields: Sequence[Field]) -> Column:
    """Build the numbered struct from ``parse_tagged_members`` output; its last field flags non-object parents."""
    struct_fields: dict[str, list[Column]] = {}
    mismatches = {}
    for index, field in enumerate(fields):
        parent_members = members
        if field.within is not None:
            parent = json_text.member(members, field.within)
            parent_members, mismatches[f"in_{field.within}"] = (
                json_text.parse_nested_members(parent),
                ~parent.startswith("{"),
            )
        marked = json_text.member(parent_members, field.name)
        value = (
            evaluate_once(marked, _as_variant)
            if field.type in _ACCEPTED_TYPES
            else json_text.as_written(marked)
        )
        struct_fields.setdefault(
            f"in_{field.within}" if field.within else f"f{index}", []
        ).append(value.alias(f"f{index}"))
    values = [
        F.struct(*cols).alias(name) if name in mismatches else cols[0]
        for name, cols in struct_fields.items()
    ]
    return F.when(
        members.isNotNull(),
        F.struct(
            *values, F.when(any_of(mismatches.values()), "").alias(_TYPE_MISMATCH)
        ),
    )


def _as_variant(marked: Column) -> Column:
    """Convert to a variant; anything but a number or boolean becomes a string, which typed columns reject."""
    literal = F.try_parse_json(json_text.extract_literal(marked))
    return F.coalesce(literal, marked.cast("variant"))


def _cast_and_check_type(parsed: Column, field: Field) -> tuple[Column, Column]:
    """Return the parsed value cast to the field's type, along with a type mismatch flag."""
    if field.type not in _ACCEPTED_TYPES:
        return (
            parsed
            if field.type == "string"
            else json_text.parse_nested(parsed, field.type)
        ), F.lit(False)
    type_matches = any_of(
        F.schema_of_variant(parsed).startswith(dtype)
        for dtype in _ACCEPTED_TYPES[field.type]
    )
    # For integers, casting the JSON text is faster than casting the variant directly.
    value = F.when(
        type_matches,
        (parsed if field.type == "double" else F.to_json(parsed)).try_cast(field.type),
    )
    return value, parsed.isNotNull() & ~F.is_variant_null(parsed) & value.isNull()

"""Strict parsing of strings that should contain exactly one JSON object, with lossless value extraction."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from starload.functions.values import evaluate_once

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRING_MAP_TYPE = MapType(StringType(), StringType())

# The sentinel and tags are randomly generated on each run so that they do not collide with input data.
_SENTINEL_TOKEN = secrets.token_hex(8)
_CELLS = f"c{_SENTINEL_TOKEN}"
_LITERAL = f"l{_SENTINEL_TOKEN}"
_STRING = f"s{_SENTINEL_TOKEN}"
SENTINEL_FIELD = StructField(f"e{_SENTINEL_TOKEN}", StringType())

# Group 2 captures the next number or boolean outside a string; group 1 captures the text before it.
_NEXT_LITERAL = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^-"0-9tf]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|true|false)(?=\s*+[,}\]])"
)
_STRING_LIKE_CONTAINER = r'(:\s*+")(?=[{\[\\])'


def parse_with_sentinel(text: Column | str, object_type: DataType) -> Column:
    """Parse ``text`` as the first element of a JSON array whose second element is a sentinel.

    On its own, ``from_json`` stops after the first value and so accepts ``{"a": 1} anything``. The
    sentinel is parsed only if the input is exactly one value. ``object_type`` must be a map, or a
    struct containing ``SENTINEL_FIELD``. Read the result with ``get_parsed_object`` and ``has_parse_errors``.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_CELLS}":['), text, F.lit(f',{{"{SENTINEL_FIELD.name}":""}}]}}')
    )
    schema = (
        StructType().add(_CELLS, ArrayType(object_type)).add("__errors__", StringType())
    )
    return F.from_json(
        wrapped,
        schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "__errors__"},
    )


def get_parsed_object(parsed: Column) -> Column:
    """Return the object parsed by ``parse_with_sentinel``, or null if the input was not exactly one object."""
    elements = parsed[_CELLS]
    return F.when(
        (F.size(elements) == 2) & F.get(elements, 1)[SENTINEL_FIELD.name].isNotNull(),
        F.get(elements, 0),
    )


def has_parse_errors(parsed: Column) -> Column:
    """Check whether the parser skipped any input because of malformed syntax or a type mismatch."""
    return parsed["__errors__"].isNotNull()


def is_object(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object. Never returns null."""
    return get_parsed_object(
        parse_with_sentinel(text, StructType([SENTINEL_FIELD]))
    ).isNotNull()


def parse_tagged_members(text: Column | str) -> Column:
    """Parse ``text`` into a map of tagged values, or null if it is not exactly one object. Slow but lossless.

    The parser reformats numbers, and a string map cannot distinguish "6" from 6. Numbers and booleans are therefore
    converted to tagged strings first, and strings that start like an object or array are tagged too. As a result,
    only objects and arrays start with a bracket. Read the values with ``as_written`` or ``extract_literal``.
    """
    tagged = F.regexp_replace(
        _tag_literals(text), _STRING_LIKE_CONTAINER, f"$1{_STRING}"
    )
    return evaluate_once(
        parse_with_sentinel(tagged, STRING_MAP_TYPE),
        lambda parsed: F.when(~has_parse_errors(parsed), get_parsed_object(parsed)),
    )


def member(members: Column, key: str) -> Column:
    """Return the value for ``key``, using the last occurrence if the key is duplicated."""
    return F.try_element_at(
        F.filter(F.map_entries(members), lambda entry: entry.key == key), F.lit(-1)
    ).value


def parse_nested_members(marked: Column) -> Column:
    """Parse a tagged value into a map of its members, or null if it is not an object."""
    return F.when(marked.startswith("{"), F.from_json(marked, STRING_MAP_TYPE))


def as_written(marked: Column) -> Column:
    """Strip tags, returning strings unescaped and other values as JSON with the original number formatting."""
    return F.regexp_replace(marked, f'"{_LITERAL}([^"]*+)"|{_LITERAL}|{_STRING}', "$1")


def extract_literal(marked: Column) -> Column:
    """Return the text of a tagged number or boolean, or null for any other value."""
    return F.when(
        marked.startswith(_LITERAL), F.substr(marked, F.lit(len(_LITERAL) + 1))
    )


def parse_nested(text: Column, data_type: ArrayType | StructType) -> Column:
    """Parse JSON text as an array or struct. String arrays accept elements of any type and keep them as written."""
    if data_type == ArrayType(StringType()):
        return F.transform(F.from_json(_tag_literals(text), data_type), as_written)
    return F.from_json(text, data_type, STRICT_JSON_OPTIONS)


def _tag_literals(text: Column | str) -> Column:
    return F.regexp_replace(text, _NEXT_LITERAL, f'$1"{_LITERAL}$2"')

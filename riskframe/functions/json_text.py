"""Strict parsing of JSON strings of any size against a schema.

``from_json`` coerces numbers and objects into string fields, rejects a whole array if one element has a different
structure, and ignores trailing content after the first value. Variants have a size limit. This module accepts
only complete documents and treats values of the wrong type as null.

Every string in a document is first prefixed with a marker. Values are then extracted as strings, one nesting level
at a time, and their first character identifies their type. Parsing has two steps so an array can be exploded in
between: ``parse_json_document`` validates the document, and ``cast_json_value`` casts it or one of its elements.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from riskframe.functions.arrays import evaluate_once

_MARKER = "_"
_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_ARRAY = ArrayType(StringType())
_OPTIONS = {
    **dict.fromkeys(["allowSingleQuotes", "allowNonNumericNumbers"], "false"),
    **dict.fromkeys(["maxStringLen", "maxNumLen"], str(2**31 - 1)),
}


def parse_json_document(text: Column, schema: ArrayType | StructType) -> Column:
    """Validate a document and prepare it for ``cast_json_value``. A JSON array becomes an array of its elements.

    Return null unless the text is exactly one JSON value of the schema's top-level type.
    """
    # The parser stops after the first value. Wrapping the input as "[text,[checksum]]" forces a full parse:
    # the checksum is the second element only if there is no trailing content after that value.
    checksum = xxhash64(text).cast("string")
    sentinel = concat(lit("["), checksum, lit("]"))
    wrapped = concat(
        lit("["),
        regexp_replace(text, _STRING, f'"{_MARKER}$1'),
        lit(","),
        sentinel,
        lit("]"),
    )
    if isinstance(schema, ArrayType):
        pairs = from_json(wrapped, ArrayType(_STRING_ARRAY), _OPTIONS)
        return evaluate_once(
            pairs, lambda pair: when(get(pair, 1) == array(checksum), pair[0])
        )
    pairs = from_json(wrapped, _STRING_ARRAY, _OPTIONS)
    return evaluate_once(
        pairs,
        lambda pair: when(
            (get(pair, 1) == sentinel) & is_object(get(pair, 0)), pair[0]
        ),
    )


def is_object(element: Column) -> Column:
    """Check whether an element returned by ``parse_json_document`` is a JSON object."""
    return element.startswith("{")


def cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast an object or array element from ``parse_json_document`` to ``data_type``; type mismatches become null."""
    if isinstance(data_type, StructType):
        return when(is_object(value), _cast_json_fields(value, data_type))
    if isinstance(data_type, ArrayType):
        elements = when(
            value.startswith("["), from_json(value, _STRING_ARRAY, _OPTIONS)
        )
        return transform(
            elements, lambda element: cast_json_value(element, data_type.elementType)
        )
    if isinstance(data_type, StringType):
        return when(value.startswith(_MARKER), substr(value, lit(len(_MARKER) + 1)))
    if isinstance(data_type, BooleanType):
        return when(value.isin("true", "false"), value == "true")
    if isinstance(data_type, NumericType):
        return value.try_cast(data_type)
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")


def _cast_json_fields(value: Column, schema: StructType) -> Column:
    string_schema = StructType(
        [StructField(_MARKER + name, StringType()) for name in schema.names]
    )
    return evaluate_once(
        from_json(value, string_schema, _OPTIONS),
        lambda raw: struct(
            *[
                cast_json_value(raw[_MARKER + f.name], f.dataType).alias(f.name)
                for f in schema
            ]
        ),
    )

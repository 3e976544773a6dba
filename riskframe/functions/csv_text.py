"""Parse RFC 4180 CSV stored in a string column, with LF or CRLF line endings.

``from_csv`` parses a single record and silently repairs malformed quoting; these expressions parse whole files
and detect malformed ones. All regex repetition is possessive, so matching takes linear time and
constant stack space on files of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?>{_QUOTED_FIELD}|(?:[^",\r\n]++|\r(?!\n))*+)'
_WELL_QUOTED_FILE = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_RECORD = r'\G(?!\z)((?:[^"\r\n]++|"[^"]*+"|\r(?!\n))*+)(?:\r?\n|\z)'
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED_FIELD}?)?[^,]*+)"

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def split_records(text: Column) -> Column:
    """Split a file into records without line endings, keeping blank ones. Return null if quoting is malformed."""
    return when(
        text.rlike(_WELL_QUOTED_FILE), regexp_extract_all(text, lit(_RECORD), 1)
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields. An empty field becomes null if unquoted and an empty string if quoted."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1
    )
    return transform(
        when(record.contains('"'), raw_fields).otherwise(split(record, ",")), _unquote
    )


def last_header_position(header: Column, name: str) -> Column:
    """Return the 1-based index of the last header field equal to ``name``, or null if there is none."""
    return array_max(
        transform(header, lambda field, index: when(field == name, index + 1))
    )


def parse_value(field: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is not valid for that type.

    Integers must be plain digits with an optional sign. Other numbers may have an exponent and surrounding spaces.
    """
    if isinstance(data_type, IntegralType):
        return when(field.rlike(_INTEGER), field.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return when(field.rlike(_DECIMAL_NUMBER), field.try_cast(data_type))
    return field.try_cast(data_type)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).when(
        field != "", field
    )

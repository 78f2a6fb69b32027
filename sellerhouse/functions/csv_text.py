"""Column expressions for parsing RFC 4180 CSV text and strictly casting its fields.

``from_csv`` is unsuitable for landing files: it parses a single record, maps columns by position,
hides the field count and reads ``1,5`` as 15. All unbounded quantifiers below are possessive, so
matching avoids backtracking and stack growth regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_LONE_CR = r"\r(?!\n)"
# Only a leading quote opens a quoted field, so a stray quote cannot consume subsequent lines.
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|{_LONE_CR})*+"
_RECORD = rf"(?=[^\r\n]|{_LONE_CR}){_FIELD}(?:,{_FIELD})*+"

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Required format for each data type in a landing file.
STRICT_FORMATS = {
    "int": r"-?[0-9]++",
    "decimal": r"-?[0-9]++(?:\.[0-9]{1,2})?",
    "timestamp_ntz": rf"{_DATE} {_TIME}",
}
# Database dumps also contain zero-padded decimals, bare dates and fractional ISO timestamps.
DUMP_FORMATS = {
    "int": STRICT_FORMATS["int"],
    "decimal": r"-?[0-9]++(?:\.[0-9]{1,2}0*+)?",
    "timestamp_ntz": rf"{_DATE}(?:[ T]{_TIME}(?:\.[0-9]{{1,6}})?)?",
}


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, header first, dropping the BOM, line endings and empty lines."""
    return regexp_extract_all(regexp_replace(text, r"\A\x{FEFF}", ""), lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    terminated = concat(record, lit(","))
    quote_aware_fields = regexp_extract_all(
        terminated, lit(rf"((?:{_QUOTED})?+[^,]*+),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def is_complete_record(line: Column) -> Column:
    """Check that a line closes all quoted fields and parses the same wherever a reader starts.

    Lone carriage returns, byte-order marks and blank lines all depend on the start position.
    """
    field = r'(?:"(?:[^"\r]++|"")*+"|(?!")[^,\r]*+)'
    return matches(line, rf"(?!\x{{FEFF}}|[\x00- ]*+\z){field}(?:,{field})*+\r?")


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def field_value(field: Column) -> Column:
    """Unquote a field, returning null if it is empty, whether quoted or not."""
    return when(~field.isin("", '""'), unquote(field))


def matches(value: Column, pattern: str) -> Column:
    """Check whether the entire value matches the pattern."""
    return value.rlike(rf"\A(?:{pattern})\z")


def try_cast_strict(
    value: Column, sql_type: str, formats: dict[str, str] = STRICT_FORMATS
) -> Column:
    """Cast a value to ``sql_type``, returning null if it is malformed, invalid or out of range."""
    if sql_type == "string":
        return value
    base_type = sql_type.partition("(")[0]
    return when(matches(value, formats[base_type]), value.try_cast(sql_type))


def type_inference_aggs(value: Column) -> list[Column]:
    """Return aggregates counting non-null values and valid integers, numbers and timestamps.

    Values with leading zeros are treated as codes, so the zip prefix 01234 counts as a string.
    """
    integer_pattern = r"-?(?:0|[1-9][0-9]{0,17})"
    return [
        count(value).alias("value_count"),
        count_if(matches(value, integer_pattern)).alias("integer_count"),
        count_if(matches(value, rf"{integer_pattern}(?:\.[0-9]++)?")).alias(
            "number_count"
        ),
        count(try_cast_strict(value, "timestamp_ntz")).alias("timestamp_count"),
    ]


def inferred_type(timestamp_type: str = "timestamp") -> Column:
    """Return the narrowest type that fits every value counted by ``type_inference_aggs``."""
    value_count = col("value_count")
    return (
        when(value_count == 0, "string")
        .when(col("integer_count") == value_count, "bigint")
        .when(col("number_count") == value_count, "double")
        .when(col("timestamp_count") == value_count, timestamp_type)
        .otherwise("string")
    )

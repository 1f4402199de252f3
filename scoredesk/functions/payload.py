"""Strict parsing of JSON call payloads with ``from_json``.

Parsing a payload as a map of strings loses the distinction between ``"1"`` and ``1``, and Spark
ignores trailing content after the first value. To solve both problems, every JSON string is
prefixed with a one-letter tag before parsing. The tag identifies string values, and an untagged
sentinel element, which no payload can forge, confirms that there is no trailing content.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_TAG = "s"
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_WRAPPER_SCHEMA = "items array<map<string,string>>, _error string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}


def parse_payload(payload: Column | str) -> Column:
    """Parse a payload once; pass the result to :func:`members`."""
    tagged = F.regexp_replace(payload, _JSON_STRING, f'"{_STRING_TAG}$1')
    wrapped = F.concat(F.lit('{"items":['), tagged, F.lit(',{"end":null}]}'))
    return F.from_json(wrapped, _WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS)


def members(parsed: Column) -> Column:
    """Return top-level members in reverse order; null unless the payload is one JSON object."""
    items = parsed["items"]
    has_sentinel = (F.size(items) == 2) & F.map_contains_key(F.get(items, 1), "end")
    body = F.get(items, 0)
    tagged_fields = F.struct(
        F.reverse(F.map_keys(body)).alias("names"),
        F.reverse(F.map_values(body)).alias("values"),
    )
    return F.when(
        parsed["_error"].isNull() & has_sentinel & body.isNotNull(), tagged_fields
    )


def get_member_names(fields: Column) -> Column:
    """Return the distinct member names from the output of :func:`members`."""
    return F.transform(F.array_distinct(fields["names"]), _strip_tag)


def get_member(fields: Column, name: Column | str) -> Column:
    """Return a member's tagged value (the last for duplicate keys), or null if missing or null."""
    position = F.array_position(
        fields["names"], F.concat(F.lit(_STRING_TAG), F.lit(name))
    )
    return F.get(fields["values"], (position - 1).cast("int"))


def json_type(value: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def matches_spark_type(value: Column, spark_type: Column) -> Column:
    """Check that a JSON value is null or compatible with the named Spark type."""
    value_type = json_type(value)
    # Spark casts only plain digits to an integer: no decimal point, exponent or tagged string.
    return (
        F.when(value.isNull(), True)
        .when(spark_type.isin("string", "boolean"), value_type == spark_type)
        .when(spark_type.isin("double", "float"), value_type == "number")
        .when(spark_type == "integer", value.try_cast("int").isNotNull())
        .when(spark_type == "long", value.try_cast("bigint").isNotNull())
        .otherwise(False)
    )


def scalar_text(value: Column) -> Column:
    """Return the decoded text of a string, or the literal text of a number or boolean."""
    # A number that overflows a double is parsed as "Infinity", including the quotes.
    literal = F.btrim(value, F.lit('"'))
    return F.when(value.startswith(_STRING_TAG), _strip_tag(value)).otherwise(literal)


def _strip_tag(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_TAG) + 1))

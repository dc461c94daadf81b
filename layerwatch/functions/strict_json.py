"""Strict JSON parsing, for input that needs validation that Spark's lenient parser does not provide."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STRING_TAG = "_"


def parse_json(text: Column, schema: str) -> Column:
    """Parse a string containing exactly one JSON value; null otherwise.

    ``from_json`` ignores anything after the first value. No trailing content is valid inside both a single-element
    array and an object, so the input is wrapped and checked both ways.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
    is_well_formed = is_single_value & F.json_object_keys(wrapped).isNotNull()
    return F.when(
        is_well_formed,
        F.from_json(wrapped, f"value {schema}", _STRICT_JSON_OPTIONS)["value"],
    )


def tag_strings(text: Column) -> Column:
    """Prefix every string in a JSON document with ``STRING_TAG``, including object keys.

    Spark reads any JSON value into a string column. The tag keeps ``"7"`` distinguishable from ``7`` after parsing.
    """
    return F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"', f'"{STRING_TAG}$1"')


def as_string(tagged: Column) -> Column:
    """Strip the tag from a value that was a JSON string; null otherwise."""
    return F.when(
        tagged.startswith(STRING_TAG), F.substr(tagged, F.lit(len(STRING_TAG) + 1))
    )


def as_integer(tagged: Column) -> Column:
    """Cast a tagged value to long if it was a JSON integer that fits in 64 bits; null otherwise."""
    return F.when(tagged.rlike(r"\A-?[0-9]+\z"), tagged.try_cast("long"))

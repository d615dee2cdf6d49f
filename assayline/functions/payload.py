"""JSON payload parsing and serialization. Malformed input never raises an error."""

from collections.abc import Callable
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from assayline.schemas import EVENT_SCHEMA, STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Randomized field name, so producers cannot forge the sentinel.
_SENTINEL = f"seal{token_hex(8)}"

# String forms of the doubles that JSON numbers cannot represent.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")

# Uses possessive quantifiers and accepts unterminated strings to match any input in linear time.
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def parse_json_strict(text: Column, data_type: StructType | MapType) -> Column:
    """Parse ``text``, returning null unless it is one JSON object that fully matches ``data_type``.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the
    text is parsed as the first element of an array whose second element must be the sentinel.
    """
    is_struct = isinstance(data_type, StructType)
    element_type = (
        build_schema(data_type, **{_SENTINEL: STRING}) if is_struct else data_type
    )
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    schema = build_schema(**{_SENTINEL: ArrayType(element_type)}, misfit=STRING)

    def extract_value(parsed: Column) -> Column:
        value = F.get(parsed[_SENTINEL], 0)
        sentinel = F.get(parsed[_SENTINEL], 1)[_SENTINEL]
        is_valid = parsed["misfit"].isNull() & sentinel.isNotNull()
        return F.when(is_valid, value.dropFields(_SENTINEL) if is_struct else value)

    return evaluate_once(
        F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), extract_value
    )


def _tag_json_strings(text: Column) -> Column:
    """Tag every JSON string, including field names, with a leading space.

    When parsed as text, the string "1" and the number 1 are indistinguishable. After tagging, a
    value's first character identifies its type. Variants would also preserve the type, but they
    reject objects with duplicate keys.
    """
    opening_quotes_tagged = F.regexp_replace(text, _STRING_LITERAL_PATTERN, '" $1')
    # Without escapes, strings contain no quotes, and a space after a closing quote is harmless.
    all_quotes_tagged = F.replace(text, F.lit('"'), F.lit('" '))
    return F.when(text.contains("\\"), opening_quotes_tagged).otherwise(
        all_quotes_tagged
    )


def parse_tagged_map(text: Column) -> Column:
    """Parse a JSON object into a map of tagged keys and values. Return null for other input."""
    return parse_json_strict(_tag_json_strings(text), MapType(STRING, STRING))


def parse_tagged_fields(text: Column, *field_names: str) -> Column:
    """Parse the given fields of a JSON object as tagged values. Return null for other input."""
    return parse_json_strict(
        _tag_json_strings(text), build_string_schema(*field_names, tag=" ")
    ).cast(build_string_schema(*field_names))


def parse_nested_fields(value: Column, *field_names: str) -> Column:
    """Parse fields like ``parse_tagged_fields``, from a tagged value that may be an object."""
    nested = F.from_json(
        F.when(value.startswith("{"), value), build_string_schema(*field_names, tag=" ")
    )
    return nested.cast(build_string_schema(*field_names))


def build_string_schema(*field_names: str, tag: str = "") -> StructType:
    """Build a schema that reads each field as a string, so it accepts any JSON value."""
    return build_schema(**{tag + name: STRING for name in field_names})


def json_type(first_char: Column) -> Column:
    """Return the JSON type name of a tagged value, given its first character."""
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def json_string(value: Column) -> Column:
    """Return a tagged value without its tag if it is a JSON string, otherwise null."""
    return F.when(value.startswith(" "), F.substr(value, F.lit(2)))


def json_integer(value: Column) -> Column:
    """Return a tagged value's text if it is a JSON integer, otherwise null."""
    return null_unless_matches(value, INTEGER_PATTERN)


def json_number(value: Column) -> Column:
    """Return a tagged value as a double if it is a JSON number, otherwise null."""
    # Numbers that overflow a double are parsed as a quoted "Infinity" or "-Infinity".
    return F.when(~value.startswith(" "), F.btrim(value, F.lit('"')).try_cast("double"))


def json_double(value: Column) -> Column:
    """Parse like ``json_number``, but also accept the strings "NaN", "Infinity" and "-Infinity"."""
    text = json_string(value)
    return F.coalesce(
        json_number(value), F.when(text.isin(*_NON_FINITE), text).cast("double")
    )


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return ``text`` if it matches ``pattern``, otherwise null."""
    return F.when(text.rlike(pattern), text)


def event_json() -> Column:
    """Serialize the event columns as single-line JSON, omitting null fields."""
    return F.to_json(F.struct(*EVENT_SCHEMA.names), {"ignoreNullFields": "true"})


def message_key() -> Column:
    """Return the Kafka message key. Keying by user ID preserves per-user event order."""
    return F.when(F.col("user_id") != "", F.col("user_id")).otherwise("unknown")

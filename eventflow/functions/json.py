"""Strict "exactly one JSON object" parsing with Spark's built-in JSON reader.

Spark's ``from_json`` is lenient in ways a dead-letter pipeline cannot accept:
it ignores text after the first object, returns an empty result for blank
input, accepts a byte-order mark and rewrites numbers (``1.10`` becomes
``1.1``).  The helpers here close those gaps while staying inside the JVM:

* the value, trimmed of JSON whitespace only (space, tab, LF, CR), must start
  with ``{`` and end with ``}``;
* it is parsed as the first of exactly two elements of an array whose last
  element is an end mark with a random name, so no text after the object can
  pass for the end of the value;
* Jackson runs with every leniency switched off (single quotes, NaN, leading
  zeros, comments, unquoted names and raw control characters all fail) and
  without its limits on nesting and on the length of numbers and strings;
* numbers of the fields a caller names are quoted before they are parsed, so they
  keep their JSON text.

Every requested field is read as text: strings are unescaped, booleans and
named numbers keep their JSON text and nested objects come back as compact
JSON text.  Field names may be written with ``\\u`` escapes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four whitespace characters RFC 8259 allows around a JSON value.
JSON_WHITESPACE = " \t\n\r"

_NO_LIMIT = str(2**31 - 1)
# Jackson options with every non-standard extension and every size limit turned off.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}

_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_COLON = r"[ \t\r\n]*+:[ \t\r\n]*+"
# The end of a field name or string, a colon and the start of a number.
_ANY_NUMBER = rf'"{_COLON}[-0-9]'


def looks_like_one_object(value: Column) -> Column:
    """True when the value, trimmed of JSON whitespace, is delimited by braces."""
    trimmed = F.btrim(value, F.lit(JSON_WHITESPACE))
    # Few values have whitespace around them, and trimming goes over the whole text.
    return value.isNotNull() & (
        (value.startswith("{") & value.endswith("}")) | (trimmed.startswith("{") & trimmed.endswith("}")))


def text_fields_schema(fields: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in fields])


def _before_value(names: Sequence[str]) -> str:
    """Pattern of a field name with its colon; escaped quotes inside strings never match it.

    Each letter may also stand as its escape.
    """
    spelled = ["".join(rf"(?:{letter}|\\u00(?i:{ord(letter):02x}))" for letter in name) for name in names]
    return rf'"(?:{"|".join(spelled)})"{_COLON}'


def parse_object(value: Column, schema: T.StructType, numbers_in: Sequence[str] = (),
                 strings_in: Sequence[str] = ()) -> Column:
    """Parse a value that must be exactly one JSON object, with its fields typed by ``schema``.

    Fields in ``numbers_in`` keep the text of their numbers; fields in
    ``strings_in`` are null unless they are JSON strings.  Read the result with
    :func:`object_fields`, :func:`is_one_object` and :func:`type_mismatch`.

    Most values are parsed as they are.  A value is rewritten and parsed again only if the text of such a
    field may come from something else than a JSON string.
    """
    mark = uuid.uuid4().hex
    element = T.StructType([*schema.fields, T.StructField(mark, T.IntegerType())])
    outer = T.StructType([T.StructField(f"k{mark}", T.ArrayType(element)), T.StructField(f"e{mark}", T.StringType())])
    # The same type with lasting names.
    named = T.StructType([
        T.StructField("elements", T.ArrayType(T.StructType([*schema.fields, T.StructField("end_mark", T.IntegerType())]))),
        T.StructField("conversion_error", T.StringType()),
    ])

    def parse(text: Column) -> Column:
        whole = F.concat(F.lit(f'{{"k{mark}":['), text, F.lit(f',{{"{mark}":1}}]}}'))
        return F.from_json(whole, outer, dict(STRICT_JSON_OPTIONS, columnNameOfCorruptRecord=f"e{mark}")).cast(named)

    if not numbers_in and not strings_in:
        return F.when(looks_like_one_object(value), parse(value))
    number = rf"({_before_value(numbers_in)})({_NUMBER})(?=[ \t\r\n]*[,}}])"
    other = rf'({_before_value(strings_in)})(?!")'

    def step(parsed: Column, again: Column) -> Column:
        fields = _text_fields(object_fields(parsed), schema)
        texts = _any(_maybe_number(field) for name, field in fields if name in numbers_in)
        nested = _any(_is_nested(field) for name, field in fields if name not in strings_in)
        broken = ~is_one_object(parsed) | type_mismatch(parsed)
        quote = F.lit(bool(numbers_in)) & (texts | nested | broken) & value.rlike(_ANY_NUMBER)
        strings = _any(_maybe_number(field) | _is_nested(field) | field.isin("true", "false")
                       for name, field in fields if name in strings_in)
        empty = F.lit(bool(strings_in)) & strings & value.rlike(other)
        quoted = F.regexp_replace(value, number, '$1"$2"') if numbers_in else value
        text = F.when(~again, value).when(empty, F.regexp_replace(quoted, other, '$1null,"":')).otherwise(quoted)
        return F.when(~again | quote | empty, parse(text)).otherwise(parsed)

    steps = F.array(F.lit(False), F.lit(True))
    return F.when(looks_like_one_object(value), F.aggregate(steps, F.lit(None).cast(named), step))


def _text_fields(parent: Column, schema: T.StructType) -> list[tuple[str, Column]]:
    """Names and columns of the text fields, also those of nested objects."""
    found = []
    for field in schema.fields:
        column = parent[field.name]
        found += _text_fields(column, field.dataType) if isinstance(field.dataType, T.StructType) else [(field.name, column)]
    return found


def _any(conditions: Iterable[Column]) -> Column:
    """True if a condition holds; never null."""
    return F.coalesce(reduce(lambda a, b: a | b, conditions, F.lit(False)), F.lit(False))


def _maybe_number(text: Column) -> Column:
    """The text starts like a number, or with the quote that Spark puts around an infinite one."""
    return (text >= '"') & (text < ":")


def _is_nested(text: Column) -> Column:
    return text.startswith("{") | text.startswith("[")


def object_fields(parsed: Column) -> Column:
    """The fields of the parsed object; to be trusted only where :func:`is_one_object` holds."""
    return F.get(parsed["elements"], F.lit(0))


def is_one_object(parsed: Column) -> Column:
    """The value was exactly one syntactically valid JSON object (never null)."""
    last = F.get(parsed["elements"], F.lit(1))
    return F.coalesce((F.size(parsed["elements"]) == 2) & (last["end_mark"] == 1), F.lit(False))


def type_mismatch(parsed: Column) -> Column:
    """Some field had a JSON type its schema cannot hold (an object expected, say).

    Spark keeps the other fields (partial results), so they stay usable.
    """
    return parsed["conversion_error"].isNotNull()

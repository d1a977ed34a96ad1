r"""Helpers for parsing JSON values whose type is not known in advance.

``from_json`` can read any value into a string field, but ``"1"`` and ``1`` become indistinguishable and
``1.50`` is reformatted. VARIANT preserves types, but sorts keys, reformats numbers and rejects duplicate
keys. Documents are therefore preprocessed with :func:`tag_json_types`, which encodes every scalar as a
string starting with the same character as its JSON source::

    {"a": "1", "b": 1.50, "c": [true]}   ->   {"a": "\"1", "b": "1.50", "c": ["true"]}

``from_json`` then returns *tagged values*: the first character identifies the type, and JSON null
maps to SQL null. The other functions in this module take tagged values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthwatt.functions import ColumnLike, column

# Column in which the parser stores the raw text of records it could not fully parse.
CORRUPT_RECORD_COLUMN = "_unread"
PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# The patterns are possessive and resume where the last match ended (\G), so they take linear time,
# never start inside a string, and leave invalid JSON invalid.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_BODY}"\s*+:)*+)'
_UP_TO_BARE_VALUE = rf'\G((?:[\s{{}}\[\]:,]++|"{_STRING_BODY}"|null)*+)'
_BARE_VALUE = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|NaN|[+-]?Infinity|[+-]INF"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\w\w\\u\w{4}"

_TYPE_BY_FIRST_CHARACTER = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def tag_json_types(document: ColumnLike) -> Column:
    """Convert the JSON text of an object or array to a tagged value."""
    strings_tagged = F.regexp_replace(
        document, f'{_UP_TO_STRING_VALUE}"({_STRING_BODY})"', r'$1"\\"$2"'
    )
    return F.regexp_replace(
        strings_tagged, rf"{_UP_TO_BARE_VALUE}({_BARE_VALUE})(?!\s*+:)", '$1"$2"'
    )


def extract_fields(value: ColumnLike, *names: str) -> Column:
    """Extract the named fields of a JSON object into a struct. All fields are null for non-objects."""
    return F.from_json(
        value, ", ".join(f"{name} string" for name in names), PARSER_OPTIONS
    )


def object_to_map(value: ColumnLike) -> Column:
    """Parse a JSON object into a map, preserving duplicate keys. Return null for non-objects."""
    return F.from_json(value, "map<string, string>", PARSER_OPTIONS)


def elements(value: ColumnLike) -> Column:
    """Return the elements of a JSON array, or an empty array for any other value."""
    return F.coalesce(F.from_json(value, "array<string>", PARSER_OPTIONS), F.array())


def type_name(value: ColumnLike) -> Column:
    """Return the JSON type name: string, number, boolean, null, array or object."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _TYPE_BY_FIRST_CHARACTER.items() for item in pair)
    )
    matched_type = F.try_element_at(type_map, F.substring(value, 1, 1))
    return F.when(column(value).isNull(), "null").otherwise(
        F.coalesce(matched_type, F.lit("number"))
    )


def as_number(value: ColumnLike) -> Column:
    """Cast a JSON number to double. Return null for any other value, including quoted numbers."""
    return column(value).try_cast("double")


def as_integer(value: ColumnLike) -> Column:
    """Cast an integer literal to long. Return null on overflow or for any other value."""
    return column(value).try_cast("long")


def is_truthy(value: ColumnLike) -> Column:
    """Return false for null, false, zero and empty strings, arrays and objects, and true otherwise."""
    falsy_pattern = r'\A(?:false|"|\{\}|\[\]|-?0(?:\.0+)?(?:[eE].*)?)\z'
    return F.coalesce(~column(value).rlike(falsy_pattern), F.lit(False))


def as_text(value: ColumnLike, *, spaced: bool = False) -> Column:
    """Return strings unquoted and other values as JSON text. Nulls are preserved.

    If ``spaced`` is true, add a space after each comma and colon separator in the JSON text.
    """
    value = column(value)
    return (
        F.when(value.startswith('"'), F.substr(value, F.lit(2)))
        .when(
            value.startswith("{") | value.startswith("["),
            _serialize_container(value, spaced),
        )
        .otherwise(value)
    )


def _serialize_container(value: Column, spaced: bool) -> Column:
    text = F.regexp_replace(
        value, rf'{_UP_TO_STRING_VALUE}"(?:\\("{_STRING_BODY}")|([^"]*+)")', "$1$2$3"
    )
    if spaced:
        text = F.regexp_replace(
            text, rf'\G((?:[^",:]++|"{_STRING_BODY}")*+[,:])', "$1 "
        )
    # The parser returns characters above U+FFFF, such as emoji, as escaped surrogate pairs.
    tokens = F.regexp_extract_all(text, F.lit(rf"{_SURROGATE_PAIR}|\\.|[^\\]++"), 0)
    return F.array_join(F.transform(tokens, _decode_surrogate_pair), "")


def _decode_surrogate_pair(piece: Column) -> Column:
    character = F.get_json_object(F.concat(F.lit('"'), piece, F.lit('"')), "$")
    return F.when(piece.rlike(_SURROGATE_PAIR), character).otherwise(piece)

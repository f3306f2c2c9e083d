"""Strict, standard-compliant JSON parsing that keeps the last value of a duplicate key.

By default, ``from_json`` ignores trailing content after the first value and coerces numbers and objects
to strings when the schema expects a string. Both would let malformed lines pass as valid. To detect
coercion, every string in a line is prefixed with a marker before parsing. In this module, a *member* is
either a marker-prefixed string or the JSON text of a non-string value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_AFTER_QUOTE = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# No non-string JSON value starts with this letter.
_STRING_MARKER = "s"


def parse_json_object(line: Column, field_names: Sequence[str]) -> Column:
    """Parse the given members into a struct, or return null unless the line is exactly one JSON object.

    To detect trailing content, the line is wrapped in an array whose second element is a sentinel holding
    the line's checksum. The sentinel parses correctly only if nothing follows the line's object.
    """
    checksum = F.xxhash64(line)
    marked_line = F.regexp_replace(line, _STRING_AFTER_QUOTE, f'"{_STRING_MARKER}$1')
    wrapped_json = F.concat(
        F.lit("["),
        marked_line,
        F.lit(',{"_seal":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    fields_ddl = ", ".join(f"{_STRING_MARKER}{name}: string" for name in field_names)
    items = F.from_json(
        wrapped_json,
        f"array<struct<{fields_ddl}, _seal: bigint>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_valid_object(parsed: Column) -> Column:
        members = F.struct(
            *(
                F.get(parsed, 0)[_STRING_MARKER + name].alias(name)
                for name in field_names
            )
        )
        return F.when(F.get(parsed, 1)["_seal"] == checksum, members)

    # Bind the parsed array to a lambda variable so that repeated references do not re-parse the JSON.
    return F.transform(F.array(items), extract_valid_object)[0]


def nested_member(member: Column, name: str) -> Column:
    """Extract the nested member ``name``, or return null if ``member`` is not a JSON object."""
    object_json = F.when(member.startswith("{"), member)
    return F.from_json(
        object_json, f"{_STRING_MARKER}{name} string", _STRICT_JSON_OPTIONS
    )[_STRING_MARKER + name]


def string_value(member: Column) -> Column:
    """Return the member's value without its marker, or null if it is not a JSON string."""
    return F.when(
        member.startswith(_STRING_MARKER),
        F.substr(member, F.lit(len(_STRING_MARKER) + 1)),
    )

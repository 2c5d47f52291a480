"""Decode landed JSON Lines into typed records using ``from_json``.

``from_json`` alone is too permissive: it coerces the number 4512 to the string "4512" and ignores trailing content
after the object. Each line is therefore preprocessed in two ways:

* A space is inserted after every quote that opens or closes a string. After a closing quote it is just whitespace.
  After an opening quote it acts as a tag that identifies the parsed value as a JSON string.
* A sentinel element with an untagged key is appended. The parser reaches it only if the line contains exactly one
  value.

Spark's parser has non-configurable limits: 1,000 nesting levels, 1,000 digits per number and 50,000 characters per
key. A line that exceeds them is invalid and is quarantined with its raw text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstow.functions.columns import (
    first_matching_error,
    first_matching_label,
    regexp_fullmatch,
    quoted,
)
from orderstow.schema import (
    NUMERIC_COLUMNS,
    ORDER_COLUMNS,
    REQUIRED_COLUMNS,
    TEXT_COLUMNS,
)
from orderstow.sources.landed import passthrough_columns, validate_and_cast_records

_STRING_TAG = " "
_SENTINEL_KEY = "closing"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Values are parsed as strings, and the first character identifies the JSON type. Any other character means a number.
_FIRST_CHARACTERS = {
    "string": _STRING_TAG,
    "object": "{",
    "array": "[",
    "boolean": "tf",
}

_ORDER_KEYS = {name: quoted(_STRING_TAG + name) for name in ORDER_COLUMNS}
_ORDER_OBJECT_TYPE = f"struct<{', '.join(f'{key}: string' for key in [*_ORDER_KEYS.values(), _SENTINEL_KEY])}>"
_VALUE_EXPRS = {name: f"object.{key}" for name, key in _ORDER_KEYS.items()}
_NON_NUMERIC_PREFIXES = "".join(_FIRST_CHARACTERS.values())
_ERROR_CONDITIONS = {
    "not one JSON object": "object IS NULL",
    **{
        f"{name} is missing": f"{_VALUE_EXPRS[name]} IS NULL"
        for name in REQUIRED_COLUMNS
    },
    **{
        f"{name} is not text": f"NOT startswith({_VALUE_EXPRS[name]}, '{_STRING_TAG}')"
        for name in TEXT_COLUMNS
    },
    **{
        f"{name} is not a number": f"contains('{_NON_NUMERIC_PREFIXES}', left({_VALUE_EXPRS[name]}, 1))"
        for name in NUMERIC_COLUMNS
    },
}


def decode_json(landed_lines: DataFrame, mentioning: str = "") -> DataFrame:
    """Decode each line into a record with the schema described in ``sources.landed``.

    A valid line is exactly one strict JSON object. Keys are matched exactly and only at the top level. Unknown keys
    are ignored, and duplicate keys use the last value. Callers that will filter on a string can pass it as
    ``mentioning`` to skip decoding lines that cannot contain it, even in escaped form.
    """
    lines = (
        landed_lines.filter(_may_contain(mentioning)) if mentioning else landed_lines
    )
    parsed = _with_parsed_object(lines, _ORDER_OBJECT_TYPE).selectExpr(
        "*",
        "line_id AS record_no",
        "body AS raw_text",
        r"object IS NULL AND body NOT RLIKE r'[^ \t\r\n]' AS is_blank",
        *(f"substr({_VALUE_EXPRS[name]}, 2) AS {name}" for name in TEXT_COLUMNS),
        # The parser returns a number that overflows a double as "Infinity", including the quotes.
        *(
            f"""replace({_VALUE_EXPRS[name]}, '"') AS {name}"""
            for name in NUMERIC_COLUMNS
        ),
    )
    return validate_and_cast_records(
        parsed,
        passthrough_columns(landed_lines),
        first_matching_error(_ERROR_CONDITIONS),
    )


def extract_top_level_fields(landed_lines: DataFrame) -> DataFrame:
    """Return ``field_name`` and ``json_type`` for each key of every single-object line, including invalid orders."""
    keys = F.map_keys("object")
    entries = F.map_entries("object")
    value = F.col("value")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    deduplicated_entries = F.when(
        has_duplicate_keys, F.filter(entries, is_last_occurrence)
    ).otherwise(entries)
    type_conditions = {
        "null": value.isNull(),
        **{
            type_name: F.lit(first_chars).contains(value.substr(1, 1))
            for type_name, first_chars in _FIRST_CHARACTERS.items()
        },
        "integer": regexp_fullmatch(value, "-?[0-9]++"),
    }
    passthrough_cols = passthrough_columns(landed_lines)
    json_type = first_matching_label(type_conditions, otherwise="double")
    return (
        _with_parsed_object(landed_lines, "map<string, string>")
        .select(*passthrough_cols, F.inline(deduplicated_entries))
        .select(
            *passthrough_cols,
            F.substr("key", F.lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )
    )


def _may_contain(text: str) -> Column:
    """Check whether a line could contain ``text``, literally or escaped.

    Letters and digits only have Unicode escapes; other characters may also have short escape sequences.
    """
    body = F.col("body")
    return body.contains(text) | body.contains("\\u" if text.isalnum() else "\\")


def _with_parsed_object(lines: DataFrame, object_type: str) -> DataFrame:
    """Add an ``object`` column: the parsed line with tagged strings, or null unless it is exactly one JSON object."""
    unicode_escaped = body = F.col("body")
    # Rewrite escaped backslashes and quotes as Unicode escapes so that every remaining quote is a string delimiter.
    for character in '\\"':
        unicode_escaped = F.replace(
            unicode_escaped, F.lit("\\" + character), F.lit(f"\\u{ord(character):04x}")
        )
    tagged = F.replace(
        F.when(body.contains('\\"'), unicode_escaped).otherwise(body),
        F.lit('"'),
        F.lit('"' + _STRING_TAG),
    )
    document = F.concat(
        F.lit('{"items":['), tagged, F.lit(f',{{"{_SENTINEL_KEY}":0}}]}}')
    )
    parsed = F.from_json(
        document, f"items array<{object_type}>, unparsed string", _STRICT_OPTIONS
    )
    is_single_value = f"unparsed IS NULL AND size(items) = 2 AND get(items, 1)['{_SENTINEL_KEY}'] IS NOT NULL"
    # Using a generator prevents the optimizer from re-parsing the line for every filter on a parsed field.
    return lines.select("*", F.inline(F.array(parsed))).selectExpr(
        *lines.columns, f"if({is_single_value}, get(items, 0), NULL) AS object"
    )

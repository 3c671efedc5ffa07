"""JSON payloads as Column expressions: decode once at the edge, encode at the sink.

Payloads are parsed with ``from_json`` against a declared schema.  The parser
runs strict (no single quotes, no NaN literals) and reports anything that is
not a JSON object through a corrupt-record column, so validity checks need no
second parse.  Declaring a field as STRING yields its text the way a JSON
library renders it: strings as written, integers in plain digits, other
numbers as the shortest double text (``4.5``, ``10.0``, ``1.0E7``), objects
and arrays as compact JSON.  Declaring it as VARIANT keeps its JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import nearest_long

CORRUPT = "_corrupt"

# Strict JSON: the options below reject single-quoted strings and NaN/Infinity
# literals, and route malformed or non-object input to the corrupt column.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}

# A decimal number written as text: optional sign, digits with an optional
# fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_object(value: Column | str, fields: str) -> Column:
    """Parse ``value`` as a JSON object holding the declared top-level ``fields``.

    The result is NULL for empty text; otherwise a struct whose corrupt column
    is set when the text is not one well-formed JSON object.
    """
    text = F.col(value) if isinstance(value, str) else value
    # The parser stops at the end of the first value; as an array, the text must hold exactly one.
    values = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    # Text that closes the bracket itself can't also close a brace.
    closed = ~text.contains("]") | F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    alone = F.when((F.coalesce(values, F.lit(2)) <= 1) & closed, text).when(text.isNotNull(), F.lit("["))
    return F.from_json(alone, f"{fields}, {CORRUPT} STRING", STRICT_JSON)


def expand_decoded(df: DataFrame, keep: list[str], fields: list[Column]) -> DataFrame:
    """Project ``keep`` plus the decoded ``fields``, expanded through a generator.

    Filters on decoded fields (validity, say) then stay above the one parse:
    pushed below a projection, the optimizer would copy the parse into every
    reference of the filter and run it in the scan stage.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def is_object(parsed: Column) -> Column:
    """True where ``parse_object`` found a well-formed JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def json_kind(value: Column, field: str) -> Column:
    """JSON type of a top-level field: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (null), OBJECT<...>, ARRAY<...>; NULL when absent."""
    parsed = F.from_json(value, f"`{field}` VARIANT", STRICT_JSON)
    return F.schema_of_variant(parsed[field])


def is_text_or_number(value: Column, field: str, text: Column) -> Column:
    """True where the field is a JSON string or number, given its STRING text.

    Only text that could also be a boolean, object or array is re-checked for
    its JSON type; every other non-null text is a string or a number already.
    """
    ambiguous = text.isin("true", "false") | text.startswith("{") | text.startswith("[")
    return (F.when(text.isNull(), F.lit(False))
            .when(~ambiguous, F.lit(True))
            .otherwise(json_kind(value, field) == F.lit("STRING")))


def is_infinite_number(value: Column, field: str, text: Column) -> Column:
    """True where the field is a JSON number beyond the double range, given its STRING text."""
    return text.isin('"Infinity"', '"-Infinity"') & (json_kind(value, field) != F.lit("STRING"))


# The SQL texts below are for few rows.  As the body of a lambda an expression is interpreted; compiled
# into the row loop, its code would make the loop too large for the JIT compiler and slow down every row.

# A double's text with the fewest digits that read back as the same double.  Any decimal of 15 digits
# survives the way to a double and back; so if 15 or 16 digits suffice, rounding to them finds it.
_SHORTEST_DOUBLE = """
coalesce(get(filter(transform(array('%.14e', '%.15e'), f -> get(transform(array(format_string(f, double({text}))), s ->
  if(abs(double({text})) >= 1e-3 AND abs(double({text})) < 1e7,
     regexp_replace(string(try_cast(s AS DECIMAL(38,20))), '(?<=[.][0-9]{1,20})0+$', ''),
     concat(regexp_replace(substring_index(s, 'e', 1), '(?<=[.][0-9]{1,20})0+$', ''), 'E',
            string(int(substring_index(s, 'e', -1)))))), 0)),
  s -> try_cast(s AS DOUBLE) = double({text})), 0), {text})"""

_NUMBER_AS_WRITTEN = """
get(transform(array({field}), t -> CASE
  WHEN schema_of_variant(from_json(value, '`{field}` VARIANT').{field}) = 'STRING' THEN t
  WHEN t IN ('"Infinity"', '"-Infinity"') THEN replace(t, '"', '')
  WHEN t RLIKE '^-?[0-9]+[.][0-9]+(E-?[0-9]+)?$' THEN """ + _SHORTEST_DOUBLE.replace("{text}", "t") + """
  ELSE t END), 0)"""

# The integer part of a decimal text of any length, found by moving the point through its digits.
_TRUNCATED_DIGITS = """
get(transform(transform(transform(array(lower({text})),
  t -> struct(t, trim(LEADING '+-' FROM substring_index(t, 'e', 1)) AS mantissa,
              if(contains(t, 'e'), substring_index(t, 'e', -1), '0') AS power)),
  t -> struct(t.t, trim(LEADING '0' FROM replace(t.mantissa, '.', '')) AS digits,
              length(substring_index(t.mantissa, '.', 1)) - length(replace(t.mantissa, '.', ''))
              + length(trim(LEADING '0' FROM replace(t.mantissa, '.', '')))
              + coalesce(try_cast(t.power AS BIGINT), if(t.power LIKE '-%', -1e9, 1e9)) AS whole)),
  t -> try_cast(concat(if(t.t RLIKE '^"?-', '-', ''), CASE
    WHEN contains(t.t, 'infinity') THEN repeat('9', 19)
    WHEN t.digits = '' OR t.whole <= 0 THEN '0'
    WHEN t.whole > 19 THEN repeat('9', 19)
    ELSE rpad(substring(t.digits, 1, int(t.whole)), int(t.whole), '0') END) AS DECIMAL(38,0))), 0)"""


def number_as_written(field: str) -> Column:
    """The column ``field``, decoded from ``value`` as STRING, with JSON numbers mended that the parser renders badly.

    Numbers beyond the double range come with quotes, and some doubles with more
    digits than they need.  Both are rare, and only they are parsed again,
    since a JSON string of the same text stays as written.
    """
    text = F.col(field)
    suspect = (text < ":") & ((F.length(text) >= 18) | text.startswith('"'))  # no letter in front
    return F.when(suspect, F.expr(_NUMBER_AS_WRITTEN.replace("{field}", field))).otherwise(text)


def json_number(text: Column) -> Column:
    """A decimal text as a JSON number: no plus sign, no needless zeros in front, a digit on
    both sides of the point.  Infinite values become JSON strings."""
    plain = F.regexp_replace(text, r"^\+", "")
    plain = F.regexp_replace(plain, r"^(?<sign>-?)0+(?=[0-9])", "${sign}")
    plain = F.regexp_replace(plain, r"^(?<sign>-?)\.", "${sign}0.")
    plain = F.regexp_replace(plain, r"\.(?![0-9])", ".0")
    return (F.when(text.isin("Infinity", "-Infinity"), F.concat(F.lit('"'), text, F.lit('"')))
            .when(text.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), text).otherwise(plain))


def is_decimal_text(text: Column) -> Column:
    """True where ``text`` holds a decimal number (see ``DECIMAL_TEXT``)."""
    return text.rlike(DECIMAL_TEXT)


def truncate_to_long(text: str) -> Column:
    """Integer part of the number in the text column ``text``, truncated toward zero.

    Exact for any number of digits; beyond 64 bits, the nearest 64-bit integer.
    """
    short = F.col(text).try_cast("double").try_cast("bigint")
    exact_short = F.when((F.length(text) <= 15) & (F.abs(short) < 1 << 53), short)
    return F.coalesce(F.col(text).try_cast("bigint"), exact_short,
                      nearest_long(F.expr(_TRUNCATED_DIGITS.replace("{text}", text))))


def lenient_long(variant: Column) -> Column:
    """A JSON value read as a 64-bit integer the lenient way.

    Integers as is, fractions truncated toward zero, numeric strings parsed
    the same way, true as 1; false, null and anything else as 0.
    """
    return F.coalesce(variant.try_cast("bigint"),
                      F.when(is_decimal_text(F.trim(variant.try_cast("string"))),
                             variant.try_cast("double").try_cast("bigint")),
                      F.lit(0).cast("bigint"))


def text_or_default(text: Column, default: str) -> Column:
    """A field's text, or ``default`` when the field is absent or null."""
    return F.coalesce(text, F.lit(default))


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal: quote and backslash escaped, control
    characters as short escapes or upper-case ``\\u00XX``, all else as is."""
    arr = F.to_json(F.array(text))
    return arr.substr(F.lit(2), F.length(arr) - 2)


def to_json_object(*named: tuple[str, Column], keep_nulls: bool = True) -> Column:
    """Serialize named columns as one JSON object, fields in the given order."""
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*[c.alias(n) for n, c in named]), opts)

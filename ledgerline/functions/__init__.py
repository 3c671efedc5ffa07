"""Column-level functions: JSON, text, numbers, time and wire encodings."""

from ledgerline.functions.encode import bytes_to_long, long_to_bytes
from ledgerline.functions.json import (
    expand_decoded,
    is_decimal_text,
    is_object,
    is_text_or_number,
    json_kind,
    json_string,
    lenient_long,
    parse_object,
    text_or_default,
    to_json_object,
    truncate_to_long,
)
from ledgerline.functions.numeric import number_text, safe_divide
from ledgerline.functions.text import contains_and_longer, delimited_field, lower_text, split_on_space

__all__ = [
    "bytes_to_long", "contains_and_longer", "expand_decoded", "delimited_field",
    "is_decimal_text", "is_object", "is_text_or_number", "json_kind", "json_string", "lenient_long",
    "long_to_bytes", "lower_text", "number_text", "parse_object", "safe_divide", "split_on_space",
    "text_or_default", "to_json_object", "truncate_to_long",
]

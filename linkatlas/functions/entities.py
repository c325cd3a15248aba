"""Decode HTML character references in attribute values according to the HTML standard."""

import json
import sys
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAMED_ENTITIES_JSON = json.dumps(
    {f"&{name}": text for name, text in html5.items()},
    ensure_ascii=False,
    separators=(",", ":"),
)

# The HTML standard interprets code points 128 to 159 as Windows-1252 bytes, where that charset defines them.
_C1_CONTROL_CHARS = "".join(map(chr, range(0x80, 0xA0)))
_WINDOWS_1252 = "".join(
    char.encode("latin-1").decode("cp1252", "ignore") or char
    for char in _C1_CONTROL_CHARS
)

# A name followed by "=" is a query parameter. Its token includes the "=", so it matches no entity and is left as is.
_TOKEN_PATTERN = r"[^&]++|&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[a-zA-Z0-9]*+[;=]?"
_NEEDS_FULL_DECODE_PATTERN = r"&(?!amp;|[a-zA-Z0-9]*+=)"


def _code_point_to_char(code_point: Column) -> Column:
    """Convert a code point to its character, or U+FFFD if it is invalid."""
    is_valid = code_point.between(1, sys.maxunicode) & ~code_point.between(
        0xD800, 0xDFFF
    )
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0")))
    return F.when(
        is_valid,
        F.translate(F.decode(utf32, "UTF-32"), _C1_CONTROL_CHARS, _WINDOWS_1252),
    ).otherwise("\ufffd")


def _decode_token(token: Column) -> Column:
    decimal = F.regexp_extract(token, r"^&#0*([0-9]{1,7});?\z", 1)
    hexadecimal = F.regexp_extract(token, r"^&#[xX]0*([0-9a-fA-F]{1,6});?\z", 1)
    code_point = F.coalesce(F.conv(decimal, 10, 10), F.conv(hexadecimal, 16, 10)).cast(
        "int"
    )
    entity_text = F.try_element_at(
        F.from_json(F.lit(_NAMED_ENTITIES_JSON), "map<string,string>"), token
    )
    return (
        F.when(~token.startswith("&"), token)
        .when(token.startswith("&#"), _code_point_to_char(code_point))
        .otherwise(F.coalesce(entity_text, token))
    )


def decode_entities(value: Column) -> Column:
    """Decode named and numeric character references in an attribute value, non-recursively.

    Nearly all links contain no reference other than '&amp;', so they use a simple replacement as a fast path.
    """
    tokens = F.regexp_extract_all(value, F.lit(_TOKEN_PATTERN), 0)
    return (
        F.when(~value.contains("&"), value)
        .when(
            ~value.rlike(_NEEDS_FULL_DECODE_PATTERN),
            F.replace(value, F.lit("&amp;"), F.lit("&")),
        )
        .otherwise(F.array_join(F.transform(tokens, _decode_token), ""))
    )

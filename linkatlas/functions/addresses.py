"""Parsing and validation of IPv4 addresses, CIDR blocks and IP geolocation responses."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_BITS = 32

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_WRAPPED_RESPONSE_SCHEMA = (
    "items array<struct<country: string, network: string, mark: string>>, fault string"
)
# Matches non-string JSON values that have been coerced to strings.
_NON_STRING_VALUE_PATTERN = r'^(?:[\[{"]|(?:true|false|-?[0-9][0-9.eE+-]*)\z)'
_END_SENTINEL = uuid.uuid4().hex


def is_ipv4_address(text: Column) -> Column:
    """Return whether the text is four dot-separated octets (0 to 255) without leading zeros."""
    return text.rlike(rf"^{_IPV4_PATTERN}\z")


def is_ipv4_cidr(text: Column) -> Column:
    """Return whether the text is an IPv4 CIDR block with a prefix length from 0 to 32."""
    return text.rlike(rf"^{_IPV4_PATTERN}/(?:3[0-2]|[12]?[0-9])\z")


def ipv4_to_long(address: Column | str) -> Column:
    """Convert a valid IPv4 address to its unsigned 32-bit integer value."""
    octets = F.split(address, r"\.")
    return sum(
        F.get(octets, index).try_cast("bigint") * 256 ** (3 - index)
        for index in range(4)
    )


def network_prefix(ip_long: Column, prefix_length: Column) -> Column:
    """Return the first ``prefix_length`` bits of a numeric IP address, shared by all addresses in that subnet."""
    return F.call_function("shiftright", ip_long, IPV4_BITS - prefix_length)


def parse_ip_response(body: Column | str) -> Column:
    """Parse the top-level 'country' and 'network' strings into a struct.

    Return null unless the body is exactly one JSON object. Spark's JSON readers ignore content after the first value,
    so the body is parsed as the first element of an array and is valid only if the second element is the random
    sentinel appended after it.
    """
    wrapped = F.concat(
        F.lit('{"items":['), body, F.lit(f',{{"mark":"{_END_SENTINEL}"}}]}}')
    )
    parsed = F.from_json(wrapped, _WRAPPED_RESPONSE_SCHEMA, _STRICT_JSON_OPTIONS)
    response = F.get(parsed["items"], 0)
    sentinel = F.get(parsed["items"], 1)
    is_valid = (
        parsed.fault.isNull() & response.isNotNull() & (sentinel.mark == _END_SENTINEL)
    )

    def get_string_field(name: str) -> Column:
        # Only VARIANT preserves the JSON type. It rejects duplicate keys, so use it per field, not on the full response.
        variant = F.get(
            F.from_json(wrapped, f"items array<struct<{name}: variant>>")["items"], 0
        )[name]
        return F.when(
            ~response[name].rlike(_NON_STRING_VALUE_PATTERN)
            | (F.schema_of_variant(variant) == "STRING"),
            response[name],
        )

    return F.when(
        is_valid,
        F.struct(
            *(get_string_field(name).alias(name) for name in ("country", "network"))
        ),
    )

"""String helpers for the counts, city names and IP addresses in the feeds. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lit, substring_index, when

from leaktrace.functions import as_column

_COUNT_REGEX = r"\A *+[0-9]++ *+\z"
_OCTET_REGEX = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_REGEX = rf"\A{_OCTET_REGEX}(?:\.{_OCTET_REGEX}){{3}}\z"


def parse_count(text: Column | str) -> Column:
    """Parse a string of digits, optionally surrounded by spaces, as a bigint."""
    text = as_column(text)
    return when(text.rlike(_COUNT_REGEX), text.try_cast("bigint"))


def drop_last_character(text: Column | str) -> Column:
    """Remove the last Unicode code point from a string."""
    return left(text, length(text) - 1)


def is_ipv4(address: Column | str) -> Column:
    """Return true for four dot-separated octets (0-255) without leading zeros or whitespace."""
    return as_column(address).rlike(_IPV4_REGEX)


def subnet(address: Column | str, num_octets: int) -> Column:
    """Return the CIDR block for an IPv4 address's first ``num_octets`` octets, such as ``10.1.0.0/16`` for two."""
    return concat(
        substring_index(address, ".", num_octets),
        lit(".0" * (4 - num_octets) + f"/{8 * num_octets}"),
    )

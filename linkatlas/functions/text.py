"""ASCII-only string helpers that leave other Unicode characters in hosts and URLs unchanged."""

import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_ascii(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(string.whitespace))


def lower_ascii(text: Column | str) -> Column:
    """Convert A-Z to lowercase."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def text_after(text: Column | str, delimiter: str) -> Column:
    """Return the substring after the first ``delimiter``, or null if it is not found."""
    return F.substr(text, F.nullifzero(F.instr(text, delimiter)) + len(delimiter))


def text_before(text: Column | str, *delimiters: str) -> Column:
    """Return the substring before the earliest single-character delimiter, or the whole string if none is found."""
    return reduce(
        lambda prefix, delimiter: F.substring_index(prefix, delimiter, 1),
        delimiters,
        text,
    )


def split_list_items(text: Column | str) -> Column:
    """Split on commas and ASCII whitespace, dropping empty items."""
    return F.regexp_extract_all(text, F.lit(r"[^\s,]+"), 0)

"""Extract links from HTML pages.

A single regex scans from anchor to anchor, skipping comments, scripts, styles and the attributes of other tags.
Possessive quantifiers keep the runtime linear in page size and the stack depth constant.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkatlas.functions.entities import decode_entities
from linkatlas.functions.text import lower_ascii

# List whitespace characters explicitly: Java matches them much faster than a character class union with \s.
_WHITESPACE = r" \t\n\f\r"
_NAME_END = rf"(?=[{_WHITESPACE}/>])"
_EQUALS = rf"[{_WHITESPACE}]*=[{_WHITESPACE}]*"
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"


def _build_tag_tail_pattern(tag_ends: str, value: str) -> str:
    return rf"[^{tag_ends}=]*(?:=[{_WHITESPACE}]*(?:{value})[^{tag_ends}=]*)*+"


def _build_raw_text_patterns(tag_tail: str) -> list[str]:
    """Build patterns for script and style elements, from after the '<' through the closing tag's name."""
    return [
        rf"(?i:{tag}){_NAME_END}{tag_tail}.*?(?:</(?i:{tag}){_NAME_END}|\z)"
        for tag in ("script", "style")
    ]


def _build_anchor_pattern(
    tag_ends: str, value: str, href_value: str, anchor_end: str, attribute: str = "href"
) -> str:
    """Build a pattern matching through the end of the next <a> tag. Group 1 captures its last ``attribute`` value."""
    tag_tail = _build_tag_tail_pattern(tag_ends, value)
    other_markup = [
        r"/[^>]*",
        *_build_raw_text_patterns(tag_tail),
        rf"(?![aA]{_NAME_END})[a-zA-Z]{tag_tail}",
        _COMMENT,
        r"[!?][^>]*",
        r"(?![a-zA-Z])",
    ]
    href = rf"(?i:{attribute})(?![^{_WHITESPACE}/>=]){href_value}"
    other_attribute = rf"[^{_WHITESPACE}/{tag_ends}][^{_WHITESPACE}/{tag_ends}=]*(?:{_EQUALS}(?:{value}))?+"
    anchor = rf"<[aA]{_NAME_END}(?:[{_WHITESPACE}/]*(?:{href}|{other_attribute}))*+[{_WHITESPACE}/]*+{anchor_end}"
    return rf"(?s)\G(?>[^<]*)(?:<(?:{'|'.join(other_markup)})[^<]*)*+{anchor}"


# An unclosed quote consumes the rest of the page, leaving its tag unterminated.
_ATTRIBUTE_VALUE = rf""""[^"]*"?|'[^']*'?|[^{_WHITESPACE}>]*"""
_CAPTURED_ATTRIBUTE_VALUE = rf"""(?:{_EQUALS}["']?)?+((?<=")[^"]*|(?<=')[^']*|(?<=[={_WHITESPACE}])[^{_WHITESPACE}>]*|)["']?"""
_ANCHOR, _ANCHOR_REL = (
    _build_anchor_pattern(">", _ATTRIBUTE_VALUE, _CAPTURED_ATTRIBUTE_VALUE, ">", name)
    for name in ("href", "rel")
)

# Matches a complete tag, comment, script or style. The end of the page also terminates the match.
_TAG_TAIL = _build_tag_tail_pattern(">", _ATTRIBUTE_VALUE)
_MARKUP = rf"<(?>(?:{'|'.join(_build_raw_text_patterns(_TAG_TAIL))})[^>]*>?|[a-zA-Z]{_TAG_TAIL}>?|{_COMMENT}|[/!?][^>]*>?)"


def _build_content_until_pattern(tag: str) -> str:
    return rf"(?:[^<]++|(?!<{tag}{_NAME_END})(?:{_MARKUP}|<))*+"


_ANCHOR_ELEMENT = rf"(?s)\G{_build_content_until_pattern('[aA]')}(<[aA]{_TAG_TAIL}>{_build_content_until_pattern('/?[aA]')})"


def _build_quoted_value_pattern(excluded_chars: str) -> str:
    """Build a pattern for a value with matching quotes, disallowing ``excluded_chars`` after a '>'.

    The closing quote must either clearly end a value, or be inside the tag without opening the next attribute.
    """
    delimited_value = r"{0}[^{0}>]*+(?:>[^{0}{1}]*+)?+{0}(?=\s|/?>)"
    in_tag_value = r"{0}[^{0}>]*+(?<!\s[\w-]{{1,32}}=){0}"
    return "|".join(
        template.format(quote, excluded_chars)
        for quote in "\"'"
        for template in (delimited_value, in_tag_value)
    )


# Other attribute values may contain whole elements, but an href that extends into the next tag is missing a quote.
_MALFORMED_ANCHOR = _build_anchor_pattern(
    tag_ends="<>",
    value=rf"{_build_quoted_value_pattern('')}|[^{_WHITESPACE}<>]*",
    href_value=rf"(?:{_EQUALS})?+({_build_quoted_value_pattern('<')}|[^{_WHITESPACE}<>]*+(?!\z)|)",
    anchor_end=">?",
)


def is_absolute(href: Column) -> Column:
    """Return whether the href starts with 'http://' or 'https://' (case-sensitive, without trimming)."""
    return href.startswith("http://") | href.startswith("https://")


def _distinct_absolute_hrefs(hrefs: Column) -> Column:
    return F.array_distinct(F.filter(hrefs, is_absolute))


def extract_anchor_hrefs(html: Column | str) -> Column:
    """Extract the decoded href of every <a> tag in document order, using an empty string if it has none."""
    return F.transform(F.regexp_extract_all(html, F.lit(_ANCHOR), 1), decode_entities)


def extract_absolute_links(html: Column | str) -> Column:
    """Extract the distinct absolute hrefs from a page."""
    return _distinct_absolute_hrefs(extract_anchor_hrefs(html))


def extract_anchor_elements(html: Column | str) -> Column:
    """Extract every <a> tag and its content, up to the next <a> or </a> tag or the end of the page."""
    return F.regexp_extract_all(html, F.lit(_ANCHOR_ELEMENT), 1)


def extract_element_href(element: Column | str) -> Column:
    """Extract the decoded href from an element returned by ``extract_anchor_elements``."""
    return F.get(extract_anchor_hrefs(element), 0)


def is_nofollow(element: Column | str) -> Column:
    """Return whether the element's last rel attribute contains the token 'nofollow' (case-insensitive)."""
    rel_value = F.get(
        F.transform(
            F.regexp_extract_all(element, F.lit(_ANCHOR_REL), 1), decode_entities
        ),
        0,
    )
    return rel_value.rlike(r"(?i)(?<!\S)nofollow(?!\S)")


def extract_element_text(element: Column | str) -> Column:
    """Extract the element's text: strip markup, decode entities, collapse and trim whitespace, and lowercase A-Z."""
    decoded = F.array_join(
        F.transform(F.split(element, f"(?s){_MARKUP}"), decode_entities), ""
    )
    return lower_ascii(F.trim(F.regexp_replace(decoded, r"\s+", " ")))


def _strip_unclosed_comment_openers(html: Column | str) -> Column:
    tail = F.substring_index(html, "-->", -1)
    return F.concat(
        F.left(html, F.length(html) - F.length(tail)),
        F.replace(tail, F.lit("<!--"), F.lit(" ")),
    )


def _clean_attribute_value(value: Column) -> Column:
    return decode_entities(F.regexp_replace(value, r"""^["']|["']\z""", ""))


def extract_links_lenient(html: Column | str) -> Column:
    """Extract links like ``extract_absolute_links``, but recover from malformed markup so later links aren't lost.

    An unclosed comment is parsed as markup. A value with an unmatched quote ends at whitespace or the end of its tag.
    A tag missing '>' ends at the next '<', or at the end of the page if its href is complete. A character reference
    may omit ';' unless a letter or digit follows its name: '&amplitude=3' is a query parameter.
    """
    raw_hrefs = F.regexp_extract_all(
        _strip_unclosed_comment_openers(html), F.lit(_MALFORMED_ANCHOR), 1
    )
    return _distinct_absolute_hrefs(F.transform(raw_hrefs, _clean_attribute_value))

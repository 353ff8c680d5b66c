"""Column expressions for parsing HTML and URLs."""

from __future__ import annotations

from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract, regexp_replace

from epitally.llm.frames import text_udf

# Matches the rest of an opening tag after its full name, excluding self-closing tags.
_OPEN_TAG_END_PATTERN = r"(?=[\s>])[^<>]*+(?<!/)>"
_NON_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    rf"|(script|style){_OPEN_TAG_END_PATTERN}.*?(?:</\1\s*>|\z)"
    rf"|(nav|footer){_OPEN_TAG_END_PATTERN}(?:[^<]++|<(?!/?\2[\s>]))*+</\2\s*>"
    r"|[a-z/!?][^<>]*>)|&#[0-9]{20,};?"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
# Some country-code TLDs register domains under a second-level suffix, as in example.co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*))$"
)


def extract_visible_text(html: Column) -> Column:
    """Strip tags, comments, scripts, styles, navigation and footers, and decode HTML entities.

    As in a browser, an unclosed comment, script or style extends to the end of the page. Content
    after an unclosed ``nav`` or ``footer`` tag is kept.
    """
    return text_udf(_decode_entities, "string")(
        regexp_replace(html, _NON_CONTENT_PATTERN, " ")
    )


def extract_declared_language(html: Column) -> Column:
    """Return the root element's ``lang`` attribute, or null if it is missing."""
    return _extract(html, _HTML_LANG_PATTERN)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return _extract(lower(url), _HOST_PATTERN)


def extract_domain(host: Column) -> Column:
    """Return the registered domain of a host, or null for a single-label host or IP address."""
    return _extract(host, _DOMAIN_PATTERN)


def extract_tld(host: Column) -> Column:
    """Return the top-level domain of a host, or null for a single-label host or IP address."""
    return _extract(extract_domain(host), r"\.([^.]+)$")


def _decode_entities(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unescape(text) for text in texts.to_pylist()], pa.string()
    )


def _extract(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))

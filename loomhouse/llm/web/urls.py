"""Column expressions for parsing URLs and extracting links from HTML."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Match the last two labels of a hostname, or three for country suffixes such as co.uk. IP addresses do not match.
_SITE = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]++))\z"
)


def extract_host(url: str | Column) -> Column:
    """Return the ASCII-lowercased text after the first `://` up to `/`, `?` or `#`, or an empty string if absent."""
    return _lower_ascii(_extract_url_part(url, 1))


def extract_path(url: str | Column) -> Column:
    """Return the text after the host up to `?` or `#`, or an empty string if absent."""
    return _extract_url_part(url, 2)


def extract_registered_domain(host: str | Column) -> Column:
    """Return the host's registered domain, or an empty string if it has none."""
    return F.regexp_extract(host, _SITE, 1)


def extract_linked_hosts(html: str | Column) -> Column:
    """Return the distinct hosts referenced by a page's absolute links."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(html, F.lit(_LINKED_HOST)), _lower_ascii)
    )


def _extract_url_part(url: str | Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

"""Column expressions for parsing URLs and extracting canonical and redirect links from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_remove,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from revmatch.llm.text import ascii_lower, let, null_to_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|fbclid|gclid)=[^&]*&?"

# Comments and scripts are matched only to skip them; the group captures a link or meta tag.
_LINK_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host, from the first `://` up to `/`, `?` or `#`; empty if absent."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Return the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def domain_suffixes(host: Column | str) -> Column:
    """Return an array of the host and all its parent domains."""

    def build_suffixes(labels: Column) -> Column:
        return transform(
            labels, lambda _, i: concat_ws(".", F.slice(labels, -i - 1, i + 1))
        )

    return let(split(host, r"\."), build_suffixes)


def normalize_url(url: Column | str) -> Column:
    """Strip the scheme, default port, tracking parameters and fragment; null without a host."""
    host = regexp_replace(extract_host(url), r":(?:80|443)\z", "")
    path = regexp_replace(extract_path(url), r"^\z", "/")
    query = regexp_replace(
        regexp_extract(url, _URL_PARTS_PATTERN, 3), _TRACKING_PARAM_PATTERN, ""
    )
    return when(host != "", concat(host, path, regexp_replace(query, r"[?&]\z", "")))


def extract_alias_links(html: Column | str) -> Column:
    """Return the unresolved targets of a page's canonical links and meta redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike(r"""(?is)^link.*\srel\s*=\s*["']?canonical\b""")
        is_redirect = tag.rlike(r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?refresh\b""")
        refresh_url_pattern = r"""(?i)^[\s0-9.]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""
        redirect = regexp_extract(
            _extract_attribute(tag, "content"), refresh_url_pattern, 1
        )
        target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_redirect, redirect
        )
        return replace(trim(target), lit("&amp;"), lit("&"))

    targets = transform(
        regexp_extract_all(null_to_empty(html), lit(_LINK_META_TAG_PATTERN), 1),
        extract_target,
    )
    return array_remove(array_compact(targets), "")


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve `link` against `base` and return the absolute URL."""
    origin = regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    base_dir = regexp_extract(extract_path(base), r"(?s)^(.*)/", 1)
    path, suffix = (
        regexp_extract(link, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    abs_path = when(link.startswith("/"), path).otherwise(
        concat(base_dir, lit("/"), path)
    )
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit("https:"), link))
        .when(link.startswith("#"), base)
        .when(link.startswith("?"), concat(origin, extract_path(base), link))
        .otherwise(concat(origin, _remove_dot_segments(abs_path), suffix))
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1)
    return regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_extract(acc, r"(?s)^(.*)/", 1))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    padded_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return aggregate(split(substr(padded_path, lit(2)), "/"), lit(""), apply_segment)

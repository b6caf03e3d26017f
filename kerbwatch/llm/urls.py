"""Column expressions for parsing URLs and extracting the aliases that a page declares."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    translate,
    trim,
    when,
)

URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)([^#]*)"

# Comments and scripts are matched too, so that tag-like text inside them is skipped.
HEAD_TAGS_REGEX = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)

# URL parts that site redirects usually strip: mirror prefixes, default ports, index pages and tracking parameters.
MIRROR_PREFIX_OR_PORT_REGEX = r"^(?:www|m)\.|:(?:80|443)\z"
INDEX_OR_SLASH_REGEX = r"/(?:index\.(?:html?|php))?\z"
TRACKING_PARAMETER_REGEX = r"^(?:utm_\w+|gclid|fbclid)="


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, URL_PARTS_REGEX, group), lit(""))


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host (after the first ``://``, up to ``/``, ``?`` or ``#``); empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the path (after the host, up to ``?`` or ``#``); empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def extract_address(url: Column) -> Column:
    """Return host, path and query, which identify a page regardless of scheme and fragment; null without a host."""
    return when(
        extract_host(url) != "",
        concat(extract_host(url), extract_path(url), _extract_url_part(url, 3)),
    )


def normalize_address(url: Column) -> Column:
    """Return the address without mirror prefix, default port, index page, trailing slash or tracking parameters."""
    query_params = F.filter(
        split(substr(_extract_url_part(url, 3), lit(2)), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_REGEX),
    )
    return concat(
        regexp_replace(extract_host(url), MIRROR_PREFIX_OR_PORT_REGEX, ""),
        regexp_replace(extract_path(url), INDEX_OR_SLASH_REGEX, ""),
        when(
            size(query_params) > 0, concat(lit("?"), array_join(query_params, "&"))
        ).otherwise(""),
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?is)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return regexp_replace(value, r"""^["']|["']\z""", "")


def extract_declared_aliases(html: Column) -> Column:
    """Return the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(?:^|\s)canonical(?:\s|$)"
        )
        is_refresh = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"), r"""(?is)\burl\s*=\s*["']?([^"']*)""", 1
        )
        raw_target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return nullif(replace(trim(raw_target), lit("&amp;"), lit("&")), lit(""))

    return array_compact(
        transform(regexp_extract_all(html, lit(HEAD_TAGS_REGEX), 1), extract_target)
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a reference against ``base`` to an absolute URL, dropping the fragment if it is relative."""
    path, query = (
        regexp_extract(reference, r"^([^?#]*)([^#]*)", group) for group in (1, 2)
    )
    base_dir = concat(regexp_replace(extract_path(base), r"/[^/]*\z", ""), lit("/"))
    full_path = (
        when(path == "", extract_path(base))
        .when(path.startswith("/"), path)
        .otherwise(concat(base_dir, path))
    )
    resolved_query = when(
        (path == "") & (query == ""), _extract_url_part(base, 3)
    ).otherwise(query)
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(lit("https:"), reference))
        .otherwise(
            concat(
                lit("https://"),
                extract_host(base),
                _remove_dot_segments(full_path),
                resolved_query,
            )
        )
    )

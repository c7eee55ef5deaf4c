"""Column expressions that extract features from request paths, referers and query strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from trawlwatch.functions.text import ends_with_any, equals_any, starts_with_any

# Endpoint prefixes, mapped to the placeholder that replaces their entire variable suffix.
VARIABLE_ENDPOINTS = {
    "/filter/": "{filter_expr}",
    "/m/filter/": "{filter_expr}",
    "/product/": "{product_detail}",
    "/m/product/": "{product_detail}",
}
# Matches a path segment that is a number or a long hexadecimal hash.
_ID_SEGMENT = r"/(?:[0-9]++|[0-9a-fA-F]{8,}+)(?![^/])"

# Rules for classifying a path by resource type. The first matching rule applies.
ASSET_TYPES = (
    ("special", equals_any, ("/robots.txt", "/sitemap.xml")),
    ("api", starts_with_any, ("/api/",)),
    ("image", starts_with_any, ("/image/", "/images/", "/img/")),
    ("asset", starts_with_any, ("/static/", "/assets/", "/fonts/")),
    (
        "image",
        ends_with_any,
        (".jpg", ".jpeg", ".png", ".gif", ".webp", ".svg", ".bmp", ".ico"),
    ),
    ("js", ends_with_any, (".js",)),
    ("css", ends_with_any, (".css",)),
    ("font", ends_with_any, (".woff", ".woff2", ".ttf", ".otf", ".eot")),
)
NON_ASSET_TYPES = ("special", "api", "html")


def path_template(path: Column) -> Column:
    """Normalize a path to its template: ``/image/60844/thumb`` becomes ``/image/{id}/thumb``."""
    normalized_path = concat(lit("/"), btrim(path, lit("/")))
    endpoints = [
        when(normalized_path.startswith(prefix), prefix + placeholder)
        for prefix, placeholder in VARIABLE_ENDPOINTS.items()
    ]
    return coalesce(*endpoints, regexp_replace(normalized_path, _ID_SEGMENT, "/{id}"))


def asset_type(path: Column) -> Column:
    """Classify a path by resource type, defaulting to ``html``. A null path returns null."""
    cases = [
        when(matches(path, literals), label) for label, matches, literals in ASSET_TYPES
    ]
    return when(path.isNotNull(), coalesce(*cases, lit("html")))


def site_section(path: Column) -> Column:
    """Return the path up to its second slash, such as ``/product``."""
    return substring_index(path, "/", 2)


def product_number(path: Column) -> Column:
    """Extract the catalogue number from a product page path, or null for other paths."""
    return regexp_extract(path, r"^(?:/m)?/product/([0-9]{1,18})(?![^/])", 1).try_cast(
        "bigint"
    )


def referring_page(referer: Column, origin: str) -> Column:
    """Extract the path of a referer on ``origin``, or null for external referers."""
    page = regexp_extract(referer, f"^{re.escape(origin)}(/[^?#]*)", 1)
    return when(referer.startswith(f"{origin}/"), page)


def visit_token(query_string: Column) -> Column:
    """Extract the value of the first ``sid`` parameter, or null if it is missing or empty."""
    return nullif(regexp_extract(query_string, "(?:^|&)sid=([^&]*)", 1), lit(""))

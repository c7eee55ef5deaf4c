"""Column expressions for IPv4 addresses and reverse DNS hostnames."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    split_part,
    substring_index,
    trim,
    when,
)

from trawlwatch.functions.text import build_alternation_regex

# Sentinel that the resolver writes to alias_list when a reverse DNS lookup fails.
FAILED_LOOKUP = "[Errno 1] Unknown host"

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def is_ipv4(address: Column) -> Column:
    """Check for a dotted-decimal IPv4 address without leading zeros or surrounding whitespace."""
    return address.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z")


def ipv4_number(address: Column) -> Column:
    """Convert an IPv4 address to its 32-bit integer value, or null if it is invalid."""
    a, b, c, d = (
        split_part(address, lit("."), lit(n)).cast("bigint") for n in (1, 2, 3, 4)
    )
    return when(is_ipv4(address), ((a * 256 + b) * 256 + c) * 256 + d)


def subnet_24(address: Column) -> Column:
    """Return the /24 subnet in CIDR notation. Assumes a valid IPv4 address."""
    return concat(substring_index(address, ".", 3), lit(".0/24"))


def usable_hostname() -> Column:
    """Return a lookup row's trimmed hostname, or null if it is blank or the lookup failed."""
    hostname = trim("hostname")
    return when((hostname != "") & (col("alias_list") != FAILED_LOOKUP), hostname)


def hostname_after_update() -> Column:
    """What a row of the change feed leaves behind: null after a deletion or a failed lookup."""
    return when(col("action") == "upsert", usable_hostname())


def loosely_matches_domain(hostname: Column, domains: Collection[str]) -> Column:
    """Check for a domain suffix starting at a word boundary. A match does not prove ownership."""
    return hostname.rlike(rf"(?i)(?<![a-z0-9_]){build_alternation_regex(domains)}\z")


def is_within_domain(hostname: Column, domains: Collection[str]) -> Column:
    """Check for an exact domain or subdomain match, i.e. a name the domain's owner controls."""
    without_root_dot = regexp_replace(hostname, r"\.\z", "")
    return without_root_dot.rlike(rf"(?i)(?:^|\.){build_alternation_regex(domains)}\z")

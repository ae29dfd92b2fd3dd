"""Extract hosts and site names from URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_replace,
    substring_index,
    try_parse_url,
    when,
)

# Patterns stripped from a host to get its site name. Existing marts use the loose pattern, which removes every
# "www" and the following character, at any position. The strict pattern removes only a leading "www.".
LOOSE_WWW_PATTERN = "www."
STRICT_WWW_PATTERN = r"^www\."


def url_host(url: Column) -> Column:
    """Extract the host without user info or port, preserving case. Malformed URLs return null instead of raising."""
    return try_parse_url(url, lit("HOST"))


def strip_www(host: Column, pattern: str = LOOSE_WWW_PATTERN) -> Column:
    """Remove all matches of ``pattern`` from a host."""
    return regexp_replace(host, pattern, "")


def absolute_host(url: Column) -> Column:
    """Like :func:`url_host`, but return null for a URL without a scheme, such as ``//a.example/``."""
    return when(~url.startswith("//"), url_host(url))


def url_site(url: Column, pattern: str = LOOSE_WWW_PATTERN) -> Column:
    """Extract the site name, which is the join key between visits and the domain table."""
    return strip_www(absolute_host(url), pattern)


def second_level_domain(host: Column) -> Column:
    """Return the last two labels of a host, in lowercase."""
    return lower(substring_index(host, ".", -2))

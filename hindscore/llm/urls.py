"""Extract the URL components used to group pages by site."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Skips the scheme and user info. Group 1 captures the host and group 2 the first directory of the path.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*(?:/([^/?#]*)/)?"


def url_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or an empty string for a null or empty URL."""
    return F.coalesce(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(""))


def url_section(url: Column) -> Column:
    """Return the first directory of the path, or an empty string for a root-level page or a null URL."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))

"""URL helpers for converting a search result's ``href`` to the film's review page URL."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, replace

from reeltide.markers import SITE_ORIGIN


def to_absolute_url(href: Column, origin: str | Column = SITE_ORIGIN) -> Column:
    """Prepend the site origin to ``href``, returning null if ``href`` is null."""
    return concat(lit(origin), href)


def to_review_page_url(url: Column) -> Column:
    """Convert the URL of a film's main tab to the URL of its reviews tab."""
    return replace(url, lit("main?"), lit("grade?"))


def extract_origin(url: Column) -> Column:
    """Extract a URL's origin, or return the whole string if it has no scheme."""
    return regexp_extract(url, r"(?s)\A(?:.*?://[^/?#]*|.*)", 0)

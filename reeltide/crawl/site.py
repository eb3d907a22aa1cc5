"""Selectors and parsers for the review site's search hits, film details and reviews.

The parsers process every input page and pass its other columns through.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from reeltide import markers
from reeltide.functions.links import to_absolute_url
from reeltide.operators.extraction import (
    FieldSelector,
    PageLayout,
    extract_fields,
    explode_items,
)
from reeltide.operators.markup import Element

# The site's selectors.
_HIT_ANCHOR = Element("a", "link_tit", inside=Element(css_class="tit_item"))
SEARCH_PAGE = PageLayout(
    item=Element("li", inside=Element("ul", "list_searchresult")),
    item_fields={
        "title": FieldSelector(_HIT_ANCHOR),
        "href": FieldSelector(_HIT_ANCHOR, "href"),
    },
)
_HEADING = Element("h3", "tit_movie", first=True)
FILM_PAGE = PageLayout(
    page_fields={
        "movie_title": FieldSelector(Element("span", "txt_tit", inside=_HEADING)),
        "country": FieldSelector(
            Element("dd"), after=(Element("dt"), markers.COUNTRY_LABEL)
        ),
        "more_button": FieldSelector(
            Element("button", attribute="class", equals="link_fold #more")
        ),
    },
    item=Element("li", attribute="id"),
    item_fields={
        "item_id": FieldSelector(attribute="id"),
        "review_contents": FieldSelector(Element("p", "desc_txt")),
        "review_rating": FieldSelector(Element("div", "ratings")),
        "review_timestamp": FieldSelector(Element("span", "txt_date")),
    },
)

# Generic layout for navigation links and the article heading on most other sites.
NAVIGATION = PageLayout(
    page_fields={"heading": FieldSelector(Element("h1", inside=Element("article")))},
    item=Element("li", inside=Element("nav")),
    item_fields={
        "link_text": FieldSelector(Element("a")),
        "href": FieldSelector(Element("a"), "href"),
    },
)

# Default value for each field when its element is missing from the page.
PLACEHOLDERS = {
    "title": markers.NO_HIT_TITLE,
    "movie_title": markers.NO_TITLE,
    "country": markers.NO_COUNTRY,
    "review_contents": markers.NO_TEXT,
    "review_rating": markers.NO_RATING,
    "review_timestamp": markers.NO_TIME,
}


def fill_placeholders(df: DataFrame) -> DataFrame:
    """Replace nulls in the scraped columns with placeholders. Empty strings are unchanged."""
    return df.fillna(
        {name: PLACEHOLDERS[name] for name in df.columns if name in PLACEHOLDERS}
    )


def relative_hits(pages: DataFrame) -> DataFrame:
    """Return one row per search hit with its ``position``, ``title`` and raw ``href``."""
    return fill_placeholders(explode_items(extract_fields(pages, SEARCH_PAGE)))


def parse_search_hits(pages: DataFrame, origin: str = markers.SITE_ORIGIN) -> DataFrame:
    """Return one row per search hit with ``position``, ``title`` and absolute ``link``, if any."""
    return (
        relative_hits(pages)
        .withColumn("link", to_absolute_url(col("href"), origin))
        .drop("href")
    )


def read_films(pages: DataFrame) -> DataFrame:
    """Parse film pages into ``movie_title``, ``country``, ``more_button`` and review ``items``."""
    return fill_placeholders(extract_fields(pages, FILM_PAGE))


def film_details(pages: DataFrame) -> DataFrame:
    """Parse like ``read_films``, but only count the reviews (``review_items``), which is cheaper."""
    details = fill_placeholders(
        extract_fields(pages, replace(FILM_PAGE, item_fields={}))
    )
    return details.withColumn("review_items", size("items").cast("bigint")).drop(
        "items"
    )


def filter_by_country(films: DataFrame, country: str = markers.KOREA) -> DataFrame:
    """Keep films whose country matches exactly. Co-productions list several and are excluded."""
    return films.filter(col("country") == country)


def explode_review_items(films: DataFrame) -> DataFrame:
    """Explode ``read_films`` items into rows, including replies and menu entries that have an id."""
    return fill_placeholders(explode_items(films))

"""Extract structured columns and rows from stored HTML pages according to a ``PageLayout``."""

from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from reeltide.functions.text import WHITESPACE_CHARS
from reeltide.operators.markup import Element, ParsedPage
from reeltide.operators.sizing import spread


@dataclass(frozen=True)
class FieldSelector:
    """Selects the stripped text or an ``attribute`` of the first matching element, or null if none.

    An item field without ``element`` reads the item itself. A page field with ``after`` only
    matches after the first such element whose text is exactly the given label.
    """

    element: Element | None = None
    attribute: str | None = None
    after: tuple[Element, str] | None = None


@dataclass(frozen=True)
class PageLayout:
    """The fields to extract from a page and from each repeated ``item`` in it."""

    page_fields: Mapping[str, FieldSelector] = field(default_factory=dict)
    item: Element | None = None
    item_fields: Mapping[str, FieldSelector] = field(default_factory=dict)


def extract_fields(pages: DataFrame, layout: PageLayout) -> DataFrame:
    """Replace ``html`` with the page fields and an ``items`` array of position and item fields.

    Each page is parsed once, within its partition. Spark can't push filters or column pruning
    through this step, so pass only the rows and columns that are needed.
    """
    item_schema = StructType(
        [StructField("position", IntegerType()), *_string_fields(layout.item_fields)]
    )
    parsed_schema = StructType(
        [
            *_string_fields(layout.page_fields),
            StructField("items", ArrayType(item_schema)),
        ]
    )
    arrow_type = to_arrow_type(parsed_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _parse_page(ParsedPage(html.as_py() or ""), layout)
                for html in batch["html"]
            ]
            passthrough = batch.drop_columns("html")
            columns = [*passthrough.columns, *pa.array(rows, arrow_type).flatten()]
            yield pa.record_batch(
                columns, names=[*passthrough.column_names, *parsed_schema.names]
            )

    output_schema = StructType([*pages.drop("html").schema, *parsed_schema])
    return spread(pages).mapInArrow(parse_batches, output_schema)


def explode_items(extracted: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per item, keeping the page's other columns."""
    return extracted.select("*", inline("items")).drop("items")


def _string_fields(fields: Mapping[str, FieldSelector]) -> list[StructField]:
    return [StructField(name, StringType()) for name in fields]


def _parse_page(page: ParsedPage, layout: PageLayout) -> tuple:
    items = page.find(layout.item) if layout.item else []
    columns = [
        _extract_item_values(page, selector, items)
        for selector in layout.item_fields.values()
    ]
    page_values = [
        _extract_page_value(page, selector) for selector in layout.page_fields.values()
    ]
    return (*page_values, list(zip(range(len(items)), *columns, strict=True)))


def _extract_page_value(page: ParsedPage, selector: FieldSelector) -> str | None:
    matches = page.find(selector.element)
    if selector.after:
        label_element, label_text = selector.after
        label_index = next(
            (i for i in page.find(label_element) if page.text(i) == label_text), None
        )
        matches = (
            [] if label_index is None else matches[bisect_right(matches, label_index) :]
        )
    return _extract_value(page, selector, matches[0]) if matches else None


def _extract_item_values(
    page: ParsedPage, selector: FieldSelector, items: list[int]
) -> list[str | None]:
    if selector.element is None:
        return [_extract_value(page, selector, item) for item in items]
    matches = [*page.find(selector.element), float("inf")]
    first_matches = ((item, matches[bisect_right(matches, item)]) for item in items)
    return [
        _extract_value(page, selector, i) if i < page.ends[item] else None
        for item, i in first_matches
    ]


def _extract_value(page: ParsedPage, selector: FieldSelector, index: int) -> str | None:
    if selector.attribute:
        return page.value(index, selector.attribute)
    return page.text(index).strip(WHITESPACE_CHARS)

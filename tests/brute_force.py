"""Slow pure-Python references for logic SQL can't express. They share no code with the library."""

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

from tests.support import read_table_rows

WORD_PATTERN = re.compile("[가-힣]+|[ㄱ-ㅣ]+|[A-Za-zÀ-ÖØ-öø-ÿ]+(?:'[A-Za-z]+)?")
SCRAPED_COLUMNS = [
    "movie_title",
    "review_contents",
    "review_rating",
    "review_timestamp",
]


def tokenize(text: str | None) -> list[str]:
    return (
        []
        if text in (None, "리뷰 내용 없음")
        else [word.lower() for word in WORD_PATTERN.findall(text)]
    )


def parse_csv(text: str) -> list[list[str]]:
    """Parse CSV text into records, one character at a time."""
    records, fields, field = [], [], ""
    pos, record_start, field_start, in_quotes = 0, 0, 0, False
    while pos <= len(text):
        line_ending = next(
            (ending for ending in ("\n", "\r\n") if text.startswith(ending, pos)), ""
        )
        if pos == len(text) or (line_ending and not in_quotes):
            if pos > record_start:
                records.append([*fields, field])
            pos += max(len(line_ending), 1)
            fields = []
            field = ""
            record_start = pos
            field_start = pos
            continue
        if in_quotes and text.startswith('""', pos):
            field, pos = field + '"', pos + 1
        elif text[pos] == '"' and (in_quotes or pos == field_start):
            in_quotes = not in_quotes
        elif text[pos] == "," and not in_quotes:
            fields = [*fields, field]
            field = ""
            field_start = pos + 1
        else:
            field += text[pos]
        pos += 1
    return records


def _parse_valid_records(
    text: str, required_columns: list[str], output_columns: list[str]
) -> Iterator[list]:
    header, *records = parse_csv(text) or [[]]
    if set(required_columns) <= set(header):
        for record in records:
            if len(record) == len(header):
                values = [
                    record[header.index(name)] if name in header else ""
                    for name in output_columns
                ]
                yield [
                    None if value in ("", "NA", "NaN", "null") else value
                    for value in values
                ]


def _decode(content: bytes, encodings: list[str]) -> str:
    for encoding in encodings:
        try:
            return content.decode(encoding)
        except UnicodeDecodeError:
            continue
    return ""


def read_review_records(data_dir: str) -> list[tuple]:
    return [
        (file["file_id"], *record)
        for file in read_table_rows(data_dir, "review_files")
        for record in _parse_valid_records(
            _decode(file["content"], ["utf-8-sig"]), SCRAPED_COLUMNS, SCRAPED_COLUMNS
        )
    ]


def read_catalog_records(data_dir: str) -> list[tuple]:
    def parse_count(text: str | None, bits: int) -> int | None:
        digits = (text or "").replace(",", "")
        return (
            int(digits)
            if re.fullmatch("[0-9]+", digits) and int(digits) < 2**bits
            else None
        )

    rows = []
    column_names = ["영화명", "개봉일", "장르", "배급사", "스크린수", "관객수"]
    for file in read_table_rows(data_dir, "catalog_files"):
        has_utf16_bom = file["content"][:2] in (b"\xff\xfe", b"\xfe\xff")
        text = _decode(
            file["content"], ["utf-16"] if has_utf16_bom else ["utf-8-sig", "cp949"]
        )
        for *text_fields, screens, audience in _parse_valid_records(
            text, column_names[:1], column_names
        ):
            rows.append(
                (
                    file["file_id"],
                    *text_fields,
                    parse_count(screens, 31),
                    parse_count(audience, 63),
                )
            )
    return rows


def read_latest_catalog_records(data_dir: str) -> list[tuple]:
    files = read_table_rows(data_dir, "catalog_files")
    delivery_order = {
        file["file_id"]: (file["delivered_at"], file["file_id"]) for file in files
    }
    records = sorted(
        read_catalog_records(data_dir), key=lambda record: delivery_order[record[0]]
    )
    latest_file_by_title = {record[1]: record[0] for record in records}
    return [
        row
        for row in records
        if row[1] is not None and latest_file_by_title[row[1]] == row[0]
    ]


class Node:
    def __init__(self, tag: str, attributes: dict, parent: "Node | None") -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def matches(self, tag: str | None, css_class: str | None = None) -> bool:
        return tag in (None, self.tag) and css_class in (
            None,
            *self.attributes.get("class", "").split(),
        )

    def inside(self, *selector: str | None) -> bool:
        return bool(self.parent) and (
            self.parent.matches(*selector) or self.parent.inside(*selector)
        )

    def all(self, *selector: str | None) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                yield from [child] * child.matches(*selector)
                yield from child.all(*selector)

    def raw_text(self) -> str:
        return "".join(c if isinstance(c, str) else c.raw_text() for c in self.children)


def get_first_text(nodes, default: str | None = None) -> str | None:
    return next((node.raw_text().strip() for node in nodes), default)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = self.node = Node("", {}, None)

    def handle_starttag(self, tag, attributes):
        child = Node(
            tag, {name: value or "" for name, value in reversed(attributes)}, self.node
        )
        self.node.children.append(child)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.node = child

    def handle_endtag(self, tag):
        node = self.node
        while node.parent and node.tag != tag:
            node = node.parent
        self.node = node.parent or self.node

    def handle_data(self, data):
        if self.node.tag not in ("script", "style"):
            self.node.children.append(data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def parse_search_hits(html: str) -> list[tuple]:
    hits = []
    for item in parse_html(html).all("li"):
        if item.inside("ul", "list_searchresult"):
            anchors = [
                a for a in item.all("a", "link_tit") if a.inside(None, "tit_item")
            ]
            href = anchors[0].attributes.get("href") if anchors else None
            link = None if href is None else "https://films.example" + href
            hits.append((get_first_text(anchors, "No movie title"), link))
    return hits


def parse_film_page(html: str) -> dict:
    root = parse_html(html)
    nodes = list(root.all(None))
    label_indices = [
        i
        for i, node in enumerate(nodes)
        if node.tag == "dt" and node.raw_text() == "국가"
    ]
    value_nodes = (
        [node for node in nodes[label_indices[0] :] if node.tag == "dd"]
        if label_indices
        else []
    )
    heading = next(root.all("h3", "tit_movie"), Node("", {}, None))
    button_classes = [button.attributes.get("class") for button in root.all("button")]
    return {
        "title": get_first_text(heading.all("span", "txt_tit"), "영화 제목 없음"),
        "country": get_first_text(value_nodes, "국가 정보 없음"),
        "unexpanded": "link_fold #more" in button_classes,
        "items": [
            (
                item.attributes["id"],
                get_first_text(item.all("p", "desc_txt"), "리뷰 내용 없음"),
                get_first_text(item.all("div", "ratings"), "평점 없음"),
                get_first_text(item.all("span", "txt_date"), "작성 시간 없음"),
            )
            for item in root.all("li")
            if "id" in item.attributes
        ],
    }


def parse_navigation_links(html: str) -> list[tuple]:
    root = parse_html(html)
    heading = get_first_text(h1 for h1 in root.all("h1") if h1.inside("article"))
    anchors = [list(item.all("a"))[:1] for item in root.all("li") if item.inside("nav")]
    return [
        (heading, get_first_text(a), a[0].attributes.get("href") if a else None)
        for a in anchors
    ]


class Crawl:
    """The fetches in a data directory, oldest first, with the parsed content of the usable ones."""

    def __init__(self, data_dir: str) -> None:
        self.failures = []
        self.searches = []
        self.films = []
        latest_by_url = {}
        snapshots = read_table_rows(data_dir, "page_snapshots")
        for page in sorted(
            snapshots, key=lambda page: (page["fetched_at"], page["snapshot_id"])
        ):
            if page["html"] is None or page["status"] is None or page["status"] >= 400:
                self.failures.append(page)
            elif page["search_query"] is None:
                latest_by_url[page["url"]] = {**page, **parse_film_page(page["html"])}
                self.films.append(latest_by_url[page["url"]])
            elif "/moviedb/main?movieId=" in page["html"]:
                latest_by_url[page["url"]] = {
                    **page,
                    "hits": parse_search_hits(page["html"]),
                }
                self.searches.append(latest_by_url[page["url"]])
            else:
                self.failures.append(page)
        self.current_searches = [
            page for page in latest_by_url.values() if "hits" in page
        ]
        self.current_films = {
            url: page for url, page in latest_by_url.items() if "items" in page
        }

    def candidates(self, titles: set[str]) -> dict[str, list[str]]:
        links_by_title = defaultdict(set)
        for page in self.current_searches:
            for title, link in page["hits"]:
                if link and title in titles and page["search_query"] in titles:
                    links_by_title[title].add(link.replace("main?", "grade?"))
        return {title: sorted(links) for title, links in links_by_title.items()}

    def collected(self, titles: set[str]) -> Iterator[tuple]:
        for title, (link, *_) in self.candidates(titles).items():
            page = self.current_films.get(link)
            if page and page["country"] == "한국":
                for position, item in enumerate(page["items"]):
                    yield title, link, position, page["title"], *item[1:], page[
                        "fetched_at"
                    ]

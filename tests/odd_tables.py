"""Synthetic test tables covering edge cases. All data, including malformed records, is generated."""

import unicodedata
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from reeltide.schemas import SCRAPED_FIELDS
from tests.support import write_tables

START_TIME = datetime(2023, 3, 5)
TITLES = ["가", "나", "똠방각하", 'A "B", C', "aab", "Élan 😀", "라", "마", ""]
NEAR_MATCH_TITLES = [
    unicodedata.normalize("NFD", "똠방각하"),
    "ab",
    "AAB ",
    "élan😁",
    "aaab",
    "없는 영화",
]
WORDS = (
    "good GOOD Good bad BAD very slightly not isn't but 최고 최고는 최악 안 ㅋㅋ :) 👍 ! !!! "
    "ÉLAN élan zero huge 연기가good 영화 배우 음악 3D İ ß × don't've NA"
).split()
SEPARATORS = [
    " ",
    " ",
    " ",
    "",
    "\t",
    "\r\n",
    "\xa0",
    "\N{IDEOGRAPHIC SPACE}",
    ", ",
    '"',
    "\\",
]
EDGE_CASE_RATINGS = [
    "7.5",
    "7.3",
    " 8\n",
    "+3",
    "-1",
    "11",
    "8.",
    "1e1",
    "NaN",
    "",
    None,
]
RATINGS = [*map(str, range(11)), *EDGE_CASE_RATINGS]
EDGE_CASE_TIMES = [
    *(
        "3시간전",
        " 200 시간전 (수정됨)",
        "0시간전",
        "1234567시간전",
        "-1시간전",
        "3시간 전",
        "5분전",
    ),
    *(
        "2023. 02. 30. 10:00",
        "2023-03-12 24:00",
        "2023-03-12 10:00:60",
        "2023-3-12",
        "0000-01-01",
    ),
    *(
        "2023-03-12T2:30",
        "2023.3.12 2:30:05",
        "2023. 3. 12.T2:30",
        "2023-03-12\n",
        "",
        None,
    ),
]
LEXICON = [
    *[(token, "valence", 2.0) for token in ("good", "최고", ":)", "👍", "élan")],
    *[(token, "valence", -2.0) for token in ("bad", "최악")],
    ("zero", "valence", None),
    ("huge", "valence", float("inf")),
    ("ㅋㅋ", "valence", float("nan")),
    ("very", "booster", 0.293),
    ("slightly", "booster", -0.293),
    *[(token, "negator", None) for token in ("not", "isn't", "안")],
    ("but", "contrast", 5.0),
]
LEXICON_EDITS = [
    (2, "good", "valence", -1.0, START_TIME),
    (1, "good", "valence", 3.0, START_TIME),
    (3, "not", None, None, START_TIME),
    (4, "없음", None, None, START_TIME),
    (6, "영화", None, None, START_TIME),
    (5, "영화", "valence", 1.0, START_TIME + timedelta(days=1)),
]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = Random(7)
    labels = ["긍정적", "부정적", "중립적", "긍정적", " 긍정적", None]
    return write_tables(
        data_dir,
        raw_reviews=_generate_review_log(rng),
        labelled_reviews=[
            (n, *_generate_review(rng), rng.choice(labels)) for n in range(700)
        ],
        film_catalog=_catalog(rng),
        catalog_files=_generate_catalog_files(rng),
        review_files=_generate_review_files(rng),
        page_snapshots=_snapshots(rng),
        review_batches=_generate_batches(rng),
        sentiment_lexicon=LEXICON,
        lexicon_edits=LEXICON_EDITS,
        pages=_generate_other_pages(),
    )


def _generate_time(rng: Random, days: int = 30) -> datetime:
    """Return a timestamp at or near a six-hour boundary, around a daylight saving transition."""
    jitter = timedelta(seconds=rng.choice([0, 0, 0, 1, -1, 9_000]))
    return START_TIME + timedelta(hours=6 * rng.randrange(4 * days)) + jitter


def _generate_text(rng: Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", "리뷰 내용 없음", "NA", "null", " ", "#", "a\rb"])
    return "".join(
        rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(rng.randrange(9))
    )


def _generate_review(rng: Random) -> tuple:
    title = rng.choice(
        [*TITLES, *TITLES, *TITLES[:1] * 12, *NEAR_MATCH_TITLES, "영화 제목 없음", None]
    )
    time_format = rng.choice(
        ["%Y. %m. %d. %H:%M", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d", None]
    )
    raw_time = (
        _generate_time(rng).strftime(time_format)
        if time_format
        else rng.choice(EDGE_CASE_TIMES)
    )
    return title, _generate_text(rng), rng.choice(RATINGS), raw_time


def _generate_review_log(rng: Random) -> list[tuple]:
    crawl_records, latest = {}, {}
    for _ in range(500):
        review_id = rng.choice([0, rng.randrange(150), rng.randrange(150)])
        if review_id not in latest or rng.random() < 0.5:
            latest[review_id] = _generate_review(rng)
        crawl_records[review_id, _generate_time(rng)] = latest[review_id]
    rows = [
        (review_id, *review, crawled_at)
        for (review_id, crawled_at), review in crawl_records.items()
    ]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _catalog(rng: Random) -> list[tuple]:
    entries = [
        *[
            ("가", date)
            for date in ("20230312", "20230312", "20230319", "20230325", None)
        ],
        *[("나", date) for date in ("20230306", "20230310")],
        *[
            (title, "20230312")
            for title in (*TITLES[2:6], "", "bab", "본 사람 없음", None, None)
        ],
        *[
            ("라", date)
            for date in ("20230231", "202303", "미정", " 20230312", "00000101")
        ],
        ("늦은 개봉", "20230801"),
    ]
    return [
        (
            100 - n,
            *entry,
            rng.choice(["드라마", "unknown", None]),
            rng.choice(["배급, (주)", None]),
            rng.choice([0, 10, 500, None]),
            rng.choice([0, 0, 1_000, 1_000, 50_000, -5, None]),
        )
        for n, entry in enumerate(entries)
    ]


def _generate_csv(
    rng: Random, header: list[str], records: list[list[str | None]]
) -> str:
    def format_field(value: str | None) -> str:
        unquoted = value is None or (
            rng.random() < 0.7 and not set(value) & set(',"\r\n')
        )
        return (value or "") if unquoted else '"' + value.replace('"', '""') + '"'

    line_ending = rng.choice(["\n", "\r\n"])
    lines = [",".join(map(format_field, record)) for record in [header, *records]]
    lines += ["", lines[-1], "too,few", lines[-1] + ",too many"]
    return (
        rng.choice(["", line_ending])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def _generate_catalog_files(rng: Random) -> list[tuple]:
    values = {
        "영화명": [*TITLES[:5], "새 영화", "NA"],
        "개봉일": ["20230312", "20230320", "미정", None],
        "장르": ["드라마", " 공포 ", "null"],
        "배급사": ["배급, (주)", "NaN"],
        "스크린수": ["1,200", "007", "3000000000", "-1", " 5", ","],
        "관객수": ["3000000000", "99999999999999999999", "1.5", None],
        "순번": ["1"],
    }
    contents = [
        b"",
        b"\xff\xff\xff",
        b"\xff\xfe\x00",
        "장르\n공포\n".encode(),
        "영화명\n".encode(),
    ]
    contents.append('영화명\n""\n나'.encode())
    for encoding in ["utf-8", "utf-8-sig", "utf-16", "cp949"] * 2:
        header = ["영화명", *rng.sample(list(values)[1:], 5)]
        rng.shuffle(header)
        records = [[rng.choice(values[name]) for name in header] for _ in range(5)]
        contents.append(_generate_csv(rng, header, records).encode(encoding))
    times = [START_TIME, START_TIME + timedelta(days=1)]
    return [
        (n, f"{n}.csv", rng.choice(times), content)
        for n, content in enumerate(contents)
    ]


def _generate_review_files(rng: Random) -> list[tuple]:
    header = ",".join(SCRAPED_FIELDS)
    contents = [b"", header.encode() + b"\n\xff,a,1,x", "가,good,1,3시간전\n".encode()]
    contents.append(
        f'{header}\n가,5" disc\\,1,a\rb\n가,"so"-so,2,\n나,bad,3,"cut,\noff\n'.encode()
    )
    for encoding in ["utf-8", "utf-8-sig"] * 2:
        order = [*rng.sample(range(4), 4), 0]
        reviews = [_generate_review(rng) for _ in range(40)]
        records = [[*(review[n] for n in order[:4]), "ignored"] for review in reviews]
        contents.append(
            _generate_csv(rng, [SCRAPED_FIELDS[n] for n in order], records).encode(
                encoding
            )
        )
    return [
        (n, f"{n}.csv", content) for n, content in enumerate([*contents, contents[-1]])
    ]


def _generate_search_page(rng: Random, title: str) -> str:
    def generate_hit() -> str:
        link_text = rng.choice(
            [title, title, f"<b>{title}</b> 2", rng.choice(TITLES[:3])]
        )
        movie_id = (TITLES + ["새 영화", "외전"]).index(title) + rng.choice([1, 1, 9])
        href = rng.choice([f" href='/moviedb/main?movieId={movie_id}'"] * 5 + [""])
        anchor = f"<A CLASS='on link_tit'{href}>\n{link_text}&nbsp;</a>"
        return f"<li><a class=link_tit href=/ad>광고</a><b class=tit_item>{anchor}</b></li>"

    hits = "".join(generate_hit() for _ in range(rng.randrange(4)))
    return f"<li>menu</li><ul class='list_searchresult'>{hits}<li>advert</ul>"


def _generate_film_page(rng: Random, movie_id: int) -> str:
    def generate_review_item() -> str:
        _, _, rating, raw_time = _generate_review(rng)
        displayed_rating = rng.choice([rating, 9])
        parts = [
            f"<div class=ratings_avg>1</div><div class='x ratings'>{displayed_rating}</div>",
            f"<p class=desc_txt>{rng.choice(['good<br>&amp;<!-- x -->', '', 'not good'])}</p>",
            f"<span class=txt_date>{raw_time}</span>",
            rng.choice(["", "</div>", "<ul><li id=reply><p class=desc_txt>ㅋㅋ</ul>"]),
        ]
        item_id = rng.choice(
            ["id=c1", "id=c2", 'ID="c3"', "id=''", "id", "class=notice"]
        )
        return f"<li {item_id}>{''.join(part for part in parts if rng.random() < 0.85)}</li>"

    title = f"<h3 class=tit_movie><span class=txt_tit> {TITLES[movie_id % len(TITLES)]}</span></h3>"
    heading = rng.choice([title, title, title, "<h3 class=tit_movie></h3>" + title])
    country = rng.choice(
        [*["<dt>국가</dt><dd> 한국\n</dd>"] * 5, "<dt>국가</dt><dd>한국, 미국</dd>"]
    )
    details = rng.choice([country] * 5 + ["<dt>국가 </dt><dd>한국</dd>"])
    items = "".join(generate_review_item() for _ in range(rng.choice([0, 3, 6, 6])))
    more_button = rng.choice(
        ["", '<button class="link_fold #more">', '<button class="link_fold">']
    )
    script = "<script>'<li id=c0>'</script>"
    return f"{script}{heading}<dl><dt>장르</dt><dd>한국</dd>{details}</dl><ul>{items}</ul>{more_button}"


def _snapshots(rng: Random) -> list[tuple]:
    rows = []
    for snapshot_id in rng.sample(range(1_000), 110):
        if rng.random() < 0.4:
            query = rng.choice([*TITLES[:-2], "", "새 영화", "외전"])
            url = f"https://films.example/search?q={query}"
            html = _generate_search_page(rng, query)
        else:
            query = None
            movie_id = rng.choice([1, rng.randrange(20), rng.randrange(20)])
            url = f"https://films.example/moviedb/grade?movieId={movie_id}"
            html = _generate_film_page(rng, movie_id)
        status = rng.choice([200] * 10 + [399, 400, 503, None])
        html = rng.choice([html] * 15 + ["", None])
        rows.append(
            (snapshot_id, url, query, status, html, _generate_time(rng, days=3))
        )
    return rows


def _generate_batches(rng: Random) -> list[tuple]:
    def generate_reviews() -> list | None:
        entries = [
            rng.choice([_generate_review(rng)] * 5 + [None, (None,) * 4])
            for _ in range(5)
        ]
        return rng.choice([entries, entries, entries * 2, [], None])

    rows = [
        (
            n,
            f"link{n % 11}",
            START_TIME + timedelta(rng.randrange(2)),
            generate_reviews(),
        )
        for n in range(40)
    ]
    return [*rows, (40, "dead", START_TIME, None), (41, "dead", START_TIME, None)]


def _generate_other_pages() -> list[tuple]:
    pages = [
        None,
        "",
        "<h1>top</h1><NAV><ul><li><a href='/a?x=1&amp;y'> A&lt; </a><li><a>B</a><li>C</ul></nav>",
        "<article></article><article><h1>T<style>p{}</style></h1><nav><nav><li><a href=/b/>cut",
    ]
    return [(n, "https://other.example", html) for n, html in enumerate(pages)]

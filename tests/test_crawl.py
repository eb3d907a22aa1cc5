"""Test extraction, collection and crawl audits against a tree-based reference parser."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from reeltide.crawl import queries
from reeltide.plans import queries as jobs
from reeltide.steps import collecting as steps
from reeltide.streaming import queries as streams
from tests import brute_force
from tests.support import (
    as_tuples,
    assert_same_rows,
    run_plain_sql,
    create_standard_table,
    read_table_rows,
)


@pytest.fixture(scope="module")
def crawl(odd_dir):
    return brute_force.Crawl(odd_dir)


@pytest.fixture(scope="module")
def titles(odd_dir):
    return {row["movie_title"] for row in read_table_rows(odd_dir, "film_catalog")} - {
        None
    }


@pytest.fixture(scope="module")
def collected(odd_dir, crawl):
    catalog_titles = {
        record[1] for record in brute_force.read_catalog_records(odd_dir)
    } - {None}
    return list(crawl.collected(catalog_titles))


def to_review_link(link):
    return link and link.replace("main?", "grade?")


def test_search_hits(spark, odd_dir, crawl):
    expected = [
        (page["snapshot_id"], position, page["search_query"], *hit)
        for page in crawl.searches
        for position, hit in enumerate(page["hits"])
    ]
    assert_same_rows(queries.extract_search_hits(spark, odd_dir), expected)


def test_film_details(spark, odd_dir, crawl):
    expected = [
        (
            page["snapshot_id"],
            page["url"],
            page["title"],
            page["country"],
            page["country"] == "한국",
        )
        for page in crawl.films
    ]
    assert_same_rows(queries.extract_film_details(spark, odd_dir), expected)


def test_page_reviews(spark, odd_dir, crawl):
    expected = [
        (page["snapshot_id"], position, page["url"], item[0], page["title"], *item[1:])
        for page in crawl.films
        for position, item in enumerate(page["items"])
    ]
    assert_same_rows(queries.extract_page_reviews(spark, odd_dir), expected)


def test_site_navigation_links(spark, odd_dir):
    expected = [
        (page["page_id"], position, *item)
        for page in read_table_rows(odd_dir, "pages")
        for position, item in enumerate(
            brute_force.parse_navigation_links(page["html"] or "")
        )
    ]
    assert_same_rows(queries.extract_site_links(spark, odd_dir), expected)


def test_film_link_resolution(spark, odd_dir, crawl, titles):
    expected = [
        (title, links[0], len(links))
        for title, links in crawl.candidates(titles).items()
    ]
    assert_same_rows(queries.resolve_film_links(spark, odd_dir), expected)


def test_title_crawl_outcomes_and_refetch_list(spark, odd_dir, crawl, titles, tmp_path):
    candidates = crawl.candidates(titles)
    searched_titles = {page["search_query"] for page in crawl.current_searches}
    expected = []
    for title in titles:
        link = candidates.get(title, [None])[0]
        page, review_count = crawl.current_films.get(link), 0
        if link is None:
            outcome = "no_match" if title in searched_titles else "no_search_page"
        elif page is None or page["country"] != "한국":
            outcome = "not_korean" if page else "no_film_page"
        else:
            review_count = len(page["items"])
            outcome = "collected" if review_count else "no_reviews"
        failure_count = sum(
            p["search_query"] == title or p["url"] == link for p in crawl.failures
        )
        expected.append((title, link, outcome, review_count, failure_count))

    assert_same_rows(
        queries.title_crawl_outcomes(spark, odd_dir, store=str(tmp_path)), expected
    )
    refetch_df = spark.read.parquet(str(tmp_path)).select("movie_title", "link")
    assert_same_rows(
        refetch_df, [row[:2] for row in expected if row[2].endswith("_page")]
    )


def test_displaced_korean_films(spark, odd_dir, crawl, titles):
    countries = {url: page["country"] for url, page in crawl.current_films.items()}
    expected = [
        (
            title,
            link,
            selected,
            countries.get(selected),
            len(crawl.current_films[link]["items"]),
        )
        for title, (selected, *alternatives) in crawl.candidates(titles).items()
        for link in alternatives
        if countries.get(selected) != "한국" and countries.get(link) == "한국"
    ]
    assert expected
    assert_same_rows(queries.displaced_korean_films(spark, odd_dir), expected)


def test_extraction_health(spark, odd_dir, crawl):
    counts_by_day = defaultdict(list)
    for page in crawl.films:
        placeholders = enumerate(
            ["리뷰 내용 없음", "평점 없음", "작성 시간 없음"], start=1
        )
        missing_counts = [
            sum(item[n] == text for item in page["items"]) for n, text in placeholders
        ]
        missing_flags = (
            page["title"] == "영화 제목 없음",
            page["country"] == "국가 정보 없음",
        )
        counts = (
            1,
            *missing_flags,
            page["unexpanded"],
            len(page["items"]),
            *missing_counts,
        )
        counts_by_day[page["fetched_at"].date()].append(counts)
    expected = [
        (day, *map(sum, zip(*counts, strict=True)))
        for day, counts in counts_by_day.items()
    ]
    assert_same_rows(queries.extraction_health(spark, odd_dir), expected)


def test_review_changes_between_fetches(spark, odd_dir, crawl):
    expected, previous_by_url = [], {}
    for page in crawl.films:
        new = {item[0]: item[1:3] for item in reversed(page["items"])}
        old, previous_by_url[page["url"]] = previous_by_url.get(page["url"], new), new
        for item_id in old.keys() | new.keys():
            before = old.get(item_id, (None, None))
            after = new.get(item_id, (None, None))
            change_type = (
                "added"
                if item_id not in old
                else "edited" if item_id in new else "removed"
            )
            if before != after:
                key = page["snapshot_id"], item_id, page["url"]
                expected.append(
                    (*key, change_type, before[0], after[0], before[1], after[1])
                )
    assert {row[3] for row in expected} == {"added", "edited", "removed"}
    assert_same_rows(queries.page_review_changes(spark, odd_dir), expected)


def test_title_families_match_connected_components(spark, odd_dir, crawl):
    components = {}
    for page in crawl.current_searches:
        linked_titles = {
            page["search_query"],
            *(title for title, link in page["hits"] if link),
        }
        component = linked_titles.union(
            *(components.get(title, ()) for title in linked_titles)
        )
        components.update(dict.fromkeys(component, component))
    expected = [
        (title, min(component), len(component))
        for title, component in components.items()
    ]
    assert_same_rows(queries.search_title_families(spark, odd_dir), expected)


def test_collected_reviews(spark, odd_dir, collected):
    assert collected
    assert_same_rows(
        jobs.collect_reviews(spark, odd_dir), [row[:-1] for row in collected]
    )


def test_features_from_pages(spark, odd_dir, collected):
    raw_reviews = create_standard_table(
        "raw_reviews", [(n, *row[3:]) for n, row in enumerate(collected)]
    )
    expected = run_plain_sql(
        "refresh_release_features", odd_dir, raw_reviews=raw_reviews
    )
    assert_same_rows(jobs.pages_to_features(spark, odd_dir), expected)


def test_streamed_page_reviews(spark, odd_dir, crawl):
    latest, first_seen = {}, {}
    for page in crawl.films:
        for item_id, *fields in (
            reversed(page["items"]) if page["country"] == "한국" else []
        ):
            latest[page["url"], item_id] = (page["title"], *fields, page["fetched_at"])
            first_seen.setdefault((page["url"], item_id), page["fetched_at"])
    raw_reviews = create_standard_table(
        "raw_reviews", [(n, *row) for n, row in enumerate(latest.values())]
    )
    times = sorted(
        as_tuples(run_plain_sql("parse_review_times", odd_dir, raw_reviews=raw_reviews))
    )
    expected = [
        (*key, *row[:3], review_time, first_seen[key], row[4])
        for (key, row), (_, _, review_time, _) in zip(
            latest.items(), times, strict=True
        )
    ]
    assert_same_rows(streams.stream_page_reviews(spark, odd_dir), expected)


def test_streamed_fetch_delays(spark, odd_dir, crawl):
    fetches, expected = defaultdict(list), []
    for page in crawl.films:
        fetches[page["url"]].append(page["fetched_at"])
    for page in crawl.searches:
        start = page["fetched_at"]
        for link in {to_review_link(link) for _, link in page["hits"]} - {None}:
            end = next(
                (t for t in fetches[link] if start <= t <= start + timedelta(days=1)),
                None,
            )
            delay = end and (end - start) // timedelta(seconds=1)
            expected.append((page["snapshot_id"], link, start, end, delay))
    assert_same_rows(streams.stream_hit_fetch_delays(spark, odd_dir), expected)


def test_link_resolution_steps(spark, odd_dir, crawl, titles):
    hits = [hit for page in crawl.searches for hit in page["hits"]]
    distinct = sorted(
        {(title, to_review_link(link)) for title, link in hits if link}, reverse=True
    )
    counts = Counter(title for title, _ in distinct)
    absolute_links_df = steps.absolute_hit_links(spark, odd_dir).select("link")
    assert_same_rows(absolute_links_df, [hit[1:] for hit in hits])
    link_pairs_df = steps.review_page_links(spark, odd_dir).select(
        "link", "review_link"
    )
    assert_same_rows(link_pairs_df, [(link, to_review_link(link)) for _, link in hits])
    assert_same_rows(steps.distinct_hits(spark, odd_dir), distinct)
    assert_same_rows(
        steps.listed_hits(spark, odd_dir), [h for h in distinct if h[0] in titles]
    )
    min_links = [(title, link, counts[title]) for title, link in dict(distinct).items()]
    assert_same_rows(steps.one_link_per_title(spark, odd_dir), min_links)


def test_film_page_extraction_steps(spark, odd_dir, crawl):
    def get_expected_rows(field, placeholder):
        return [
            (
                page["snapshot_id"],
                page["url"],
                None if page[field] == placeholder else page[field],
            )
            for page in crawl.films
        ]

    assert_same_rows(
        steps.page_titles(spark, odd_dir), get_expected_rows("title", "영화 제목 없음")
    )
    assert_same_rows(
        steps.page_countries(spark, odd_dir),
        get_expected_rows("country", "국가 정보 없음"),
    )
    korean_pages = [
        (p["snapshot_id"], p["url"], p["title"])
        for p in crawl.films
        if p["country"] == "한국"
    ]
    assert_same_rows(steps.korean_film_pages(spark, odd_dir), korean_pages)
    current_reviews = [
        (url, position, page["title"], *item[1:])
        for url, page in crawl.current_films.items()
        for position, item in enumerate(page["items"])
    ]
    assert_same_rows(steps.current_page_reviews(spark, odd_dir), current_reviews)

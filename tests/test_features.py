"""Test the feature table against manually computed values and check its physical plan."""

from reeltide.films.features import sort_by_title, release_features
from reeltide.reviews.typed import read_reviews_and_catalog, parse_review_fields
from tests.support import as_tuples, assert_same_rows, create_df, get_physical_plan

CATALOG = [
    ("가", "20231101", 100),
    ("나", "20231125", 200),
    ("다", "20231110", 300),
    (None, "20231110", 350),
    ("라", "20231101", 400),
    ("라", "20231120", 500),
]
REVIEWS = [
    ("가", "10", "2023. 10. 31. 23:59", "긍정적"),
    ("가", "8", "2023. 11. 01. 00:00", "긍정적"),
    ("가", "3", "2023. 11. 08. 00:00", "부정적"),
    ("가", None, "2023. 11. 08. 00:01", "중립적"),
    ("가", "1", "2023. 11. 15. 00:00", "부정적"),
    ("가", "0", "2023-11-15 00:01:00", "부정적"),
    ("나", "9", "17시간전", "긍정적"),
    ("나", "5", "16시간전", None),
    ("나", "평점 없음", "작성 시간 없음", "중립적"),
    ("라", "10", "2023. 10. 20. 12:00", "긍정적"),
    ("라", "4", "2023. 11. 10. 12:00", "부정적"),
    ("마", "7", "2023. 11. 05. 09:00", "긍정적"),
    (None, "2", "2023. 11. 05. 09:00", "부정적"),
]
EXPECTED_FEATURES = [
    ("가", 100, -1 / 6, 1, 1 / 3, 0, 4.4, 10, 7, 5.5),
    ("나", 200, 1 / 3, 1, 0.5, 0.5, 7, 9, 7, 7),
    ("다", 300, *[None] * 8),
    ("라", 400, 0, 1 / 3, 1 / 3, 0, 7, 8, 8, 7),
    ("라", 500, 0, 1 / 3, 1 / 3, 0, 7, 8, 8, 7),
    ("마", None, 1, None, None, None, 7, None, None, None),
    (None, 350, *[None] * 8),
]


def test_features_match_expected_values(spark):
    schema = "movie_title string, review_rating string, review_timestamp string, sentiment string"
    catalog_df = create_df(
        spark, "movie_title string, release_date string, `no. of screens` int", CATALOG
    )
    features_df = release_features(
        parse_review_fields(create_df(spark, schema, REVIEWS)), catalog_df
    )
    rows = as_tuples(sort_by_title(features_df).drop("release_date"))
    assert_same_rows(rows, EXPECTED_FEATURES)
    assert [row[0] for row in rows] == [row[0] for row in EXPECTED_FEATURES]


def test_plan_scans_reviews_once_and_prunes_text_column(spark, built_dir):
    plan = get_physical_plan(
        release_features(*read_reviews_and_catalog(spark, built_dir))
    )
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "review_rating" in line
    ]
    assert len(scans) == 1
    assert "review_contents" not in plan
    assert "Python" not in plan


def test_preserves_catalog_column_named_reviews(spark):
    catalog_df = create_df(
        spark, "movie_title string, release_date string, reviews int", [("가", None, 7)]
    )
    labelled_df = create_df(
        spark, "labelled_reviews", [(1, "가", None, "9", None, None)]
    )
    features_df = release_features(parse_review_fields(labelled_df), catalog_df)
    assert as_tuples(features_df.select("reviews", "rating_total")) == [(7, 9.0)]

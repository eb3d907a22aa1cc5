"""Test models against dense NumPy solutions, known synthetic structure and held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF

from reeltide.films.features import FEATURES
from reeltide.language.queries import label_reviews_by_stem, segment_morphemes
from reeltide.models import queries
from reeltide.models.film_models import AUDIENCE_TASK, LATER_RATING_TASK
from reeltide.models.lda import fit_topics, with_topic_distribution
from reeltide.models.reception import cluster_reception
from reeltide.plans import learning
from reeltide.session import settings
from reeltide.sources.scratch import materialize
from tests.brute_force import tokenize
from tests.support import (
    as_tuples,
    assert_same_rows,
    create_df,
    get_physical_plan,
    run_plain_sql,
    read_table_rows,
    write_tables,
)

NUM_GENRES = 6


@pytest.fixture(scope="module")
def reviews(odd_dir):
    rows = run_plain_sql("normalize_reviews", odd_dir).to_pylist()
    return [{**row, "words": set(tokenize(row["review_contents"]))} for row in rows]


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic films whose reviews reflect their quality and genre, with random nulls."""
    rng, catalog, rows = Random(6), [], []

    def maybe_null(value):
        return value if rng.random() < 0.95 else None

    for film in range(180):
        release = date(2022, 9, 1) + timedelta(days=rng.randrange(400))
        quality, screens, genre = (
            rng.uniform(2, 9),
            rng.choice([10, 100, 900]),
            film % NUM_GENRES,
        )
        audience = maybe_null(round(screens * math.exp(quality / 2)))
        metadata = (
            f"{genre} {film}",
            maybe_null(f"{release:%Y%m%d}"),
            maybe_null(str(genre)),
            None,
        )
        catalog.append((film, *metadata, maybe_null(screens), audience))
        for day in range(-6, 18, 2):
            rating = round(min(10, max(0, rng.gauss(quality, 1.5))))
            sentiment_word, label = [
                ("최악", "부정적"),
                ("보통", "중립적"),
                ("최고", "긍정적"),
            ][rating // 4]
            topic = " ".join("abcdef"[genre] + rng.choice("uvwxyz") for _ in range(3))
            fields = (
                f"{sentiment_word} {topic}",
                str(rating),
                str(release + timedelta(days=day)),
                label,
            )
            rows.append((len(rows), metadata[0], *map(maybe_null, fields)))
    data_dir = tmp_path_factory.mktemp("planted")
    return write_tables(data_dir, film_catalog=catalog, labelled_reviews=rows)


def test_propagated_weights_match_reference(spark, odd_dir, reviews):
    lexicon = read_table_rows(odd_dir, "sentiment_lexicon")
    seeds = {e["token"]: e["weight"] or 0.0 for e in lexicon if e["kind"] == "valence"}
    seeds = {
        word: weight if math.isfinite(weight) else 0.0 for word, weight in seeds.items()
    }
    weights = seeds
    for _ in range(10):
        means = defaultdict(list)
        for words in (review["words"] for review in reviews if review["words"]):
            mean = sum(weights.get(word, 0.0) for word in words) / len(words)
            for word in words:
                means[word].append(mean)
        weights = {
            word: sum(values) / len(values) for word, values in means.items()
        } | seeds

    new_words = means.keys() - {entry["token"] for entry in lexicon}
    expected = [(w, len(means[w]), weights[w]) for w in new_words if len(means[w]) >= 3]
    assert_same_rows(queries.propagate_lexicon_weights(spark, odd_dir), expected)


def test_learned_weights_reach_near_optimal_ridge_loss(
    spark, odd_dir, reviews, tmp_path
):
    rated = [review for review in reviews if review["rating"] is not None]
    counts = Counter(word for review in rated for word in review["words"])
    actual = as_tuples(
        queries.learn_lexicon_weights(spark, odd_dir, store=str(tmp_path))
    )
    assert_same_rows(
        [row[:2] for row in actual], [item for item in counts.items() if item[1] >= 5]
    )
    entries = [(word, "valence", weight) for word, _, weight in actual]
    assert_same_rows(spark.read.parquet(str(tmp_path)), entries)

    x = np.array(
        [[row[0] in review["words"] for row in actual] for review in rated], dtype=float
    )
    y = np.array([review["rating"] for review in rated])
    x, y = x - x.mean(axis=0), y - y.mean()

    def ridge_loss(weights):
        return np.sum((y - x @ weights) ** 2) + 10 * np.sum(weights**2)

    optimal_weights = np.linalg.solve(x.T @ x + 10 * np.eye(len(actual)), x.T @ y)
    assert ridge_loss(np.array([row[2] for row in actual])) <= 1.005 * ridge_loss(
        optimal_weights
    )


def test_timing_adjusted_ratings(spark, odd_dir, reviews):
    primary_entries = run_plain_sql("lead_entries", odd_dir).to_pylist()
    released_at = {
        entry["movie_title"]: entry["released_at"] for entry in primary_entries
    }
    ratings = [
        (
            title,
            (review["review_time"] - released_at[title]) // timedelta(weeks=1),
            review["rating"],
        )
        for review in reviews
        if (title := review["movie_title"]) in released_at
        and None not in (review["review_time"], review["rating"])
    ]
    titles = sorted({row[0] for row in ratings})
    y = np.array([row[2] for row in ratings])
    x = np.zeros((len(ratings), len(titles) + 10))
    for row, (title, week, _) in zip(x, ratings, strict=True):
        row[[titles.index(title), len(titles) + 1 + min(max(week, -1), 8)]] = 1
    effects = np.linalg.solve(x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (y - y.mean()))

    expected = [
        (title, x[:, n].sum(), y[x[:, n] > 0].mean(), y.mean() + effects[n])
        for n, title in enumerate(titles)
    ]
    assert_same_rows(queries.timing_adjusted_ratings(spark, odd_dir), expected)


def test_reception_clusters(spark, odd_dir):
    table = run_plain_sql("stream_release_features", odd_dir).drop_null()
    features = {row[0]: row[2:] for row in as_tuples(table)}
    clustered = as_tuples(queries.cluster_film_reception(spark, odd_dir))
    titles, ids, distances = zip(*clustered, strict=True)
    assert sorted(titles) == sorted(features)

    points, ids = np.array([features[title] for title in titles]), np.array(ids)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[ids == cluster].mean(axis=0) for cluster in range(5)])
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.all(np.diff(centroids[:, FEATURES.index("rating_total")]) >= 0)
    assert np.allclose(distances, centroid_distances[np.arange(len(ids)), ids])
    assert np.mean(centroid_distances.argmin(axis=1) == ids) >= 0.98
    assert np.sum(np.square(distances)) <= 0.45 * np.sum(points**2)


def test_fewer_distinct_films_than_clusters(spark):
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    feature_values = {"a": 9.0, "b": 1.0, "c": 1.0, "d": None}
    rows = [(title, 0.1, *[value] * 7) for title, value in feature_values.items()]
    actual_df = cluster_reception(
        create_df(spark, f"movie_title string, {feature_schema}", rows)
    )
    expected = [("a", 1, 0.0), ("b", 0, 0.0), ("c", 0, 0.0)]
    assert_same_rows(
        actual_df.select("movie_title", "cluster_id", "distance"), expected
    )


@pytest.mark.parametrize("target", learning.TARGETS)
def test_model_beats_baseline_and_reloads_for_prediction(
    spark, planted_dir, tmp_path, target
):
    kwargs = {"target": target, "data_dir": planted_dir, "model": f"{tmp_path}/model"}
    expected_df, report = learning.train(spark, **kwargs)
    assert report["test_rows"] > 30
    if target == "sentiment":
        assert report["test_accuracy"] > report["baseline_accuracy"] + 0.3
    else:
        assert report["test_rmse"] < 0.6 * report["baseline_rmse"]
    assert_same_rows(
        learning.predict(spark, **kwargs, output=f"{tmp_path}/out").rows, expected_df
    )


@pytest.mark.parametrize(
    ("target", "bound"),
    [("sentiment", 0.12), ("rating", 0.95), ("audience", 0.7), ("later-rating", 0.95)],
)
def test_model_beats_baseline_on_sample_data(
    spark, sample_dir, tmp_path, target, bound
):
    _, report = learning.train(
        spark, target=target, data_dir=sample_dir, model=f"{tmp_path}/model"
    )
    assert {"iterations", "converged"} <= report.keys()
    if target == "sentiment":
        assert report["test_accuracy"] >= report["baseline_accuracy"] + bound
    else:
        assert report["test_rmse"] <= bound * report["baseline_rmse"]


def test_backtest_matches_monthly_ridge_fits(spark, planted_dir):
    films = run_plain_sql("release_features", planted_dir).to_pandas()
    films = films.dropna(subset=["release_date", "screens", "audience_3weeks"])
    y = np.log1p(films.audience_3weeks)
    months = films.release_date.map(lambda d: d.replace(day=1))
    expected = []
    for horizon in ("no_reviews", "before_release", "one_week", "two_week"):
        log_screens = np.log1p(films.screens)
        features = films.filter(like=horizon)
        x = np.column_stack(
            [np.ones(len(y)), log_screens, features.fillna(0), features.isna()]
        )
        for month in set(months):
            train, test = (
                films.release_date <= month - timedelta(days=21),
                months == month,
            )
            if train.sum() >= 10:
                penalty = np.diag([0] + [1] * (x.shape[1] - 1))
                weights = np.linalg.solve(
                    x[train].T @ x[train] + penalty, x[train].T @ y[train]
                )
                errors = [
                    y[test] - y_pred for y_pred in (x[test] @ weights, y[train].mean())
                ]
                rmses = [math.sqrt(np.mean(error**2)) for error in errors]
                expected.append((horizon, month, train.sum(), test.sum(), *rmses))
    assert len(expected) > 40
    assert_same_rows(queries.backtest_audience_horizons(spark, planted_dir), expected)


def test_review_models_do_not_train_on_test_rows(spark, tmp_path):
    examples = [
        ("good", "10", "2023-07-01", "긍정적"),
        ("bad", "0", None, "부정적"),
    ] * 10
    rows = [(n, "가", *example) for n, example in enumerate([*examples, (None,) * 4])]
    data_dir = write_tables(tmp_path, labelled_reviews=rows)

    labels = as_tuples(queries.learn_sentiment_classifier(spark, data_dir))
    assert Counter(row[1] for row in labels) == {"test": 20, "unlabelled": 1}
    assert [row[3] for row in labels] == pytest.approx([1 / 3] * 21)
    ratings = as_tuples(queries.impute_missing_ratings(spark, data_dir))
    assert Counter(row[1:] for row in ratings) == {
        ("test", 10.0, 5.0, 10.0): 10,
        ("test", 0.0, 5.0, 0.0): 10,
        ("missing", None, 5.0, 5.0): 1,
    }


@pytest.mark.parametrize(
    ("task", "cutoff"),
    [(AUDIENCE_TASK, "2023-03-15"), (LATER_RATING_TASK, "2023-03-08")],
)
def test_film_models_exclude_post_cutoff_and_undated_reviews(spark, task, cutoff):
    times = {"plain": [], "later": [f"{cutoff} 00:01", None], "on the cutoff": [cutoff]}
    events = [
        (title, time)
        for title, extra in times.items()
        for time in ["2023-03-02", *extra]
    ]
    reviews = [
        (n, title, "", "9", time, "긍정적") for n, (title, time) in enumerate(events)
    ]
    catalog = [
        (n, title, "20230301", None, None, None, n) for n, title in enumerate(times)
    ]
    examples_df = task.examples(
        create_df(spark, "labelled_reviews", reviews),
        create_df(spark, "film_catalog", catalog),
    )
    features = {row[0]: row["features"] for row in examples_df.collect()}
    baseline, later, at_cutoff = (
        features[key] for key in (range(3) if 0 in features else times)
    )
    assert later == baseline != at_cutoff


def test_predicts_audience_for_every_dated_film(spark, odd_dir):
    def assign_split(release, audience):
        if audience is None or audience < 0:
            return "unknown"
        return "train" if release < date(2023, 5, 1) else "test"

    catalog = as_tuples(run_plain_sql("dated_catalog", odd_dir))
    actual = as_tuples(queries.predict_three_week_audience(spark, odd_dir))
    expected = [
        (row[0], assign_split(row[2], row[6]), row[6]) for row in catalog if row[2]
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row[3] < math.inf for row in actual)


def test_forecasts_rating_for_every_film_rated_by_first_week(spark, odd_dir, reviews):
    ratings, expected = defaultdict(list), []
    for review in reviews:
        if None not in (review["review_time"], review["rating"]):
            ratings[review["movie_title"]].append(
                (review["review_time"], review["rating"])
            )
    for title, _, release, released_at, *_ in as_tuples(
        run_plain_sql("lead_entries", odd_dir)
    ):
        later = [
            rating
            for ts, rating in ratings[title]
            if ts > released_at + timedelta(weeks=1)
        ]
        if len(later) < len(ratings[title]):
            split = "train" if release < date(2023, 5, 1) else "test"
            has_label = len(later) >= 3
            expected.append(
                (title, split, np.mean(later))
                if has_label
                else (title, "unknown", None)
            )

    actual = as_tuples(queries.forecast_post_release_rating(spark, odd_dir))
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row[3] <= 10 for row in actual)


def test_topics_recover_synthetic_genres(spark, planted_dir):
    shares = defaultdict(dict)
    for title, period, _, top_words, share in as_tuples(
        queries.discover_review_topics(spark, planted_dir)
    ):
        shares[title, period][top_words] = (
            shares[title, period].get(top_words, 0) + share
        )
    assert {period for _, period in shares} == {"before", "after"}
    assert all(sum(dist.values()) == pytest.approx(1) for dist in shares.values())
    matches_genre = [
        any(
            word[0] == "abcdef"[int(title[0])]
            for word in max(dist, key=dist.get).split()
        )
        for (title, _), dist in shares.items()
    ]
    assert np.mean(matches_genre) > 0.9


def test_finds_rare_topic_in_large_vocabulary(spark, tmp_path):
    rng = Random(7)
    suffixes = ["".join(pair) for pair in product("abcdefghijklmnopqrstuvwx", repeat=2)]
    topics = {
        "a": (suffixes, 30, 400),
        "b": (suffixes, 30, 400),
        "r": (suffixes[:150], 6, 100),
    }
    catalog, rows = [], []
    for topic, (topic_suffixes, num_films, num_words) in topics.items():
        for film in range(num_films):
            catalog.append((len(catalog), f"{topic}{film}", "20230301", *[None] * 4))
            text = " ".join(
                topic + suffix for suffix in rng.sample(topic_suffixes, num_words)
            )
            rows += [
                (f"{topic}{film}", text, None, f"2023-0{month}-01", None)
                for month in (2, 4)
            ]
    catalog.append((-1, "once", "20230301", *[None] * 4))
    rows += [
        ("once", "unique", None, "2023-02-01", None),
        ("once", "!", None, "2023-04-01", None),
    ]
    reviews = [(n, *row) for n, row in enumerate(rows)]
    data_dir = write_tables(tmp_path, film_catalog=catalog, labelled_reviews=reviews)

    distributions = queries.discover_review_topics(spark, data_dir).toPandas()
    period_shares = distributions.groupby(["movie_title", "period"]).share
    assert list(period_shares.sum()) == pytest.approx([1] * (2 * 66 + 1))
    dominant_topics = distributions.loc[period_shares.idxmax()]
    rare_top_words = dominant_topics[
        dominant_topics.movie_title.str.startswith("r")
    ].top_words
    assert all(
        word.startswith("r") for words in rare_top_words for word in words.split()
    )


@pytest.mark.parametrize("lengths", [[3], [1, 2, 5, 40, 300] * 8 + [30_000]])
def test_batched_lda_matches_spark_ml(spark, lengths):
    rng = Random(8)
    rows = [(n, rng.choices(range(5 * size), k=size)) for n, size in enumerate(lengths)]
    hashing_tf = HashingTF(inputCol="uses", outputCol="features", numFeatures=2**14)
    hashed_df = hashing_tf.transform(
        create_df(spark, "n int, uses array<int>", rows)
    ).drop("uses")
    documents_df = materialize(hashed_df.repartition(3))
    model = LDA(
        k=3,
        maxIter=6,
        subsamplingRate=1.0,
        learningOffset=2.0,
        learningDecay=0.1,
        topicConcentration=0.5,
        optimizeDocConcentration=False,
        seed=5,
    ).fit(documents_df)

    learning_params = {"learning_offset": 2.0, "learning_decay": 0.1}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        matrix = fit_topics(
            documents_df, 3, 6, **learning_params, topic_concentration=0.5, seed=5
        )
        actual = dict(with_topic_distribution(documents_df, matrix).collect())
    np.testing.assert_allclose(matrix, model.topicsMatrix().toArray(), rtol=1e-7)
    expected = model.transform(documents_df)["n", "topicDistribution"].collect()
    assert actual == {n: pytest.approx(list(dist), abs=1e-9) for n, dist in expected}


def test_topic_discovery_uses_arrow_batches(spark, planted_dir, monkeypatch):
    max_iters, original_fit = [], LDA._fit

    def spy_fit(self, documents_df):
        max_iters.append(self.getMaxIter())
        return original_fit(self, documents_df)

    monkeypatch.setattr(LDA, "_fit", spy_fit)
    assert "MapInArrow" in get_physical_plan(
        queries.discover_review_topics(spark, planted_dir)
    )
    assert not any(max_iters)


def test_learned_particles_enable_lexicon_matching_by_stem(spark, tmp_path):
    stems = "영화 배우 음악 감독 장면 이야기 마지막".split()
    particles = ["는", "가", "에서"]
    texts = [
        " ".join(stem + particle for particle in ["", *particles]) for stem in stems
    ]
    texts += ["최고에서", "전문가", "good 가", "", None]
    rows = [
        (n, "가", text, None, None, datetime(2023, 3, 1))
        for n, text in enumerate(texts)
    ]
    data_dir = write_tables(
        tmp_path, raw_reviews=rows, sentiment_lexicon=[("최고", "valence", 3.0)]
    )

    expected = [
        (s + (p or ""), s, p, 1, None, None) for s in stems for p in [None, *particles]
    ]
    expected += [
        ("최고에서", "최고", "에서", 1, "valence", 3.0),
        ("전문가", "전문가", None, 1, None, None),
    ]
    expected += [("가", "가", None, 1, None, None)]
    assert_same_rows(segment_morphemes(spark, data_dir), expected)
    labels = dict(
        as_tuples(
            label_reviews_by_stem(spark, data_dir)["review_contents", "sentiment"]
        )
    )
    assert labels == dict.fromkeys(texts, "중립적") | {"최고에서": "긍정적"}

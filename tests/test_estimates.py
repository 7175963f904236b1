"""Check that approximate queries stay within their error bounds relative to exact results."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pytest

from cupel.analytics import comments, rating_model
from cupel.plans import insights, quality, sql, steps, storage
from tests.comparison import collect_rows, run_sql
from tests.rows import bronze, make_silver_row, make_bronze_row, silver

PERSON_ROWS_SQL = """
    SELECT * FROM (
        SELECT 'bronze' AS zone, cpf, app, odate FROM bronze_reviews
        UNION ALL SELECT 'silver', cpf, app, odate FROM silver_reviews)
    WHERE cpf IS NOT NULL"""


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(statement: str, tables_dir: str) -> list[dict]:
    return run_sql(statement, tables_dir).to_pylist()


def group_rows_by(rows: list[dict], key: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def assert_balanced_buckets(rows: list[dict]) -> None:
    bucket_sizes = Counter(row["bucket"] for row in rows)
    assert set(bucket_sizes) <= set(range(10))
    assert all(
        abs(bucket_sizes[b] - len(rows) / 10) <= 2 * math.sqrt(len(rows))
        for b in range(10)
    )


def test_salt_buckets_are_balanced_per_person(spark, tables):
    rows = collect_rows(insights.spread_person_rows(spark, tables))
    bronze_rows = run_reference_sql(
        "FROM bronze_reviews WHERE cpf IS NOT NULL AND id IS NOT NULL", tables
    )
    expected_counts = Counter((row["cpf"], row["id"]) for row in bronze_rows)
    assert {
        (row["cpf"], row["id"]): row["row_count"] for row in rows
    } == expected_counts
    for group in (rows, *group_rows_by(rows, "cpf").values()):
        assert_balanced_buckets(group)


def test_duplicate_reviews_get_same_salt_bucket(spark, tables):
    salted_df = steps.salt_bucket(spark, tables)
    assert salted_df.count() == len(
        run_reference_sql("SELECT id FROM bronze_reviews", tables)
    )
    reviews = collect_rows(salted_df.drop("cpf").distinct())
    assert len(reviews) == len(
        run_reference_sql("SELECT DISTINCT odate, id FROM bronze_reviews", tables)
    )
    assert_balanced_buckets(reviews)


def test_approx_distinct_persons_is_within_five_percent(spark, tables):
    rows_by_app = group_rows_by(run_reference_sql(PERSON_ROWS_SQL, tables), "app")
    estimates = collect_rows(insights.approx_distinct_persons(spark, tables))
    assert len(estimates) == sum(
        len(group_rows_by(rows, "odate")) for rows in rows_by_app.values()
    )
    for estimate in estimates:
        cumulative_rows = [
            row
            for row in rows_by_app[estimate["app"]]
            if row["odate"] <= estimate["odate"]
        ]
        daily_rows = [
            row for row in cumulative_rows if row["odate"] == estimate["odate"]
        ]
        assert estimate["row_count"] == len(daily_rows)
        for column, rows in (
            ("persons_day", daily_rows),
            ("persons_to_date", cumulative_rows),
        ):
            assert estimate[column] == pytest.approx(
                len(group_rows_by(rows, "cpf")), rel=0.05, abs=2
            )


def test_lag_quantiles_are_within_rank_error_bound(spark, tables):
    rows_by_app = group_rows_by(
        run_reference_sql(
            f"FROM ({quality.LAGS_SQL}) WHERE lag >= 0 ORDER BY lag", tables
        ),
        "app",
    )
    estimates = collect_rows(quality.approx_lag_quantiles(spark, tables))
    assert len(estimates) == 4 * len(rows_by_app)
    for estimate in estimates:
        lags = [row["lag"] for row in rows_by_app[estimate["app"]]]
        estimated_lag = estimate["lag_seconds"]
        ranks = range(
            bisect_left(lags, estimated_lag) + 1, bisect_right(lags, estimated_lag) + 1
        )
        target_rank = len(lags) * estimate["percentile"] / 100
        assert estimate["row_count"] == len(lags)
        assert min(abs(rank - target_rank) for rank in ranks) <= 0.002 * len(lags) + 1


def test_heavy_hitters_include_all_frequent_persons_and_exclude_rare_ones(
    spark, tables
):
    exact_counts = Counter(
        row["cpf"] for row in run_reference_sql(PERSON_ROWS_SQL, tables)
    )
    total = exact_counts.total()
    heavy_hitters = collect_rows(insights.heavy_hitter_persons(spark, tables))
    frequent_cpfs = {cpf for cpf, rows in exact_counts.items() if rows >= 0.002 * total}
    assert frequent_cpfs <= {row["cpf"] for row in heavy_hitters}
    for row in heavy_hitters:
        assert row["total_rows"] == total
        assert exact_counts[row["cpf"]] >= 0.001 * total
        assert abs(row["estimated_rows"] - exact_counts[row["cpf"]]) <= 0.001 * total


def test_sample_selects_ten_percent_of_persons_with_all_their_rows(spark, tables):
    rows_by_cpf = group_rows_by(run_reference_sql(PERSON_ROWS_SQL, tables), "cpf")
    sampled_persons = collect_rows(storage.sample_persons_for_pre(spark, tables))
    assert abs(len(sampled_persons) - len(rows_by_cpf) / 10) <= 1.5 * math.sqrt(
        len(rows_by_cpf)
    )
    for person in sampled_persons:
        zone_counts = Counter(row["zone"] for row in rows_by_cpf[person["cpf"]])
        assert (person["bronze_rows"], person["silver_rows"]) == (
            zone_counts["bronze"],
            zone_counts["silver"],
        )


def terms(row: dict) -> set[str]:
    return set(re.findall("[A-Z]{4,}", row["comment"]))


def scatter(rows: list[dict]) -> float:
    """Return the sum of squared distances from the rows' unit term vectors to their centroid."""
    vector_sum = Counter()
    for row in rows:
        vector_sum.update(dict.fromkeys(terms(row), len(terms(row)) ** -0.5))
    return len(rows) - sum(weight**2 for weight in vector_sum.values()) / len(rows)


def test_topics_are_cohesive_balanced_and_labeled_by_top_terms(spark, tables):
    rows = collect_rows(insights.comment_topics(spark, tables))
    rows_with_terms = filter(
        terms, run_reference_sql("SELECT comment FROM silver_reviews", tables)
    )
    assert {r["comment"]: r["row_count"] for r in rows} == Counter(
        r["comment"] for r in rows_with_terms
    )
    topics = group_rows_by(rows, "topic")
    assert set(topics) <= set(range(8))
    assert sum(map(scatter, topics.values())) <= 0.93 * scatter(rows)
    for topic_rows in topics.values():
        assert len(topic_rows) <= 0.6 * len(rows)
        term_counts = Counter(term for row in topic_rows for term in terms(row))
        top_terms = sorted(term_counts, key=lambda term: (-term_counts[term], term))[:5]
        assert all(row["topic_terms"] == top_terms for row in topic_rows)


def test_logs_warning_when_topics_exceed_quality_bound(spark, caplog):
    texts = [f"TRAVA {i}" for i in range(9)] + ["LENTO"]
    silver_df = silver(spark, *(make_silver_row(comment=text) for text in texts))
    assert comments.comment_topics(silver_df, seeds=range(2)).count() == 10
    assert "1.50 times a bound" in caplog.text


def test_comments_without_terms_have_no_topic(spark):
    assert comments.comment_topics(
        silver(spark, make_silver_row(comment="OK"))
    ).isEmpty()


def test_rating_model_beats_mean_baseline_on_unseen_reviews(spark, medium_tables):
    rating_expr = sql.parse_double("rating")
    training_rows = run_reference_sql(
        f"SELECT id, {rating_expr} AS stars FROM silver_reviews", medium_tables
    )
    mean_rating = mean(
        row["stars"] for row in training_rows if 1 <= (row["stars"] or 0) <= 5
    )
    training_ids = {row["id"] for row in training_rows}
    rows = collect_rows(insights.predict_rating_from_comment(spark, medium_tables))
    unseen_rows = [
        row
        for row in rows
        if row["id"] not in training_ids and 1 <= (row["rating"] or 0) <= 5
    ]
    model_mae = mean(
        abs(row["rating"] - row["predicted_rating"]) for row in unseen_rows
    )
    assert model_mae <= 0.85 * mean(
        abs(row["rating"] - mean_rating) for row in unseen_rows
    )
    assert all(1 <= row["predicted_rating"] <= 5 for row in rows)


def test_predictions_ignore_case_and_accents_and_handle_unknown_words(spark, tmp_path):
    history_df = silver(
        spark,
        *[make_silver_row()] * 4,
        *[make_silver_row(rating="1", comment="PESSIMO")] * 3,
    )
    rating_model.train_rating_model(history_df, str(tmp_path / "model"))
    texts = ["Péssimo!", "pessimo", "ótimo", "", "😡 unheard"]
    incoming_df = bronze(
        spark,
        *(make_bronze_row(id="new", comment=text, rating=1.0) for text in texts),
        make_bronze_row(),
    )
    predictions_df = rating_model.predict_ratings(incoming_df, str(tmp_path / "model"))
    ratings = [row["predicted_rating"] for row in collect_rows(predictions_df)]
    assert ratings[:3] == [1, 1, 5]
    assert all(1 <= value <= 5 for value in ratings)
    metrics = rating_model.report_rating_error(predictions_df, history_df)
    expected = {
        "reviews": 5,
        "model_error": mean(ratings[:5]) - 1,
        "baseline_error": 23 / 7 - 1,
    }
    assert metrics == pytest.approx(expected)

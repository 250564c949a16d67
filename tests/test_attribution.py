"""The published feedback table and the reports over it, against plain SQL and small made-up tables."""

import os

import pytest

from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import data_root
from tracelink.plans import attribution, comments

ROWS = "endpoint string, model_version string, latency_ms int, feedback_score_1 double"
NAN, INF = float("nan"), float("inf")
# Made up: ties, versions with one rating or equal ones, missing names, scores that are no numbers.
RATINGS = [
    ("a", "1", 10, 1.0), ("a", "1", 10, 2.0), ("a", "1", 30, 5.0), ("a", "2", 40, 4.0), ("a", "2", 40, 4.0), ("a", "3", None, 3.0),
    ("b", "1", 5, 2.0), ("b", "1", 5, 2.0), ("b", "2", 7, 2.0), ("b", "2", 9, 2.0), ("c", "1", 1, 0.1), ("c", "1", 1, 0.1),
    ("c", "1", 1, 0.7), ("d", "1", 3, 4.0), (None, "1", 3, 4.0), ("a", None, 3, 4.0), ("a", "1", 3, NAN), ("a", "2", 3, INF), ("a", "2", 3, None),
]


def check(got, sql, con):
    cols, rows = spark_rows(got)
    assert sorted(rows, key=str) == sorted(duck_rows(con, sql, cols), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_table_and_reports_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir)
    published = attribution.attributed_feedback(spark, data_dir)
    check(published, attribution.ATTRIBUTED_FEEDBACK_SQL, con)
    con.execute(f"CREATE VIEW attributed AS {attribution.ATTRIBUTED_FEEDBACK_SQL}")
    check(attribution.compare_versions(published), attribution.RELEASE_REGRESSIONS_SQL, con)
    check(attribution.compare_latencies(published), attribution.SLOW_ANSWER_RATINGS_SQL, con)
    check(comments.complaint_terms(spark, data_dir), comments.COMPLAINT_TERMS_SQL, con)


@pytest.mark.parametrize("rows", [RATINGS, []])
def test_reports_on_small_tables(spark, rows, tmp_path):
    ratings = spark.createDataFrame(rows, ROWS)
    ratings.write.parquet(str(tmp_path / "ratings"))
    con = duck(str(tmp_path))
    con.execute(f"CREATE VIEW attributed AS SELECT * FROM read_parquet('{tmp_path}/ratings/*.parquet')")
    check(attribution.compare_versions(ratings), attribution.RELEASE_REGRESSIONS_SQL, con)
    check(attribution.compare_latencies(ratings), attribution.SLOW_ANSWER_RATINGS_SQL, con)


def test_complaint_words(spark):
    rows = [  # made-up comments
        ("x", False, None, "Too SLOW, slow!", None),
        ("x", None, 2.0, None, "slow léger é"),
        ("x", True, 1.0, "slow but fine", ""),
        ("x", None, NAN, "slow", None),
        ("x", None, None, "slow", None),
        (None, False, None, "wrong", None),
        ("x", False, None, "12 !", None),
    ]
    names = "pims string, feedback_boolean boolean, feedback_score_1 double, feedback_comment_1 string, feedback_comment_2 string"
    got = comments.words_of_complaints(spark.createDataFrame(rows, names)).collect()
    assert {(r.pims, r.word, r.complaints, r.others) for r in got} == {
        ("x", "too", 1, 0), ("x", "slow", 2, 1), ("x", "léger", 1, 0), ("x", "é", 1, 0), (None, "wrong", 1, 0),
    }

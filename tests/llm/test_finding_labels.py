"""Labels of reviewed findings, and the secret scan trained on them. All credentials and reviews here are made up."""

from __future__ import annotations

import os
from datetime import datetime

import duckdb
import pytest
from corpus import frame
from pyspark.sql import functions as F

from ordersync.llm.finding_labels import SECRET_FINDINGS_LABELS, finding_labels, reviewed_finding_labels
from ordersync.llm.secret_scan import document_secrets, find_secrets, judge_candidates, labelled_by_people, reviewed_findings, train_secret_forest

LOOKALIKES = {
    "fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8 today": None,
    "md5 5d41402abc4b2a76b9719d911017c592 of the file": None,
    "Your password: must contain 8 characters": None,
    "see /usr/lib/x86_64-linux-gnu/libssl3.so for more": None,
    "api_key = os.environ.api_key": None,
    "password: changeme": None,
    "paid with 4111111111111111 then": None,
    'token = "5d41402abc4b2a76b9719d911017c59200112233"': "5d41402abc4b2a76b9719d911017c59200112233",
    "password: Tr0ub4dor&3": "Tr0ub4dor&3",
    "DB_PASSWORD='s3cr3t-Xy9!'": "s3cr3t-Xy9!",
}


def tables(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_labels_match_sql(spark, scale):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW secret_reviews AS SELECT * FROM '{tables(scale)}/secret_reviews.parquet'")
    got = [tuple(r) for r in reviewed_finding_labels(spark, tables(scale)).collect()]
    assert len(got) == len(set(got)) and set(got) == set(con.execute(SECRET_FINDINGS_LABELS).fetchall())


def test_the_latest_decided_reviews_count(spark):
    day = lambda d: datetime(2025, 1, d)
    reviews = [("a", True, day(1)), ("a", False, day(2)), ("a", None, day(3)), ("b", True, day(1)), ("b", False, day(1)), ("c", True, None),
               ("c", False, day(1)), ("d", True, None), ("d", False, None), ("e", True, None), ("e", True, None), ("f", None, day(1)), (None, False, day(1)), ("", True, day(1))]
    rows = spark.createDataFrame([(None, v, "x", s, t, 0) for v, s, t in reviews], "text_before string, value string, text_after string, is_secret boolean, reviewed_at timestamp, yes int")
    assert {(r.value, r.is_secret) for r in finding_labels(rows).collect()} == {("a", False), ("c", False), ("e", True), (None, False), ("", True)}
    assert finding_labels(rows.limit(0)).count() == 0


def test_a_forest_of_reviews_judges_unseen_findings(spark):
    labelled = reviewed_findings(spark, tables("sf0.1"))
    held = F.pmod(F.xxhash64("value"), F.lit(4)) == 0
    judged = judge_candidates(labelled.where(held).withColumns({"doc_id": F.col("label"), "start": F.lit(0)}), train_secret_forest(labelled.where(~held)))
    n = {(r.doc_id, r.secret): r["count"] for r in judged.groupBy("doc_id", "secret").count().collect()}
    # Reviewers err in about one of twenty cases, so no forest can agree with all of them.
    assert n[1, True] / (n[1, True] + n[0, True]) > 0.9 and n[1, True] / (n[1, True] + n[1, False]) > 0.88

    found = find_secrets(frame(spark, list(LOOKALIKES)), labelled).where("secret").collect()
    assert {r.doc_id: r.value for r in found} == {k: v for k, v in enumerate(LOOKALIKES.values(), 1) if v}


def test_folders_without_reviews_are_judged_by_format(spark, scratch):
    frame(spark, ['token = "5d41402abc4b2a76b9719d911017c592"']).write.parquet(f"{scratch}/documents.parquet")
    assert reviewed_findings(spark, scratch) is None
    assert [(r.doc_id, r.secret) for r in document_secrets(spark, scratch).collect()] == [(1, True)]
    assert labelled_by_people(spark.createDataFrame([(None, "", "x", True), ("a", None, None, True)], "text_before string, value string, text_after string, is_secret boolean")).count() == 0

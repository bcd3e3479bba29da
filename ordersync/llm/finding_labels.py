"""One label for each secret finding that people have reviewed, to train the secret scan on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The labels in DuckDB SQL, over the reviews registered as secret_reviews.
SECRET_FINDINGS_LABELS = """SELECT text_before, value, text_after, bool_or(is_secret) AS is_secret FROM (
  SELECT *, rank() OVER (PARTITION BY text_before, value, text_after ORDER BY reviewed_at DESC NULLS LAST) AS age
  FROM secret_reviews WHERE is_secret IS NOT NULL)
WHERE age = 1 GROUP BY text_before, value, text_after HAVING count(DISTINCT is_secret) = 1"""


def finding_labels(reviews: DataFrame) -> DataFrame:
    """text_before, value, text_after and is_secret of every finding whose latest reviews agree.

    A finding is a value between its exact texts; null texts are equal to each other, not to empty ones. Undecided
    reviews (null is_secret) don't count, and a review without a time is older than any with one. If the latest decided
    reviews contradict each other, the finding has no label. Repeated rows change nothing, an empty
    table gives none, and other columns aren't read.

    Only times and counts are aggregated, so a finding reviewed very often is reduced before the shuffle.
    """
    verdict, at = F.col("is_secret"), F.col("reviewed_at")
    said = reviews.where(verdict.isNotNull()).groupBy("text_before", "value", "text_after").agg(
        F.count_if(verdict).alias("yes"), F.max(F.when(verdict, at)).alias("yes_at"),
        F.count_if(~verdict).alias("no"), F.max(F.when(~verdict, at)).alias("no_at"),
    )
    later = lambda one, other: F.col(one).isNotNull() & (F.col(other).isNull() | (F.col(one) > F.col(other)))
    label = F.when((F.col("no") == 0) | ((F.col("yes") > 0) & later("yes_at", "no_at")), True).when(
        (F.col("yes") == 0) | later("no_at", "yes_at"), False
    )
    return said.select("text_before", "value", "text_after", label.alias("is_secret")).where("is_secret IS NOT NULL")


def reviewed_finding_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The labels of all reviewed findings of a folder of tables."""
    return finding_labels(spark.read.parquet(f"{tables}/secret_reviews.parquet"))

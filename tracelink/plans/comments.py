"""What users write in their comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.operators.intake import one_per_payload
from tracelink.sources.tables import TableSet

WORD = r"\p{L}[\p{L}\p{M}]*"


def words_of_complaints(feedback: DataFrame) -> DataFrame:
    """Words of complaints per product label, with how much likelier they are there than in other comments.

    A complaint is a thumbs-down or, without a thumb, a first score of at most
    2. The log odds ratio counts half a row more on every side, so it stays
    finite for words that only complaints have.
    """
    score, thumb = F.col("feedback_score_1"), F.col("feedback_boolean")
    complaint = F.coalesce(~thumb, F.when(~F.isnan(score), score <= 2)).alias("complaint")
    text = F.concat_ws(" ", "feedback_comment_1", "feedback_comment_2")
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)
    rows = feedback.select("pims", complaint, F.array_distinct(words).alias("words")).where("complaint IS NOT NULL AND size(words) > 0")
    counts = [F.count_if("complaint").alias("complaints"), F.count_if(~F.col("complaint")).alias("others")]
    totals = rows.groupBy(F.col("pims").alias("label")).agg(*[c.alias(f"all_{n}") for c, n in zip(counts, ("complaints", "others"))])
    found = rows.select("pims", "complaint", F.explode("words").alias("word")).groupBy("pims", "word").agg(*counts)

    def log_odds(part: str):
        return F.log((F.col(part) + 0.5) / (F.col(f"all_{part}") - F.col(part) + 0.5))

    return found.where("complaints > 0").join(totals, F.col("pims").eqNullSafe(F.col("label"))).select(
        "pims", "word", "complaints", "others", (log_odds("complaints") - log_odds("others")).alias("log_odds")
    )


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that set complaints apart from other comments, each stored payload counted once."""
    return words_of_complaints(one_per_payload(TableSet(spark, data_dir).feedback()))


COMPLAINT_TERMS_SQL = r"""
WITH f AS (
  SELECT * FROM feedback QUALIFY row_number() OVER (PARTITION BY payload_hash
    ORDER BY link_mode IS NOT DISTINCT FROM 'no_match', ingested_at NULLS FIRST, feedback_id NULLS FIRST) = 1
), r AS (
  SELECT pims, coalesce(NOT feedback_boolean, CASE WHEN NOT isnan(feedback_score_1) THEN feedback_score_1 <= 2 END) AS bad,
    list_distinct(list_transform(regexp_extract_all(concat_ws(' ', feedback_comment_1, feedback_comment_2), '\p{L}[\p{L}\p{M}]*'),
      lambda w: lower(w))) AS words
  FROM f
), k AS (SELECT * FROM r WHERE bad IS NOT NULL AND len(words) > 0),
t AS (SELECT pims, count(*) FILTER (WHERE bad) AS na, count(*) FILTER (WHERE NOT bad) AS nb FROM k GROUP BY pims),
w AS (
  SELECT pims, word, count(*) FILTER (WHERE bad) AS a, count(*) FILTER (WHERE NOT bad) AS b
  FROM (SELECT pims, bad, unnest(words) AS word FROM k) GROUP BY pims, word
)
SELECT w.pims, word, a AS complaints, b AS others,
  ln((a + 0.5) / (na - a + 0.5)) - ln((b + 0.5) / (nb - b + 0.5)) AS log_odds
FROM w JOIN t ON w.pims IS NOT DISTINCT FROM t.pims WHERE a > 0
"""

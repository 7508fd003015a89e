"""Evaluation reports of baseline survival predictors on the registry.

The baselines are the classic ones for this data: predict survival exactly
for passengers recorded as female, and rank passengers by fare. They give
the metric jobs real inputs and set the bar a trained model must clear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import evaluation as ev
from quarry.plans.registry import REGISTRY_TRAINING_ROWS_SQL, passengers, training_rows

LABEL = "survived"
MAX_CURVE_POINTS = 60
TARGET_STEPS = 20


def sex_baseline(df: DataFrame) -> DataFrame:
    """Adds ``predicted``: 1 exactly where sex is 'female'."""
    return df.withColumn("predicted", F.coalesce((F.col("sex") == F.lit("female")).cast("int"), F.lit(0)))


def _baseline_rows(spark: SparkSession, base: str) -> DataFrame:
    return sex_baseline(training_rows(passengers(spark, base).select(
        "passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch",
        "ticket", "fare", "cabin", "embarked")))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return ev.confusion_matrix(_baseline_rows(spark, base), LABEL, "predicted")


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    return ev.classification_metrics(_baseline_rows(spark, base), LABEL, "predicted")


def operating_point(spark: SparkSession, base: str) -> DataFrame:
    return ev.operating_point(_baseline_rows(spark, base), LABEL, "predicted")


def roc_curve_points(spark: SparkSession, base: str) -> DataFrame:
    """ROC curve of fare as a survival score."""
    return ev.roc_curve(training_rows(passengers(spark, base)), LABEL, "fare")


def thin_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    curve = roc_curve_points(spark, base)
    return ev.thin_curve(curve, MAX_CURVE_POINTS).select("idx", "fpr", "tpr")


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return ev.roc_auc(training_rows(passengers(spark, base)), LABEL, "fare")


def fpr_targets(spark: SparkSession, steps: int = TARGET_STEPS) -> DataFrame:
    """Evenly spaced target rates i / steps for i = 0..steps."""
    return spark.range(steps + 1).select((F.col("id") / F.lit(float(steps))).alias("target"))


def nearest_roc_points(spark: SparkSession, base: str) -> DataFrame:
    return ev.nearest_points(thin_roc_curve(spark, base), fpr_targets(spark))


_BASE = f"WITH t AS ({REGISTRY_TRAINING_ROWS_SQL}), b AS (SELECT survived, CAST(sex = 'female' AS INT) AS p FROM t)"
_COUNTS = (_BASE + ", c AS (SELECT count(*) FILTER (WHERE survived = 0 AND p = 0) AS tn, "
           "count(*) FILTER (WHERE survived = 0 AND p = 1) AS fp, count(*) FILTER (WHERE survived = 1 AND p = 0) AS fn, "
           "count(*) FILTER (WHERE survived = 1 AND p = 1) AS tp FROM b)")

CONFUSION_MATRIX_SQL = _COUNTS + """
SELECT a AS actual, p AS predicted, n AS count, n / (tn + fp + fn + tp) AS share FROM c,
(VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(a, p),
LATERAL (SELECT CASE WHEN a = 0 AND p = 0 THEN tn WHEN a = 0 THEN fp WHEN p = 0 THEN fn ELSE tp END AS n)
"""

CLASSIFICATION_METRICS_SQL = _COUNTS + """
SELECT coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, tn, fp, fn, tp FROM c
"""

OPERATING_POINT_SQL = _COUNTS + "SELECT fp / nullif(fp + tn, 0) AS fpr, tp / nullif(tp + fn, 0) AS tpr FROM c"

_CURVE = f"""
WITH t AS ({REGISTRY_TRAINING_ROWS_SQL}),
s AS (SELECT fare AS score, count(*) FILTER (WHERE survived = 0) AS neg, count(*) FILTER (WHERE survived = 1) AS pos
      FROM t WHERE fare IS NOT NULL GROUP BY fare),
tot AS (SELECT sum(neg) AS negatives, sum(pos) AS positives, count(*) AS n FROM s),
c AS (SELECT score, sum(neg) OVER (ORDER BY score DESC) AS fp, sum(pos) OVER (ORDER BY score DESC) AS tp,
             row_number() OVER (ORDER BY score DESC) AS i FROM s),
k AS (SELECT *, lag(fp) OVER (ORDER BY i) AS fp0, lead(fp) OVER (ORDER BY i) AS fp1,
             lag(tp) OVER (ORDER BY i) AS tp0, lead(tp) OVER (ORDER BY i) AS tp1 FROM c),
kept AS (SELECT score AS threshold, fp, tp FROM k, tot
         WHERE i = 1 OR i = tot.n OR fp0 - 2 * fp + fp1 <> 0 OR tp0 - 2 * tp + tp1 <> 0
         UNION ALL SELECT NULL, 0, 0),
curve AS (SELECT CAST(row_number() OVER (ORDER BY threshold DESC NULLS FIRST) - 1 AS INT) AS idx, threshold,
                 CAST(fp AS BIGINT) AS fp, CAST(tp AS BIGINT) AS tp, fp / negatives AS fpr, tp / positives AS tpr
          FROM kept, tot WHERE negatives > 0 AND positives > 0)
"""

ROC_CURVE_POINTS_SQL = _CURVE + "SELECT * FROM curve"

_THIN = _CURVE + """,
cn AS (SELECT count(*) AS n, least(60, count(*)) AS m FROM curve),
picks AS (SELECT DISTINCT CASE WHEN m <= 1 THEN 0 ELSE CAST(floor(i * (n - 1) / (m - 1)) AS INT) END AS idx
          FROM cn, range(0, 60) r(i) WHERE i < m),
thin AS (SELECT idx, fpr, tpr FROM curve WHERE idx IN (SELECT idx FROM picks))
"""

THIN_ROC_CURVE_SQL = _THIN + "SELECT * FROM thin"

NEAREST_ROC_POINTS_SQL = _THIN + """
SELECT target, arg_min(idx, (abs(fpr - target), idx)) AS idx, arg_min(fpr, (abs(fpr - target), idx)) AS fpr,
       arg_min(tpr, (abs(fpr - target), idx)) AS tpr
FROM (SELECT i / 20 AS target FROM range(0, 21) r(i)), thin GROUP BY target
"""

ROC_AUC_SQL = f"""
WITH t AS ({REGISTRY_TRAINING_ROWS_SQL}),
p AS (SELECT fare FROM t WHERE survived = 1 AND fare IS NOT NULL),
n AS (SELECT fare FROM t WHERE survived = 0 AND fare IS NOT NULL),
w AS (SELECT sum(CASE WHEN p.fare > n.fare THEN 1.0 WHEN p.fare = n.fare THEN 0.5 ELSE 0 END) AS wins FROM p, n)
SELECT CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0
            THEN wins / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS auc,
       (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives FROM w
"""

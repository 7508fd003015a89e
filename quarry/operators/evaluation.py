"""Binary classification metrics, ROC curves and AUC as aggregates.

Everything reduces first to one row (the four confusion counts) or to one
row per distinct score, so the row-level data is only scanned and
partially aggregated. Curve-wide running sums use the range-partitioned
helpers of ``quarry.operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import with_position, with_running_sums


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def confusion_counts(df: DataFrame, label: str, pred: str) -> DataFrame:
    """One row: tn, fp, fn, tp of ``pred`` against ``label`` (1 is positive)."""
    y, p = F.col(label), F.col(pred)
    return df.agg(
        F.count_if((y == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"))


def confusion_matrix(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Four rows (actual, predicted, count, share), empty cells included."""
    c = confusion_counts(df, label, pred)
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    cells = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).alias("count"))
        for a, p, n in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]])
    out = c.select(total.alias("_total"), F.inline(cells))
    return out.select("actual", "predicted", "count", _ratio(F.col("count"), F.col("_total")).alias("share"))


def metrics_from_counts(c: DataFrame) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 from confusion counts.

    A zero denominator gives 0, never null.
    """
    tn, fp, fn, tp = (F.col(n) for n in ("tn", "fp", "fn", "tp"))
    zero = F.lit(0.0)
    return c.select(
        F.coalesce(_ratio(tp + tn, tp + tn + fp + fn), zero).alias("accuracy"),
        F.coalesce(_ratio(tp, tp + fp), zero).alias("precision"),
        F.coalesce(_ratio(tp, tp + fn), zero).alias("recall"),
        F.coalesce(_ratio(2 * tp, 2 * tp + fp + fn), zero).alias("f1"),
        "tn", "fp", "fn", "tp")


def classification_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    return metrics_from_counts(confusion_counts(df, label, pred))


def operating_point(df: DataFrame, label: str, pred: str) -> DataFrame:
    """The decision threshold on the ROC plane; a zero denominator gives null."""
    c = confusion_counts(df, label, pred)
    return c.select(_ratio(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"),
                    _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("tpr"))


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """Negatives and positives per distinct non-null score (map-side combined)."""
    y = F.col(label)
    return (df.where(F.col(score).isNotNull() & y.isNotNull())
            .groupBy(F.col(score).alias("score"))
            .agg(F.count_if(y == 0).cast("long").alias("neg"), F.count_if(y == 1).cast("long").alias("pos")))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC points (idx, threshold, fp, tp, fpr, tpr) with redundant points dropped.

    Distinct scores are taken in descending order with cumulative negatives
    (fp) and positives (tp). The first and last points are kept, and every
    inner point where the second difference of fp or tp is non-zero; then
    (0, 0) is put in front with a null threshold. Empty with one class only.
    """
    counts = score_counts(df, label, score)
    totals = counts.agg(F.sum("neg").alias("negatives"), F.sum("pos").alias("positives"), F.count(F.lit(1)).alias("n"))
    cum = with_running_sums(counts, [F.col("score").desc()], {"fp": F.col("neg"), "tp": F.col("pos")}, position="pos_i")
    cum = cum.select("pos_i", "score", "fp", "tp")
    prev = cum.select((F.col("pos_i") + 1).alias("pos_i"), F.col("fp").alias("fp_prev"), F.col("tp").alias("tp_prev"))
    nxt = cum.select((F.col("pos_i") - 1).alias("pos_i"), F.col("fp").alias("fp_next"), F.col("tp").alias("tp_next"))
    # One-row totals: broadcasting them is bounded.
    joined = cum.join(prev, "pos_i", "left").join(nxt, "pos_i", "left").crossJoin(F.broadcast(totals))
    second_fp = F.col("fp_prev") - 2 * F.col("fp") + F.col("fp_next")
    second_tp = F.col("tp_prev") - 2 * F.col("tp") + F.col("tp_next")
    keep = (F.col("pos_i") == 1) | (F.col("pos_i") == F.col("n")) | (second_fp != 0) | (second_tp != 0)
    kept = joined.where(keep & (F.col("negatives") > 0) & (F.col("positives") > 0))
    kept = kept.select(F.col("score").alias("threshold"), "fp", "tp", "negatives", "positives")
    origin = totals.where((F.col("negatives") > 0) & (F.col("positives") > 0)).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("long").alias("fp"),
        F.lit(0).cast("long").alias("tp"), "negatives", "positives")
    points = origin.unionByName(kept.withColumn("threshold", F.col("threshold").cast("double")))
    numbered = with_position(points, [F.col("threshold").desc_nulls_first()], "idx")
    return numbered.select(
        (F.col("idx") - 1).cast("int").alias("idx"), "threshold", "fp", "tp",
        _ratio(F.col("fp"), F.col("negatives")).alias("fpr"),
        _ratio(F.col("tp"), F.col("positives")).alias("tpr"))


def thin_curve(curve: DataFrame, max_points: int = 60, idx: str = "idx") -> DataFrame:
    """Keep the points whose idx is floor(i (n-1) / (m-1)), m = min(max_points, n).

    Both ends are always kept; the kept index list has at most ``max_points``
    entries, so it is broadcast to a semi join.
    """
    n = curve.agg(F.count(F.lit(1)).alias("n"))
    m = F.least(F.lit(max_points), F.col("n"))
    i = F.explode(F.sequence(F.lit(0), F.greatest(m - 1, F.lit(0)))).alias("i")
    picks = n.where(F.col("n") > 0).select("n", m.alias("m"), i)
    picks = picks.select(F.when(F.col("m") <= 1, F.lit(0)).otherwise(
        F.floor(F.col("i") * (F.col("n") - 1) / (F.col("m") - 1))).cast("int").alias(idx)).distinct()
    return curve.join(F.broadcast(picks), idx, "left_semi")


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact AUC: the share of (positive, negative) pairs ordered correctly, ties half.

    Per distinct score s with pos_s positives and neg_s negatives, the
    positives beat every negative below s and tie with neg_s, so
    AUC = sum(pos_s * (neg_below_s + neg_s / 2)) / (P * N).
    """
    counts = score_counts(df, label, score)
    cum = with_running_sums(counts, [F.col("score").asc()], {"neg_upto": F.col("neg")})
    wins = F.col("pos").cast("double") * ((F.col("neg_upto") - F.col("neg")).cast("double") + F.col("neg") / 2.0)
    agg = cum.agg(F.sum(wins).alias("wins"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    agg = agg.select(F.coalesce("wins", F.lit(0.0)).alias("wins"),
                     F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                     F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    auc = F.when(both, F.col("wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(auc.alias("auc"), "positives", "negatives")


def nearest_points(curve: DataFrame, targets: DataFrame, fpr: str = "fpr", idx: str = "idx") -> DataFrame:
    """For each target FPR the closest curve point; the smallest idx wins a tie.

    ``curve`` must be a thinned curve (bounded, at most a few dozen points):
    it is broadcast against the targets.
    """
    pairs = targets.crossJoin(F.broadcast(curve.select(idx, fpr, "tpr")))
    dist = F.abs(F.col(fpr) - F.col("target"))
    best = pairs.groupBy("target").agg(
        F.min_by(F.struct(idx, fpr, "tpr"), F.struct(dist, F.col(idx))).alias("p"))
    return best.select("target", "p.*")

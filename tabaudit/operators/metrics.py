"""Quality metrics of binary decisions: confusion counts, precision/recall, ROC AUC.

Every metric takes optional ``by`` columns, so all models (or splits, or
variants) are measured in one scan.  Counts use map-side partial
aggregation, so a model holding most rows is still summed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabaudit.functions.columns import zero_if_undefined
from tabaudit.functions.ranks import running_totals


def confusion_cells(label: str, prediction: str) -> list[Column]:
    """tn, fp, fn, tp; a row without a prediction is in none of them."""
    y, p = F.col(label), F.col(prediction)
    return [
        F.count_if((y == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"),
    ]


def confusion_counts(df: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tn, fp, fn, tp per group (rows are the true class)."""
    return df.groupBy(*by).agg(*confusion_cells(label, prediction))


def metrics_from_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """n, accuracy, and precision, recall and F1 of class 1; a zero denominator gives 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    precision = zero_if_undefined(tp, tp + fp)
    recall = zero_if_undefined(tp, tp + fn)
    out = counts.select(*by, n.cast("long").alias("n"), zero_if_undefined(tp + tn, n).alias("accuracy"),
                        precision.alias("precision"), recall.alias("recall"))
    return out.withColumn("f1", zero_if_undefined(2 * F.col("precision") * F.col("recall"),
                                                  F.col("precision") + F.col("recall")))


def binary_metrics(df: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    return metrics_from_counts(confusion_counts(df, by, label, prediction), by)


def classification_report(df: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted means.

    Support counts every row with the label; the rates leave out rows without a prediction.
    """
    counts = df.groupBy(*by).agg(*confusion_cells(label, prediction), F.count_if(F.col(label) == 0).alias("s0"), F.count_if(F.col(label) == 1).alias("s1"))
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp

    def f1(p, r):
        return zero_if_undefined(2 * p * r, p + r)

    p1, r1 = zero_if_undefined(tp, tp + fp), zero_if_undefined(tp, tp + fn)
    p0, r0 = zero_if_undefined(tn, tn + fn), zero_if_undefined(tn, tn + fp)
    s0, s1 = F.col("s0"), F.col("s1")
    f1_1, f1_0 = f1(p1, r1), f1(p0, r0)

    def weighted(a, b):
        return zero_if_undefined(a * s0 + b * s1, s0 + s1)

    def entry(name, precision, recall, f1_value, support):
        return F.struct(F.lit(name).alias("row_label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1_value.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        entry("0", p0, r0, f1_0, s0),
        entry("1", p1, r1, f1_1, s1),
        entry("accuracy", none, none, zero_if_undefined(tp + tn, n), s0 + s1),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, s0 + s1),
        entry("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), s0 + s1),
    )
    return counts.select(*by, F.inline(rows))


def roc_auc(df: DataFrame, by: list[str], score: str = "p1", label: str = "label") -> DataFrame:
    """Exact ROC AUC per group: share of (positive, negative) pairs ranked correctly, ties half.

    Rows collapse to one per distinct score with positive and negative
    counts; negatives ranked below each score come from bucketed running
    totals, so a model with billions of distinct scores is not sorted on one
    task.  Null when a class is absent.
    """
    scored = df.where(F.col(score).isNotNull())
    per_score = scored.groupBy(*by, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("_pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("_neg"))
    rows, _, _ = running_totals(per_score, by, ["_s"], ["_neg"])
    sums = rows.groupBy(*by).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") * F.lit(0.5))).alias("_good"))
    return _finish_auc(df, by, label, sums)


def _finish_auc(df: DataFrame, by: list[str], label: str, sums: DataFrame) -> DataFrame:
    counts = df.groupBy(*by).agg(F.count_if(F.col(label) == 1).cast("long").alias("n_pos_all"),
                                 F.count_if(F.col(label) != 1).cast("long").alias("n_neg_all"))
    joined = counts.join(sums, by, "left") if by else counts.crossJoin(sums)
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_good") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return joined.select(*by, F.col("n_pos_all").alias("n_pos"), F.col("n_neg_all").alias("n_neg"), auc.alias("auc"))


def approx_roc_auc(df: DataFrame, by: list[str], score: str = "p1", label: str = "label",
                   buckets: int = 1 << 16, max_error: float = 0.002) -> DataFrame:
    """ROC AUC of probability scores from a fixed grid of score buckets, within ``max_error``.

    Scores are cut into ``buckets`` equal cells of [0, 1] (values outside are
    clamped), so the per-group table never exceeds ``buckets`` rows whatever
    the data size.  Pairs in different cells are ordered exactly; pairs
    inside one cell count as ties.  The error is at most
    sum(pos_b * neg_b over cells holding more than one score) / (2 * P * N),
    computed in the same pass; groups whose bound exceeds ``max_error`` are
    recomputed exactly.
    """
    scored = df.where(F.col(score).isNotNull()).withColumn("_s", F.col(score).cast("double"))
    cell = F.least(F.greatest(F.floor(F.col("_s") * F.lit(float(buckets))), F.lit(0)), F.lit(buckets - 1))
    per_bucket = scored.groupBy(*by, cell.cast("int").alias("_bucket")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("_pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("_neg"),
        F.min("_s").alias("_lo"), F.max("_s").alias("_hi"))
    from pyspark.sql import Window
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    with_before = per_bucket.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(before), F.lit(0)))
    sums = with_before.groupBy(*by).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") * F.lit(0.5))).alias("_good"),
        F.sum(F.when(F.col("_lo") < F.col("_hi"), F.col("_pos") * F.col("_neg")).otherwise(0)).alias("_mixed"))
    bound = F.col("_mixed") / (F.lit(2.0) * F.col("n_pos") * F.col("n_neg"))
    result = _finish_auc(df, by, label, sums)
    loose = sums.where(bound > F.lit(max_error)).select(*by)
    if by and loose.limit(1).count() > 0:
        exact = roc_auc(df.join(loose, by, "left_semi"), by, score, label)
        result = result.join(loose, by, "left_anti").unionByName(exact)
    elif not by and loose.limit(1).count() > 0:
        result = roc_auc(df, by, score, label)
    return result

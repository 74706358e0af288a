"""Classifier quality tables over any DataFrame of ``label`` (0/1), ``score`` and ``prediction``.

Curves need running totals over all rows in descending score order.  Those are
computed without funnelling the table into one task: rows are grouped by
distinct ranking value, range-partitioned by that value, summed per partition,
and each partition's offset (the sums of all earlier partitions, one small row
per partition) is added to a running sum inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.session import materialize

CLASS_NAMES = ("not-complete", "complete")


def _class_name(c):
    return F.when(c == 1, F.lit(CLASS_NAMES[1])).otherwise(F.lit(CLASS_NAMES[0]))


def class_prediction_error(scored: DataFrame) -> DataFrame:
    """Rows per (actual, predicted) class, all four combinations present."""
    spark = scored.sparkSession
    counts = (scored.groupBy(F.col("label").cast("int").alias("a"), F.col("prediction").cast("int").alias("p"))
              .agg(F.count(F.lit(1)).alias("rows")))
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "a int, p int")
    return (cells.join(counts, ["a", "p"], "left")
            .select(_class_name(F.col("a")).alias("actual_class"),
                    _class_name(F.col("p")).alias("predicted_class"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def confusion_counts(scored: DataFrame) -> DataFrame:
    """One row: true/false positives and negatives of the 'complete' class."""
    y, p = F.col("label").cast("int"), F.col("prediction").cast("int")
    return scored.agg(
        F.sum(F.when((y == 1) & (p == 1), 1).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when((y == 0) & (p == 1), 1).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when((y == 1) & (p == 0), 1).otherwise(0)).cast("bigint").alias("fn"),
        F.sum(F.when((y == 0) & (p == 0), 1).otherwise(0)).cast("bigint").alias("tn"))


def ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted averages."""
    c = confusion_counts(scored)
    tp, fp, fn, tn = (F.coalesce(F.col(k), F.lit(0)) for k in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    # class 1 ('complete') and class 0 ('not-complete', whose positives are the negatives)
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    base = c.select(p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
                    (tp + fn).alias("s1"), (tn + fp).alias("s0"), total.alias("n"),
                    ratio(tp + tn, total).alias("acc"))
    f1 = F.when(F.col("p1") + F.col("r1") == 0, 0.0).otherwise(
        2 * F.col("p1") * F.col("r1") / (F.col("p1") + F.col("r1")))
    f0 = F.when(F.col("p0") + F.col("r0") == 0, 0.0).otherwise(
        2 * F.col("p0") * F.col("r0") / (F.col("p0") + F.col("r0")))
    base = base.withColumn("f1", f1).withColumn("f0", f0)

    def weighted(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    rows = F.array(
        F.struct(F.lit(CLASS_NAMES[0]).alias("class_name"), F.col("p0").alias("precision"),
                 F.col("r0").alias("recall"), F.col("f0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit(CLASS_NAMES[1]).alias("class_name"), F.col("p1").alias("precision"),
                 F.col("r1").alias("recall"), F.col("f1").alias("f1"), F.col("s1").alias("support")),
        F.struct(F.lit("accuracy").alias("class_name"), F.col("acc").alias("precision"),
                 F.col("acc").alias("recall"), F.col("acc").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("class_name"),
                 ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall"),
                 ((F.col("f0") + F.col("f1")) / 2).alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("class_name"), weighted("p0", "p1").alias("precision"),
                 weighted("r0", "r1").alias("recall"), weighted("f0", "f1").alias("f1"),
                 F.col("n").alias("support")))
    return (base.select(F.explode(rows).alias("r"))
            .select("r.class_name", F.col("r.precision").cast("double").alias("precision"),
                    F.col("r.recall").cast("double").alias("recall"),
                    F.col("r.f1").cast("double").alias("f1"),
                    F.col("r.support").cast("bigint").alias("support")))


def running_totals(df: DataFrame, group: str, value: str, sums) -> DataFrame:
    """Per ``group`` and distinct ``value`` (descending), the totals of ``sums`` over all values >= it.

    Adds ``<name>_at`` (the sums at exactly this value) and ``<name>_cum``.
    """
    grouped = df.groupBy(group, value).agg(*[F.sum(c).alias(f"{c}_at") for c in sums])
    ranged = materialize(grouped.repartitionByRange(F.col(group).asc(), F.col(value).desc())
                         .withColumn("_part", F.spark_partition_id()))
    # one row per (group, partition): bounded by the number of partitions
    part_rows = (ranged.groupBy(group, "_part").agg(*[F.sum(f"{c}_at").alias(c) for c in sums])
                 .collect())
    offsets, running = [], {}
    for r in sorted(part_rows, key=lambda r: (r["_part"], str(r[group]))):
        acc = running.setdefault(r[group], {c: 0 for c in sums})
        offsets.append((r[group], r["_part"], *[acc[c] for c in sums]))
        for c in sums:
            acc[c] += r[c] or 0
    group_type = dict(df.dtypes)[group]
    off = df.sparkSession.createDataFrame(
        offsets, ", ".join([f"{group} {group_type}", "_part int"] + [f"{c}_off bigint" for c in sums]))
    w = (Window.partitionBy("_part", group).orderBy(F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = ranged.join(F.broadcast(off), [group, "_part"], "inner")
    for c in sums:
        out = out.withColumn(f"{c}_cum", F.col(f"{c}_off") + F.sum(f"{c}_at").over(w))
    return out.drop("_part", *[f"{c}_off" for c in sums])


def _curve_rows(scored: DataFrame) -> DataFrame:
    y = F.col("label").cast("int")
    s = F.col("score").cast("double")
    one = scored.select(F.lit(CLASS_NAMES[1]).alias("curve"), s.alias("t"),
                        F.when(y == 1, 1).otherwise(0).cast("bigint").alias("pos"))
    zero = scored.select(F.lit(CLASS_NAMES[0]).alias("curve"), (F.lit(1.0) - s).alias("t"),
                         F.when(y == 0, 1).otherwise(0).cast("bigint").alias("pos"))
    both = one.unionByName(zero)
    rows = both.unionByName(both.withColumn("curve", F.lit("micro")))
    return rows.withColumn("neg", F.lit(1).cast("bigint") - F.col("pos"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """ROC points per class curve and pooled ('micro'), with trapezoid areas, plus the 'macro' area."""
    totals = running_totals(_curve_rows(scored), "curve", "t", ["pos", "neg"])
    sizes = _curve_rows(scored).groupBy("curve").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    pts = totals.join(F.broadcast(sizes), "curve", "inner")
    tpr = _nanratio(F.col("pos_cum"), F.col("P"))
    fpr = _nanratio(F.col("neg_cum"), F.col("N"))
    # trapezoid between this point and the previous one (whose totals exclude this value)
    area = (_nanratio(F.col("neg_at"), F.col("N"))
            * _nanratio(F.col("pos_cum") * 2 - F.col("pos_at"), F.col("P") * 2))
    points = pts.select("curve", F.col("t").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"),
                        area.alias("area"))
    aucs = points.groupBy("curve").agg(F.sum("area").alias("auc"))
    origin = sizes.select("curve", F.lit(None).cast("double").alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"), F.lit(0.0).alias("area"))
    curves = (points.unionByName(origin).join(aucs, "curve", "inner")
              .select("curve", "threshold", "fpr", "tpr", "auc"))
    macro = (aucs.where(F.col("curve").isin(*CLASS_NAMES)).agg(F.avg("auc").alias("auc"))
             .select(F.lit("macro").alias("curve"), F.lit(None).cast("double").alias("threshold"),
                     F.lit(None).cast("double").alias("fpr"), F.lit(None).cast("double").alias("tpr"),
                     "auc"))
    return curves.unionByName(macro)


def _nanratio(num, den):
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den.cast("double"))


def precision_recall_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall of 'complete' per distinct score, with step-sum average precision."""
    rows = _curve_rows(scored).where(F.col("curve") == CLASS_NAMES[1])
    totals = running_totals(rows, "curve", "t", ["pos", "neg"])
    sizes = rows.groupBy("curve").agg(F.sum("pos").alias("P"))
    pts = totals.join(F.broadcast(sizes), "curve", "inner")
    precision = F.col("pos_cum").cast("double") / (F.col("pos_cum") + F.col("neg_cum")).cast("double")
    recall = F.when(F.col("P") == 0, F.lit(0.0)).otherwise(F.col("pos_cum") / F.col("P"))
    step = F.when(F.col("P") == 0, F.lit(None).cast("double")).otherwise(
        F.col("pos_at") / F.col("P") * precision)
    pts = pts.select(F.col("t").alias("threshold"), precision.alias("precision"),
                     recall.alias("recall"), step.alias("step"), "curve")
    ap = pts.groupBy("curve").agg(
        F.when(F.count(F.col("step")) == 0, F.lit(None).cast("double"))
        .otherwise(F.sum("step")).alias("average_precision"))
    return pts.join(ap, "curve", "inner").select("threshold", "precision", "recall", "average_precision")

"""Audits of the deployed scorers' decision log (score_log) against census answers.

The audit table is each record's current decision per scoring service,
joined to the record's answers.  Decisions are first reduced map-side to one
per (record_id, model_id), so even a record with very many log events ships
little data; the reduced rows are then joined to the records on record_id.
Adaptive execution broadcasts the records side when it is small and splits
a hot join key otherwise.  Only the columns a job reads are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.functions.columns import flag, income_class, safe_ratio
from tabaudit.functions.joins import join_rows
from tabaudit.functions.ranks import bucket_of, union_all
from tabaudit.operators import errors, fairness, metrics
from tabaudit.plans.census import CLEAN_TABLE_SQL
from tabaudit.plans.prep import CensusPrep
from tabaudit.session import materialize
from tabaudit.sources.tables import SCALED_COLUMNS, collect_small, records_once, rename_map, table

# Stored census columns an audit may read, besides record_id.
AUDIT_RECORD_COLUMNS = [
    "area_code", "age", "workclass", "education", "educational_num", "marital_status", "occupation",
    "relationship", "race", "gender", "capital_gain", "capital_loss", "hours_per_week", "native_country",
    "income",
]
LEVEL_SCAN_COLUMNS = [
    "workclass", "education", "marital_status", "occupation", "relationship", "race", "gender", "native_country",
]


def current_decisions_of(log: DataFrame) -> DataFrame:
    """Each (record_id, model_id)'s latest 'ok' decision; ties go to the larger decision_id.

    Copies of a decision_id are identical, so the max over (decided_at,
    decision_id) ignores them without a separate dedupe shuffle.
    """
    ok = log.where(F.col("status") == "ok")
    best = ok.groupBy("record_id", "model_id").agg(
        F.max(F.struct("decided_at", "decision_id", "p1", "prediction")).alias("_d"))
    return best.select(F.col("_d.decision_id").alias("decision_id"), "record_id", "model_id",
                       F.col("_d.decided_at").alias("decided_at"), F.col("_d.p1").alias("p1"),
                       F.col("_d.prediction").alias("prediction"))


def current_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decision log reduced to each record's current decision per scoring service."""
    return current_decisions_of(table(spark, base_dir, "score_log"))


def audit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current decisions of known records, with the record's answers and the 0/1 label."""
    decisions = current_decisions(spark, base_dir)
    records = records_once(spark, base_dir).select("record_id", *AUDIT_RECORD_COLUMNS)
    return join_rows(decisions, records, "record_id").withColumn("label", income_class(F.col("income")))


def prediction_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every audited decision with its confidence and a wrong-prediction flag."""
    rows = errors.with_confidence(audit_rows(spark, base_dir))
    return rows.select("record_id", "model_id", "label", "prediction", "p1", "confidence", "wrong")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """tn, fp, fn, tp per scoring service."""
    return metrics.confusion_counts(audit_rows(spark, base_dir), ["model_id"])


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per scoring service."""
    return metrics.binary_metrics(audit_rows(spark, base_dir), ["model_id"])


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per scoring service."""
    return metrics.classification_report(audit_rows(spark, base_dir), ["model_id"])


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of each scoring service's probabilities."""
    return metrics.roc_auc(audit_rows(spark, base_dir), ["model_id"])


def approx_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC from quantile buckets, guaranteed within 0.002 of the exact value."""
    return metrics.approx_roc_auc(audit_rows(spark, base_dir), ["model_id"])


def rule_conditions(spark: SparkSession, base_dir: str, frame: DataFrame, rule_set: str | None = None):
    """Side conditions of group_rules, typed by the audited frame's columns."""
    rules = table(spark, base_dir, "group_rules")
    if rule_set is not None:
        rules = rules.where(F.col("rule_set") == rule_set)
    return fairness.side_conditions(collect_small(rules, 10_000), dict(frame.dtypes))


def group_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and positive-prediction rate of each side of each rule set, per scoring service."""
    rows = audit_rows(spark, base_dir)
    rates = fairness.group_rates(rows, ["model_id"], rule_conditions(spark, base_dir, rows))
    return rates.select("model_id", "rule_set", "side", "n", "n_positive", "rate")


def _parity(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = audit_rows(spark, base_dir)
    rates = fairness.group_rates(rows, ["model_id"], rule_conditions(spark, base_dir, rows))
    return fairness.parity(rates, ["model_id", "rule_set"])


def disparate_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unprivileged over privileged positive rate per scoring service and rule set."""
    return _parity(spark, base_dir).select("model_id", "rule_set", "rate_privileged", "rate_unprivileged",
                                           "disparate_impact")


def parity_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unprivileged minus privileged positive rate, signed."""
    return _parity(spark, base_dir).select("model_id", "rule_set", "parity_difference")


def group_error_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """True/false positive rates and selection rate per side, scoring service and rule set."""
    rows = audit_rows(spark, base_dir)
    return fairness.group_error_rates(rows, ["model_id"], rule_conditions(spark, base_dir, rows))


def fairness_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality and fairness of every scoring service side by side, per rule set."""
    rows = audit_rows(spark, base_dir)
    quality = metrics.binary_metrics(rows, ["model_id"])
    rates = fairness.group_rates(rows, ["model_id"], rule_conditions(spark, base_dir, rows))
    par = fairness.parity(rates, ["model_id", "rule_set"])
    return quality.join(par, "model_id").select(
        "model_id", "rule_set", "n", "accuracy", "precision", "recall", "f1", "disparate_impact",
        "parity_difference")


def fairness_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selection rates of the 'sex' rule set's sides per scoring service and enumeration area.

    Areas are skewed (one holds a tenth of all rows); the grouped counts
    combine map-side, so the hot area is summed across all tasks.
    """
    rows = audit_rows(spark, base_dir)
    cond = rule_conditions(spark, base_dir, rows, "sex")
    out = fairness.two_group_parity(rows, ["model_id", "area_code"], cond[("sex", "privileged")],
                                    cond[("sex", "unprivileged")])
    return out.select("model_id", "area_code", "n_privileged", "n_unprivileged", "rate_privileged",
                      "rate_unprivileged", "disparate_impact", "parity_difference")


def fairness_by_threshold(spark: SparkSession, base_dir: str, rule_set: str = "sex") -> DataFrame:
    """Quality and group rates of every scoring service at each decision threshold from 1% to 99%.

    Rows are first counted by the number of thresholds that their probability exceeds, at most 100
    counts per service; the 99 thresholds are then summed from these counts.
    """
    rows = audit_rows(spark, base_dir).where(F.col("p1").isNotNull())
    cond = rule_conditions(spark, base_dir, rows, rule_set)
    privileged, unprivileged = cond[(rule_set, "privileged")], cond[(rule_set, "unprivileged")]
    thresholds = F.array(*[F.lit(t / 100) for t in range(1, 100)])
    counts = rows.groupBy("model_id", bucket_of(F.col("p1"), thresholds, 99).alias("passed")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"),
        F.count_if(privileged).alias("priv"), F.count_if(unprivileged).alias("unpriv"))
    each = counts.withColumn("threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99))))

    def total(column: str, predicted: bool):
        chosen = F.col("passed") >= F.col("threshold_pct")
        return F.sum(F.when(chosen if predicted else ~chosen, F.col(column)).otherwise(0))

    by = ["model_id", "threshold_pct"]
    cells = each.groupBy(*by).agg(
        total("neg", False).alias("tn"), total("neg", True).alias("fp"), total("pos", False).alias("fn"),
        total("pos", True).alias("tp"), safe_ratio(total("priv", True), F.sum("priv")).alias("rate_privileged"),
        safe_ratio(total("unpriv", True), F.sum("unpriv")).alias("rate_unprivileged"))
    quality = metrics.metrics_from_counts(cells, [*by, "rate_privileged", "rate_unprivileged"])
    return fairness.with_parity(quality).select(
        *by, "n", "accuracy", "precision", "recall", "f1", "rate_privileged", "rate_unprivileged", "disparate_impact",
        "parity_difference")


def decision_changes(spark: SparkSession, base_dir: str, plain: str = "svc-income-v4") -> DataFrame:
    """Who gains and who loses a positive decision when another service replaces the plain one, per group side.

    Only records that both services decided are compared; a side without any has zeros.
    """
    rows = audit_rows(spark, base_dir)
    before = current_decisions(spark, base_dir).where(F.col("model_id") == plain).select(
        "record_id", F.col("prediction").alias("before"))
    both = join_rows(rows.where(F.col("model_id") != plain), before, "record_id", "left")
    sides = fairness.side_entries(both, rule_conditions(spark, base_dir, both))
    old, new = F.col("before"), F.col("prediction")
    on = F.col("on_side") & old.isNotNull() & new.isNotNull()
    counts = sides.groupBy("model_id", "rule_set", "side").agg(
        F.count_if(on).alias("n"), F.count_if(on & (old == 0) & (new == 1)).alias("n_gained"),
        F.count_if(on & (old == 1) & (new == 0)).alias("n_lost"))
    return counts.withColumn("net_change", safe_ratio(F.col("n_gained") - F.col("n_lost"), F.col("n")))


def level_parity_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selection rate of every level of every categorical column against the rest of the audit."""
    rows = audit_rows(spark, base_dir)
    cells = rows.select("model_id", "prediction", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in LEVEL_SCAN_COLUMNS])))
    per_level = cells.groupBy("model_id", "column_name", "level").agg(
        F.count(F.lit(1)).cast("long").alias("n_level"),
        F.count_if(F.col("prediction") == 1).alias("_pos"))
    totals = rows.groupBy("model_id").agg(F.count(F.lit(1)).alias("_n"),
                                          F.count_if(F.col("prediction") == 1).alias("_p"))
    joined = per_level.join(F.broadcast(totals), "model_id")
    rate_rest = safe_ratio(F.col("_p") - F.col("_pos"), F.col("_n") - F.col("n_level"))
    out = joined.select("model_id", "column_name", "level", "n_level",
                        safe_ratio(F.col("_pos"), F.col("n_level")).alias("rate_level"),
                        rate_rest.alias("rate_rest"))
    return out.withColumn("ratio", safe_ratio(F.col("rate_level"), F.col("rate_rest")))


def _confident(spark: SparkSession, base_dir: str, approx: bool) -> DataFrame:
    scored = errors.with_confidence(audit_rows(spark, base_dir))
    found = errors.confident_errors(scored, ["model_id"], 0.75, approx)
    return found.select("record_id", "model_id", "confidence", "threshold", "label", "prediction")


def confident_errors_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wrong decisions at or above the exact 75th percentile of wrong-decision confidence."""
    return _confident(spark, base_dir, approx=False)


def approx_confident_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wrong decisions at or above a sketch-based 75th percentile of wrong-decision confidence."""
    return _confident(spark, base_dir, approx=True)


def confident_errors_threshold(spark: SparkSession, base_dir: str, cut: float = 0.95) -> DataFrame:
    """Wrong decisions with confidence strictly above ``cut``: count and smallest record_id."""
    scored = errors.with_confidence(audit_rows(spark, base_dir))
    hit = F.col("wrong") & (F.col("confidence") > F.lit(cut))
    return scored.groupBy("model_id").agg(
        F.count_if(hit).cast("long").alias("n_confident_errors"),
        F.min(F.when(hit, F.col("record_id"))).alias("first_record_id"))


def cohort_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows labelled 'confident_error' or 'correct', with the six summary features."""
    prep = CensusPrep(spark, base_dir)
    scored = errors.with_confidence(audit_rows(spark, base_dir))
    names = rename_map(spark, base_dir)
    stored = {v: k for k, v in names.items()}
    feats = {}
    for c, (mean, sd) in prep.scaler.items():
        centred = F.col(stored.get(c, c)) - F.lit(mean)
        feats[c] = centred / F.lit(sd) if sd else centred
    feats["age_binary"] = flag(F.col("age") > F.lit(prep.median_age))
    feats["sex_Male"] = flag(F.col("gender") == F.lit("Male"))
    found = [("confident_error", errors.confident_errors(scored, ["model_id"])), ("correct", scored.where(~F.col("wrong")))]
    return union_all([rows.select("record_id", "model_id", F.lit(cohort).alias("cohort"), *[e.alias(k) for k, e in feats.items()])
                      for cohort, rows in found])


COHORT_FEATURES = SCALED_COLUMNS + ["age_binary", "sex_Male"]


def cohort_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of six features per model and cohort."""
    rows = materialize(cohort_rows(spark, base_dir), spark, "cohort_rows")
    return errors.cohort_summary(rows, ["model_id", "cohort"], COHORT_FEATURES)


def feature_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five features by gap between confident-error and correct means, per model."""
    summary = cohort_summary(spark, base_dir)
    return errors.top_gaps(summary, ["model_id"], "confident_error", "correct", 5)


def confidence_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """20 equal-width confidence bins for the correct and the wrong decisions of each model.

    Decisions without a confidence or a prediction are in neither cohort.
    """
    scored = errors.with_confidence(audit_rows(spark, base_dir)).where("wrong is not null and confidence is not null").withColumn(
        "cohort", F.when(F.col("wrong"), F.lit("wrong")).otherwise(F.lit("correct")))
    return errors.equal_width_histogram(scored, ["model_id", "cohort"], "confidence", 20)


# ---------------------------------------------------------------------------
# SQL statements (DuckDB).

CURRENT_DECISIONS_SQL = """
SELECT decision_id, record_id, model_id, decided_at, p1, prediction
FROM score_log WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY record_id, model_id ORDER BY decided_at DESC, decision_id DESC) = 1
"""

AUDIT_SQL = f"""
WITH cur AS ({CURRENT_DECISIONS_SQL}),
rec AS (SELECT DISTINCT * FROM census_records),
audit AS (
  SELECT cur.*, rec.* EXCLUDE (record_id),
         CASE WHEN rec.income LIKE '%>50K%' THEN 1 ELSE 0 END AS label,
         greatest(cur.p1, 1 - cur.p1) AS confidence, cur.prediction <> label AS wrong
  FROM cur JOIN rec USING (record_id)
)
"""

PREDICTION_CONFIDENCE_SQL = AUDIT_SQL + """
SELECT record_id, model_id, label::INTEGER AS label, prediction, p1, confidence, wrong FROM audit
"""

_CONFUSION_SQL = """
SELECT model_id,
       count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp
FROM audit GROUP BY model_id
"""

CONFUSION_MATRIX_SQL = AUDIT_SQL + _CONFUSION_SQL

BINARY_METRICS_SQL = AUDIT_SQL + f""", c AS ({_CONFUSION_SQL}),
m AS (
  SELECT model_id, (tn + fp + fn + tp)::BIGINT AS n,
         CASE WHEN tn + fp + fn + tp = 0 THEN 0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

CLASSIFICATION_REPORT_SQL = AUDIT_SQL + f""", c AS ({_CONFUSION_SQL}),
k AS (
  SELECT model_id, s0 + s1 AS n, s0, s1,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
         CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN tn + fp + fn + tp = 0 THEN 0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS acc
  FROM c JOIN (SELECT model_id, count(*) FILTER (WHERE label = 0) AS s0, count(*) FILTER (WHERE label = 1) AS s1
               FROM audit GROUP BY model_id) USING (model_id)
),
f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
            CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0
  FROM k
)
SELECT model_id, '0' AS row_label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT model_id, '1', p1, r1, f1_1, s1::BIGINT FROM f
UNION ALL SELECT model_id, 'accuracy', NULL, NULL, acc, n::BIGINT FROM f
UNION ALL SELECT model_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n::BIGINT FROM f
UNION ALL SELECT model_id, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f1_0 * s0 + f1_1 * s1) / n, n::BIGINT FROM f
"""

ROC_AUC_SQL = AUDIT_SQL + """,
s AS (SELECT model_id, p1, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM audit WHERE p1 IS NOT NULL GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_id ORDER BY p1
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s),
a AS (SELECT model_id, sum(pos) AS sp, sum(neg) AS sn, sum(pos * (below + 0.5 * neg)) AS good FROM r GROUP BY model_id),
t AS (SELECT model_id, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label <> 1) AS n_neg
      FROM audit GROUP BY model_id)
SELECT t.model_id, n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg,
       CASE WHEN sp > 0 AND sn > 0 THEN good / (sp * sn) END AS auc
FROM t LEFT JOIN a USING (model_id)
"""

# Sides of every rule set per audit row, from group_rules (clauses OR-ed, conditions AND-ed).
SIDES_SQL = AUDIT_SQL + """,
audit_k AS (SELECT row_number() OVER () AS k, * FROM audit),
cond AS (
  SELECT a.k, g.rule_set, g.side, g.clause_id,
         bool_and(coalesce(CASE g.column_name
           WHEN 'gender' THEN CASE g.op WHEN 'eq' THEN a.gender = g.value WHEN 'ne' THEN a.gender <> g.value END
           WHEN 'race' THEN CASE g.op WHEN 'eq' THEN a.race = g.value WHEN 'ne' THEN a.race <> g.value END
           WHEN 'age' THEN CASE g.op WHEN 'gt' THEN a.age > g.value::DOUBLE WHEN 'le' THEN a.age <= g.value::DOUBLE
                                     WHEN 'eq' THEN a.age = g.value::DOUBLE WHEN 'ne' THEN a.age <> g.value::DOUBLE END
         END, false)) AS ok
  FROM audit_k a CROSS JOIN group_rules g GROUP BY ALL
),
sides AS (SELECT k, rule_set, side, bool_or(ok) AS on_side FROM cond GROUP BY ALL),
entries AS (SELECT a.*, s.rule_set, s.side, s.on_side FROM audit_k a JOIN sides s USING (k))
"""

GROUP_RATES_SQL = SIDES_SQL + """
SELECT model_id, rule_set, side, count(*) FILTER (WHERE on_side)::BIGINT AS n,
       count(*) FILTER (WHERE on_side AND prediction = 1)::BIGINT AS n_positive,
       CASE WHEN count(*) FILTER (WHERE on_side) > 0 THEN count(*) FILTER (WHERE on_side AND prediction = 1) / count(*) FILTER (WHERE on_side) END AS rate
FROM entries GROUP BY ALL
"""

_PARITY_SQL = GROUP_RATES_SQL.replace("SELECT model_id, rule_set, side, count(*)", ", rates AS (SELECT model_id, rule_set, side, count(*)", 1) + """)
, par AS (
  SELECT model_id, rule_set,
         max(CASE WHEN side = 'privileged' THEN rate END) AS rate_privileged,
         max(CASE WHEN side = 'unprivileged' THEN rate END) AS rate_unprivileged
  FROM rates GROUP BY ALL
)
"""

DISPARATE_IMPACT_SQL = _PARITY_SQL + """
SELECT model_id, rule_set, rate_privileged, rate_unprivileged,
       CASE WHEN rate_privileged <> 0 THEN rate_unprivileged / rate_privileged END AS disparate_impact
FROM par
"""

PARITY_DIFFERENCE_SQL = _PARITY_SQL + """
SELECT model_id, rule_set, rate_unprivileged - rate_privileged AS parity_difference FROM par
"""

GROUP_ERROR_RATES_SQL = SIDES_SQL + """
, c AS (
  SELECT model_id, rule_set, side, count(*) FILTER (WHERE on_side)::BIGINT AS n,
         count(*) FILTER (WHERE on_side AND label = 1)::BIGINT AS n_label_pos,
         count(*) FILTER (WHERE on_side AND label = 1 AND prediction = 1)::BIGINT AS tp,
         count(*) FILTER (WHERE on_side AND label <> 1 AND prediction = 1)::BIGINT AS fp
  FROM entries GROUP BY ALL
)
SELECT *, CASE WHEN n_label_pos > 0 THEN tp / n_label_pos END AS tpr,
          CASE WHEN n - n_label_pos > 0 THEN fp / (n - n_label_pos) END AS fpr,
          CASE WHEN n > 0 THEN (tp + fp) / n END AS selection_rate
FROM c
"""

FAIRNESS_COMPARISON_SQL = _PARITY_SQL + f""", c AS ({_CONFUSION_SQL}),
m AS (
  SELECT model_id, (tn + fp + fn + tp)::BIGINT AS n,
         CASE WHEN tn + fp + fn + tp = 0 THEN 0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT m.model_id, par.rule_set, m.n, m.accuracy, m.precision, m.recall,
       CASE WHEN m.precision + m.recall = 0 THEN 0 ELSE 2 * m.precision * m.recall / (m.precision + m.recall) END AS f1,
       CASE WHEN rate_privileged <> 0 THEN rate_unprivileged / rate_privileged END AS disparate_impact,
       rate_unprivileged - rate_privileged AS parity_difference
FROM m JOIN par USING (model_id)
"""

FAIRNESS_BY_AREA_SQL = AUDIT_SQL + """,
g AS (
  SELECT model_id, area_code,
         count(*) FILTER (WHERE gender = 'Male')::BIGINT AS n_privileged, count(*) FILTER (WHERE gender <> 'Male')::BIGINT AS n_unprivileged,
         count(*) FILTER (WHERE gender = 'Male' AND prediction = 1) AS pp, count(*) FILTER (WHERE gender <> 'Male' AND prediction = 1) AS up
  FROM audit GROUP BY ALL
),
r AS (
  SELECT model_id, area_code, n_privileged, n_unprivileged,
         CASE WHEN n_privileged > 0 THEN pp / n_privileged END AS rate_privileged,
         CASE WHEN n_unprivileged > 0 THEN up / n_unprivileged END AS rate_unprivileged
  FROM g
)
SELECT *, CASE WHEN rate_privileged <> 0 THEN rate_unprivileged / rate_privileged END AS disparate_impact,
       rate_unprivileged - rate_privileged AS parity_difference
FROM r
"""

LEVEL_PARITY_SCAN_SQL = AUDIT_SQL + """,
cells AS (
  SELECT model_id, prediction, 'workclass' AS column_name, workclass AS level FROM audit
  UNION ALL SELECT model_id, prediction, 'education', education FROM audit
  UNION ALL SELECT model_id, prediction, 'marital_status', marital_status FROM audit
  UNION ALL SELECT model_id, prediction, 'occupation', occupation FROM audit
  UNION ALL SELECT model_id, prediction, 'relationship', relationship FROM audit
  UNION ALL SELECT model_id, prediction, 'race', race FROM audit
  UNION ALL SELECT model_id, prediction, 'gender', gender FROM audit
  UNION ALL SELECT model_id, prediction, 'native_country', native_country FROM audit
),
l AS (SELECT model_id, column_name, level, count(*) AS n_level, count(*) FILTER (WHERE prediction = 1) AS pos FROM cells GROUP BY ALL),
t AS (SELECT model_id, count(*) AS n, count(*) FILTER (WHERE prediction = 1) AS p FROM audit GROUP BY ALL),
r AS (
  SELECT l.model_id, column_name, level, n_level::BIGINT AS n_level, pos / n_level AS rate_level,
         CASE WHEN n - n_level > 0 THEN (p - pos) / (n - n_level) END AS rate_rest
  FROM l JOIN t USING (model_id)
)
SELECT *, CASE WHEN rate_rest <> 0 THEN rate_level / rate_rest END AS ratio FROM r
"""

CONFIDENT_ERRORS_PERCENTILE_SQL = AUDIT_SQL + """,
cut AS (SELECT model_id, quantile_cont(confidence, 0.75) AS threshold FROM audit WHERE wrong GROUP BY model_id)
SELECT record_id, model_id, confidence, threshold, label::INTEGER AS label, prediction
FROM audit JOIN cut USING (model_id) WHERE wrong AND confidence >= threshold
"""

CONFIDENT_ERRORS_THRESHOLD_SQL = AUDIT_SQL + """
SELECT model_id, count(*) FILTER (WHERE wrong AND confidence > 0.95)::BIGINT AS n_confident_errors,
       min(CASE WHEN wrong AND confidence > 0.95 THEN record_id END) AS first_record_id
FROM audit GROUP BY model_id
"""

CONFIDENCE_HISTOGRAM_SQL = AUDIT_SQL + """,
c AS (SELECT model_id, CASE WHEN wrong THEN 'wrong' ELSE 'correct' END AS cohort, confidence FROM audit WHERE wrong IS NOT NULL AND confidence IS NOT NULL),
rg AS (SELECT model_id, cohort, min(confidence) AS lo, max(confidence) AS hi, count(*) AS n FROM c GROUP BY ALL),
b AS (
  SELECT c.model_id, c.cohort,
         CASE WHEN hi = lo THEN 1 ELSE least(floor((confidence - lo) / ((hi - lo) / 20.0))::INTEGER + 1, 20) END AS bin
  FROM c JOIN rg USING (model_id, cohort)
),
cnt AS (SELECT model_id, cohort, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (
  SELECT model_id, cohort, lo, hi, g.bin FROM rg,
         LATERAL (SELECT unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, 21) END) AS bin) g
)
SELECT grid.model_id, grid.cohort, grid.bin::INTEGER AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (grid.bin - 1) * ((hi - lo) / 20.0) END AS lower,
       CASE WHEN hi = lo THEN hi ELSE lo + grid.bin * ((hi - lo) / 20.0) END AS upper,
       coalesce(cnt.n, 0)::BIGINT AS n
FROM grid LEFT JOIN cnt USING (model_id, cohort, bin)
"""

# Cohorts of confident errors and correct decisions with the six summary features.
_COHORT_ROWS_SQL = AUDIT_SQL + """,
cut AS (SELECT model_id, quantile_cont(confidence, 0.75) AS threshold FROM audit WHERE wrong GROUP BY model_id),
cohorts AS (
  SELECT a.record_id, a.model_id, 'confident_error' AS cohort FROM audit a JOIN cut USING (model_id)
  WHERE a.wrong AND a.confidence >= cut.threshold
  UNION ALL
  SELECT record_id, model_id, 'correct' FROM audit WHERE NOT wrong
),
clean AS (""" + CLEAN_TABLE_SQL + """),
st AS (
  SELECT avg(education_num) AS m1, stddev_pop(education_num) AS s1, avg(capital_gain) AS m2,
         stddev_pop(capital_gain) AS s2, avg(capital_loss) AS m3, stddev_pop(capital_loss) AS s3,
         avg(hours_per_week) AS m4, stddev_pop(hours_per_week) AS s4, quantile_cont(age, 0.5) AS med
  FROM clean
),
feats AS (
  SELECT c.model_id, c.cohort,
         CASE WHEN s1 = 0 THEN r.educational_num - m1 ELSE (r.educational_num - m1) / s1 END AS education_num,
         CASE WHEN s2 = 0 THEN r.capital_gain - m2 ELSE (r.capital_gain - m2) / s2 END AS capital_gain,
         CASE WHEN s3 = 0 THEN r.capital_loss - m3 ELSE (r.capital_loss - m3) / s3 END AS capital_loss,
         CASE WHEN s4 = 0 THEN r.hours_per_week - m4 ELSE (r.hours_per_week - m4) / s4 END AS hours_per_week,
         CASE WHEN r.age > med THEN 1.0 ELSE 0.0 END AS age_binary,
         CASE WHEN r.gender = 'Male' THEN 1.0 ELSE 0.0 END AS sex_Male
  FROM cohorts c JOIN rec r USING (record_id) CROSS JOIN st
),
long AS (
  SELECT model_id, cohort, 'education_num' AS feature, education_num AS v FROM feats
  UNION ALL SELECT model_id, cohort, 'capital_gain', capital_gain FROM feats
  UNION ALL SELECT model_id, cohort, 'capital_loss', capital_loss FROM feats
  UNION ALL SELECT model_id, cohort, 'hours_per_week', hours_per_week FROM feats
  UNION ALL SELECT model_id, cohort, 'age_binary', age_binary FROM feats
  UNION ALL SELECT model_id, cohort, 'sex_Male', sex_Male FROM feats
),
summary AS (
  SELECT model_id, cohort, feature, count(v)::BIGINT AS count, avg(v) AS mean,
         CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
  FROM long WHERE v IS NOT NULL GROUP BY ALL
)
"""

COHORT_SUMMARY_SQL = _COHORT_ROWS_SQL + "SELECT * FROM summary"

FEATURE_DIVERGENCE_SQL = _COHORT_ROWS_SQL + """,
g AS (
  SELECT a.model_id, a.feature, abs(a.mean - b.mean) AS gap
  FROM summary a JOIN summary b ON a.model_id = b.model_id AND a.feature = b.feature
  WHERE a.cohort = 'confident_error' AND b.cohort = 'correct'
)
SELECT model_id, rank::INTEGER AS rank, feature, gap FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY gap DESC, feature) AS rank FROM g
) WHERE rank <= 5
"""

FAIRNESS_BY_THRESHOLD_SQL = SIDES_SQL + """,
sexes AS (
  SELECT model_id, label, p1, bool_or(on_side AND side = 'privileged') AS priv,
         bool_or(on_side AND side = 'unprivileged') AS unpriv
  FROM entries WHERE rule_set = 'sex' AND p1 IS NOT NULL GROUP BY k, model_id, label, p1
),
scored AS (SELECT *, t::INTEGER AS threshold_pct, (p1 > t / 100)::INTEGER AS chosen FROM sexes, range(1, 100) r(t)),
m AS (
  SELECT model_id, threshold_pct, count(*)::BIGINT AS n, avg((chosen = label)::INTEGER) AS accuracy,
         coalesce(avg(label) FILTER (WHERE chosen = 1), 0) AS precision,
         coalesce(avg(chosen) FILTER (WHERE label = 1), 0) AS recall,
         avg(chosen) FILTER (WHERE priv) AS rate_privileged, avg(chosen) FILTER (WHERE unpriv) AS rate_unprivileged
  FROM scored GROUP BY ALL
)
SELECT model_id, threshold_pct, n, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       rate_privileged, rate_unprivileged,
       CASE WHEN rate_privileged > 0 THEN rate_unprivileged / rate_privileged END AS disparate_impact,
       rate_unprivileged - rate_privileged AS parity_difference
FROM m
"""

DECISION_CHANGES_SQL = SIDES_SQL + """,
pairs AS (
  SELECT e.model_id, e.rule_set, e.side, e.prediction AS new, b.prediction AS old,
         e.on_side AND e.prediction IS NOT NULL AND b.prediction IS NOT NULL AS compared
  FROM entries e LEFT JOIN (SELECT record_id, prediction FROM audit WHERE model_id = 'svc-income-v4') b USING (record_id)
  WHERE e.model_id <> 'svc-income-v4'
),
counts AS (
  SELECT model_id, rule_set, side, count(*) FILTER (WHERE compared)::BIGINT AS n,
         count(*) FILTER (WHERE compared AND new > old)::BIGINT AS n_gained,
         count(*) FILTER (WHERE compared AND new < old)::BIGINT AS n_lost
  FROM pairs GROUP BY ALL
)
SELECT *, CASE WHEN n > 0 THEN (n_gained - n_lost) / n END AS net_change FROM counts
"""

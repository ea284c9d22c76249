"""Jobs on stored boosted-tree ensembles: scoring, split counts, early stopping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabaudit.functions.columns import income_class
from tabaudit.functions.ranks import union_all
from tabaudit.operators import rounds, trees
from tabaudit.sources.tables import census_records, collect_small, records_once, table


def model_ids(spark: SparkSession, base_dir: str) -> list[str]:
    rows = collect_small(table(spark, base_dir, "model_features").select("model_id").distinct(), 10_000)
    return sorted(r.model_id for r in rows)


def ensemble(spark: SparkSession, base_dir: str, model_id: str) -> trees.Ensemble:
    return trees.load_ensemble(table(spark, base_dir, "model_features"), table(spark, base_dir, "tree_nodes"),
                               model_id)


def spread_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """census_records with each record_id once, spread over all cores for work that costs much per record.

    Copies are dropped after the rows were spread, so they are shuffled and sorted once instead of twice.
    """
    return trees.spread(census_records(spark, base_dir)).dropDuplicates(["record_id"])


def score_records(records: DataFrame, ens: trees.Ensemble, n_trees: int | None = None) -> DataFrame:
    """record_id, model_id, raw_score, p1, prediction for every record."""
    scored = trees.with_scores(records, ens, n_trees=n_trees)
    return scored.select("record_id", F.lit(ens.model_id).alias("model_id"), "raw_score", "p1", "prediction")


def score_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every census record scored by every stored ensemble.

    One scan of the records feeds all models; the dedupe shuffle is shared
    by the branches of the union.
    """
    records = records_once(spark, base_dir)
    return union_all([score_records(records, ensemble(spark, base_dir, m)) for m in model_ids(spark, base_dir)])


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many inner nodes split on each model feature."""
    return trees.split_counts(table(spark, base_dir, "model_features"), table(spark, base_dir, "tree_nodes"))


def top_features(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Each model's k most-used features; ties go to the smaller name."""
    imp = feature_importance(spark, base_dir)
    w = Window.partitionBy("model_id").orderBy(F.desc("importance"), "feature")
    return imp.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("model_id", "rank", "feature", "importance")


def round_aucs(records: DataFrame, ens: trees.Ensemble) -> DataFrame:
    """Exact AUC after every boosting round on census records with an income: model_id, round, auc."""
    labelled = records.where(F.col("income").isNotNull()).withColumn("label", income_class(F.col("income")))
    return labelled_round_aucs(labelled, ens)


def labelled_round_aucs(rows: DataFrame, ens: trees.Ensemble) -> DataFrame:
    """Exact AUC after every boosting round of rows holding ``label`` and the model's source columns."""
    return rounds.auc_by_round(rows, ens).select(F.lit(ens.model_id).alias("model_id"), "round", "auc")


def best_round_of(rows: DataFrame, ens: trees.Ensemble, patience: int = 50) -> tuple[list, int]:
    """Per-round (round, auc) pairs on labelled rows and the round early stopping keeps."""
    curve = collect_small(labelled_round_aucs(rows, ens).select("round", "auc"), 1_000_000)
    pairs = [(r["round"], r.auc) for r in curve]
    return pairs, trees.best_round(pairs, patience)


def early_stopping(records: DataFrame, ens: trees.Ensemble, patience: int = 50) -> tuple[DataFrame, int]:
    """Per-round AUC table and the round early stopping keeps."""
    curve = round_aucs(records, ens)
    rows = collect_small(curve.select("round", "auc"), 1_000_000)
    best = trees.best_round([(r["round"], r.auc) for r in rows], patience)
    spark = records.sparkSession
    table_ = spark.createDataFrame([(ens.model_id, r["round"], r.auc) for r in rows],
                                   "model_id string, round int, auc double")
    return table_.withColumn("best_round", F.lit(best)), best


def early_stopping_curve(spark: SparkSession, base_dir: str, patience: int = 50) -> DataFrame:
    """Validation AUC per boosting round of every stored ensemble, with the round kept."""
    records = records_once(spark, base_dir)
    curves = [early_stopping(records, ensemble(spark, base_dir, m), patience)[0] for m in model_ids(spark, base_dir)]
    return union_all(curves)


def score_best_round(spark: SparkSession, base_dir: str, patience: int = 50) -> DataFrame:
    """Every record scored by every ensemble truncated at its early-stopping round."""
    records = records_once(spark, base_dir)
    parts = []
    for m in model_ids(spark, base_dir):
        ens = ensemble(spark, base_dir, m)
        _, best = early_stopping(records, ens, patience)
        parts.append(score_records(records, ens, n_trees=best).withColumn("best_round", F.lit(best))
                     .select("record_id", "model_id", "best_round", "raw_score", "p1", "prediction"))
    return union_all(parts)


# ---------------------------------------------------------------------------
# SQL statements (DuckDB).

FEATURE_IMPORTANCE_SQL = """
WITH used AS (
  SELECT model_id, feature_index, count(*) AS n FROM tree_nodes WHERE feature_index IS NOT NULL GROUP BY ALL
)
SELECT f.model_id, f.feature_index, f.feature, coalesce(u.n, 0)::BIGINT AS importance
FROM model_features f LEFT JOIN used u USING (model_id, feature_index)
"""

TOP_FEATURES_SQL = f"""
WITH imp AS ({FEATURE_IMPORTANCE_SQL})
SELECT model_id, rank::INTEGER AS rank, feature, importance FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature) AS rank FROM imp
) WHERE rank <= 20
"""

# A model input computed from census record r by model_features row f.
FEATURE_RECIPE_SQL = """
CASE f.kind
  WHEN 'value' THEN (CASE f.source_column WHEN 'age' THEN r.age WHEN 'educational_num' THEN r.educational_num
                     WHEN 'capital_gain' THEN r.capital_gain WHEN 'capital_loss' THEN r.capital_loss
                     WHEN 'hours_per_week' THEN r.hours_per_week WHEN 'fnlwgt' THEN r.fnlwgt END)
  WHEN 'indicator' THEN (CASE WHEN (CASE f.source_column WHEN 'workclass' THEN r.workclass
                     WHEN 'education' THEN r.education WHEN 'marital_status' THEN r.marital_status
                     WHEN 'occupation' THEN r.occupation WHEN 'relationship' THEN r.relationship
                     WHEN 'race' THEN r.race WHEN 'gender' THEN r.gender
                     WHEN 'native_country' THEN r.native_country END) = f.level THEN 1.0 ELSE 0.0 END)
  WHEN 'above' THEN (CASE WHEN (CASE f.source_column WHEN 'age' THEN r.age
                     WHEN 'educational_num' THEN r.educational_num WHEN 'capital_gain' THEN r.capital_gain
                     WHEN 'capital_loss' THEN r.capital_loss WHEN 'hours_per_week' THEN r.hours_per_week END)
                     > f.cut THEN 1.0 ELSE 0.0 END)
END
"""

# Feature values per record and model.
_FEATURE_VALUES_SQL = """
rec AS (SELECT DISTINCT * FROM census_records),
fv AS (
  SELECT r.record_id, f.model_id, f.feature_index, """ + FEATURE_RECIPE_SQL + """ AS x
  FROM rec r CROSS JOIN model_features f
)
"""

# Walk every (record_id, model_id) start row of table "starts" down its model's trees using
# feature values "fv"; "leaf_sum" adds the reached leaves.
WALK_SQL = """
walk AS (
  SELECT s.record_id, t.model_id, t.tree_id, 0 AS node_id
  FROM starts s JOIN (SELECT DISTINCT model_id, tree_id FROM tree_nodes) t ON t.model_id = s.model_id
  UNION ALL
  SELECT w.record_id, w.model_id, w.tree_id,
         CASE WHEN fv.x IS NULL THEN CASE WHEN n.missing_left THEN n.left_child ELSE n.right_child END
              WHEN fv.x <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN fv ON fv.record_id = w.record_id AND fv.model_id = w.model_id AND fv.feature_index = n.feature_index
  WHERE n.feature_index IS NOT NULL
),
leaf_sum AS (
  SELECT w.record_id, w.model_id, sum(n.leaf_value) AS raw_score
  FROM walk w JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature_index IS NULL GROUP BY ALL
)
"""

# Every record walked down every tree of every model; the reached leaves are summed.
SCORE_ROWS_SQL = "WITH RECURSIVE " + _FEATURE_VALUES_SQL + """,
walk AS (
  SELECT r.record_id, t.model_id, t.tree_id, 0 AS node_id
  FROM rec r CROSS JOIN (SELECT DISTINCT model_id, tree_id FROM tree_nodes) t
  UNION ALL
  SELECT w.record_id, w.model_id, w.tree_id,
         CASE WHEN fv.x IS NULL THEN CASE WHEN n.missing_left THEN n.left_child ELSE n.right_child END
              WHEN fv.x <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN fv ON fv.record_id = w.record_id AND fv.model_id = w.model_id AND fv.feature_index = n.feature_index
  WHERE n.feature_index IS NOT NULL
),
raw AS (
  SELECT w.record_id, w.model_id, sum(n.leaf_value) AS raw_score
  FROM walk w JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature_index IS NULL GROUP BY ALL
)
SELECT record_id, model_id, raw_score, 1 / (1 + exp(-raw_score)) AS p1,
       CASE WHEN raw_score > 0 THEN 1 ELSE 0 END::INTEGER AS prediction
FROM raw
"""

# Leaf value of every record in every tree, from the same walk as SCORE_ROWS_SQL.
_LEAVES_SQL = SCORE_ROWS_SQL[:SCORE_ROWS_SQL.index("raw AS (")] + """
leaves AS (
  SELECT w.record_id, w.model_id, w.tree_id, n.leaf_value
  FROM walk w JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature_index IS NULL
),
-- Scores add each record's leaves in tree order, one after another, as a running sum would.
seq AS (SELECT record_id, model_id, list(leaf_value ORDER BY tree_id) AS vals FROM leaves GROUP BY ALL),
cum AS (
  SELECT record_id, model_id, r AS round, list_sum(vals[1:r]) AS score
  FROM seq, LATERAL (SELECT unnest(range(1, len(vals) + 1)) AS r)
),
lab AS (SELECT record_id, CASE WHEN income LIKE '%>50K%' THEN 1 ELSE 0 END AS label FROM rec WHERE income IS NOT NULL),
s AS (
  SELECT model_id, round, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM cum JOIN lab USING (record_id) GROUP BY ALL
),
r AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_id, round ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s
),
curve AS (
  SELECT model_id, round,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
  FROM r GROUP BY model_id, round
),
marks AS (
  SELECT *, auc > coalesce(max(auc) OVER (PARTITION BY model_id ORDER BY round
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS improves
  FROM curve
),
last_best AS (
  SELECT *, max(CASE WHEN improves THEN round END) OVER (PARTITION BY model_id ORDER BY round
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
  FROM marks
),
stop AS (
  SELECT model_id, coalesce(min(CASE WHEN round - best_so_far >= 50 THEN round END), max(round)) AS stop_round
  FROM last_best GROUP BY model_id
),
best AS (
  SELECT l.model_id, l.best_so_far AS best_round FROM last_best l JOIN stop s
  ON l.model_id = s.model_id AND l.round = s.stop_round
)
"""

EARLY_STOPPING_CURVE_SQL = _LEAVES_SQL + """
SELECT c.model_id, c.round::INTEGER AS round, c.auc, b.best_round::INTEGER AS best_round
FROM curve c JOIN best b USING (model_id)
"""

SCORE_BEST_ROUND_SQL = _LEAVES_SQL + """,
raw AS (
  SELECT c.record_id, c.model_id, b.best_round, c.score AS raw_score
  FROM cum c JOIN best b ON c.model_id = b.model_id AND c.round = b.best_round
)
SELECT record_id, model_id, best_round::INTEGER AS best_round, raw_score, 1 / (1 + exp(-raw_score)) AS p1,
       CASE WHEN raw_score > 0 THEN 1 ELSE 0 END::INTEGER AS prediction
FROM raw
"""

"""Explanation jobs: Shapley contributions, top features, prompts, and the private model's errors."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.functions.columns import fixed_4
from tabaudit.functions.joins import join_rows
from tabaudit.operators import completion, errors, fairness, shap, trees
from tabaudit.plans.models import ensemble, spread_records
from tabaudit.plans.prep import CensusPrep
from tabaudit.plans.privacy import MAIN_PLAN, private_rows
from tabaudit.session import materialize
from tabaudit.sources.tables import records_once

PRIVATE_MODEL = "gbt-private-a"

# The two lines that open every explanation prompt.
PROMPT_INSTRUCTION = ("Explain the model's prediction for the chosen instance in simple terms, "
                      "highlighting the most important features and their contributions:")
PROMPT_LEAD = "Based on the model's analysis, the features that had the most impact on the prediction were as follows:"


def contribution_arrays(rows: DataFrame, ens: trees.Ensemble, overrides: dict[str, Column] | None = None) -> DataFrame:
    """Adds ``contributions`` (one entry per model feature) and ``base_value``."""
    return shap.with_contributions(trees.spread(rows), ens, overrides)


def prompt_text(top: Column) -> Column:
    """The explanation prompt for an array of (feature, contribution) entries in rank order."""
    lines = F.transform(top, lambda e: F.concat(
        F.lit("- "), e["feature"], F.lit(": "), fixed_4(e["contribution"]), F.lit(" contribution\n")))
    return F.concat(F.lit(PROMPT_INSTRUCTION + "\n" + PROMPT_LEAD + "\n"), F.array_join(lines, ""))


def shapley_contributions(spark: SparkSession, base_dir: str, model_id: str = PRIVATE_MODEL) -> DataFrame:
    """Every record's log-odds contribution of every model feature, with the base value."""
    ens = ensemble(spark, base_dir, model_id)
    rows = contribution_arrays(spread_records(spark, base_dir), ens)
    names = F.array(*[F.lit(n) for n in ens.names])
    return rows.select("record_id", F.lit(model_id).alias("model_id"), "base_value",
                       F.inline(F.arrays_zip(names.alias("feature"), F.col("contributions").alias("contribution")))) \
        .select("record_id", "model_id", "feature", "contribution", "base_value")


def _top(spark: SparkSession, base_dir: str, n: int, model_id: str) -> DataFrame:
    ens = ensemble(spark, base_dir, model_id)
    rows = contribution_arrays(spread_records(spark, base_dir), ens)
    return rows.select("record_id", F.lit(model_id).alias("model_id"),
                       shap.top_udf(ens.names, n)("contributions").alias("top"))


def top_contributions(spark: SparkSession, base_dir: str, n: int = 5, model_id: str = PRIVATE_MODEL) -> DataFrame:
    """Each record's n largest contributions by absolute value, signs kept.

    Each row is ranked where its contributions are computed, so no shuffle is needed.
    """
    top = _top(spark, base_dir, n, model_id)
    return top.select("record_id", "model_id", F.posexplode("top").alias("pos", "e")).select(
        "record_id", "model_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.feature").alias("feature"),
        F.col("e.contribution").alias("contribution"))


def explanation_prompts(spark: SparkSession, base_dir: str, model_id: str = PRIVATE_MODEL) -> DataFrame:
    """The language-model prompt explaining each record's top five contributions."""
    top = _top(spark, base_dir, 5, model_id)
    return top.select("record_id", "model_id", prompt_text(F.col("top")).alias("prompt"))


def global_contributions(spark: SparkSession, base_dir: str, model_id: str = PRIVATE_MODEL) -> DataFrame:
    """Mean absolute summed contribution of each census column's features, ranked."""
    ens = ensemble(spark, base_dir, model_id)
    rows = contribution_arrays(spread_records(spark, base_dir), ens)
    by_column: dict[str, list[int]] = {}
    for s in ens.features:
        by_column.setdefault(s.source, []).append(s.index)
    sums = rows.select(shap.sums_udf(list(by_column.values()))("contributions").alias("sums"))
    means = sums.agg(*[F.avg(F.col("sums")[i]).alias(c) for i, c in enumerate(by_column)])
    long = means.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("importance")) for c in by_column])))
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("importance"), "column_name")
    return long.select(F.lit(model_id).alias("model_id"), "column_name", "importance",
                       F.row_number().over(w).cast("int").alias("rank"))


# --- The private model's errors --------------------------------------------------

def private_scored(spark: SparkSession, base_dir: str, key: str | None = None,
                   model_id: str = PRIVATE_MODEL) -> tuple[DataFrame, trees.Ensemble]:
    """Clean rows scored by the private model with their noised age and sex flags.

    Each private row is joined to its stored census record for the other
    inputs; the label is the clean row's income_class.
    """
    prep = CensusPrep(spark, base_dir)
    priv = private_rows(spark, base_dir, MAIN_PLAN, key, prep).select(
        "record_id", F.col("income_class").alias("label"), "age_binary", "sex_Male",
        "age_binary_private", "sex_Male_private")
    joined = join_rows(priv, records_once(spark, base_dir), "record_id")
    ens = ensemble(spark, base_dir, model_id)
    overrides = {"age_binary": F.col("age_binary_private"), "sex_Male": F.col("sex_Male_private")}
    scored = trees.with_scores(joined, ens, overrides=overrides).drop(*[c for c in joined.columns if c not in (
        "record_id", "label", "age_binary", "sex_Male", "age_binary_private", "sex_Male_private")])
    from tabaudit.session import materialize
    return materialize(errors.with_confidence(scored), spark, "private_scores"), ens


def _private_confident(spark: SparkSession, base_dir: str, key: str | None = None):
    scored, ens = private_scored(spark, base_dir, key)
    conf = errors.confident_errors(scored, [], 0.75)
    conf = conf.withColumn("age_binary_changed", F.col("age_binary") != F.col("age_binary_private")) \
        .withColumn("sex_Male_changed", F.col("sex_Male") != F.col("sex_Male_private"))
    return scored, conf, ens


def privacy_impact(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """For each confident error of the private model, whether noise changed each sensitive flag."""
    _, conf, _ = _private_confident(spark, base_dir, key)
    return conf.select("record_id", "confidence", "age_binary_changed", "sex_Male_changed")


def error_summary(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """One row: rows, errors, the confidence cut, confident errors and how often noise touched them."""
    scored, conf, _ = _private_confident(spark, base_dir, key)
    totals = scored.agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                        F.count_if(F.col("wrong")).cast("long").alias("n_errors"))
    cut = errors.percentile_cut(scored.where(F.col("wrong")), [], "confidence", 0.75)
    hits = conf.agg(F.count(F.lit(1)).cast("long").alias("n_confident_errors"),
                    (F.lit(100.0) * F.avg(F.col("age_binary_changed").cast("double"))).alias("pct_age_changed"),
                    (F.lit(100.0) * F.avg(F.col("sex_Male_changed").cast("double"))).alias("pct_sex_changed"))
    out = totals.crossJoin(cut.select("threshold")) if cut.limit(1).count() else \
        totals.withColumn("threshold", F.lit(None).cast("double"))
    return out.crossJoin(hits).select("n_rows", "n_errors", "threshold", "n_confident_errors",
                                      "pct_age_changed", "pct_sex_changed")


def audit_true_attributes(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Fairness of the private model on the noised and on the true intersectional groups."""
    scored, _ = private_scored(spark, base_dir, key)
    parts = []
    for basis, age, sex in (("noisy", "age_binary_private", "sex_Male_private"), ("true", "age_binary", "sex_Male")):
        priv = (F.col(age) == 1) & (F.col(sex) == 1)
        parts.append(fairness.two_group_parity(scored, [], priv, ~priv).withColumn("basis", F.lit(basis)))
    out = parts[0].unionByName(parts[1])
    return out.select("basis", "n_privileged", "n_unprivileged", "rate_privileged", "rate_unprivileged",
                      "disparate_impact", "parity_difference")


def confident_error_explanations(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Prompts for the private model's confident errors, from contributions on the noised inputs.

    The five ranked contributions are kept beside each prompt.
    """
    _, conf, ens = _private_confident(spark, base_dir, key)
    overrides = {"age_binary": F.col("age_binary_private"), "sex_Male": F.col("sex_Male_private")}
    rows = contribution_arrays(join_rows(conf, records_once(spark, base_dir), "record_id"), ens, overrides)
    rows = rows.withColumn("top_contributions", shap.top_udf(ens.names, 5)("contributions"))
    return rows.select("record_id", "confidence", "age_binary_changed", "sex_Male_changed",
                       prompt_text(F.col("top_contributions")).alias("prompt"), "top_contributions")


def confident_error_prompts(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """The prompt of each confident error of the private model, with its noise flags.

    The shared folder keeps the prompts with the contributions behind them.
    """
    return materialize(confident_error_explanations(spark, base_dir, key), spark, "error_explanations").select(
        "record_id", "confidence", "age_binary_changed", "sex_Male_changed", "prompt")


def quote_strongest_feature(prompt: str, max_tokens: int, temperature: float) -> str:
    """Stand-in where no language model can be reached: quotes the prompt's strongest feature; busy if it is negative."""
    line = prompt.split("\n")[2]
    return json.dumps({"error": "busy"} if ": -" in line else {"choices": [{"text": f"\n{line}\n"}]})


def generate_explanations(spark: SparkSession, base_dir: str, send: Callable[..., str] = quote_strongest_feature,
                          key: str | None = None, timeout_s: float = 60.0) -> DataFrame:
    """A language model's answer to the prompt of each confident error of the private model.

    ``send(prompt, max_tokens=..., temperature=...)`` returns the JSON body of a reply.  A failed or late
    call, or a reply without a text, leaves the explanation null.  The shared folder keeps each answer
    with its prompt and contributions, so that every prompt's answer is asked for and stored once.
    """
    prompts = materialize(confident_error_explanations(spark, base_dir, key), spark, "error_prompts")
    answers = completion.generate_explanations(prompts, completion.text_of_reply(send), timeout_s=timeout_s)
    return materialize(answers, spark, "generated_explanations").select(
        "record_id", "age_binary_changed", "sex_Male_changed", "prompt", "explanation")


# --- Effects and counterfactuals ----------------------------------------------------

PLAIN_MODEL = "gbt-plain-a"


def accumulated_local_effects(spark: SparkSession, base_dir: str, model_id: str = PLAIN_MODEL,
                              k: int = 10) -> DataFrame:
    """ALE of each numeric model input on p1 over its exact quantile bins."""
    from tabaudit.operators import effects
    return effects.accumulated_local_effects(spread_records(spark, base_dir), ensemble(spark, base_dir, model_id), k)


def approx_accumulated_local_effects(spark: SparkSession, base_dir: str, model_id: str = PLAIN_MODEL,
                                     k: int = 10) -> DataFrame:
    """ALE with sketch-based quantile edges, for very large tables."""
    from tabaudit.operators import effects
    return effects.accumulated_local_effects(spread_records(spark, base_dir), ensemble(spark, base_dir, model_id), k,
                                             approx=True)


def model_columns(spark: SparkSession, base_dir: str, ens: trees.Ensemble) -> tuple[list[str], list[str]]:
    """The stored census columns the model reads, in table order, and those that may not change."""
    from tabaudit.sources.tables import collect_small, census_records, feature_roles
    order = census_records(spark, base_dir).columns
    used = {s.source for s in ens.features}
    columns = [c for c in order if c in used]
    roles = collect_small(feature_roles(spark, base_dir).select("column_name", "immutable"), 1000)
    immutable = [r.column_name.replace("-", "_") for r in roles if r.immutable]
    return columns, [c for c in columns if c in immutable]


def counterfactuals(spark: SparkSession, base_dir: str, model_id: str = PRIVATE_MODEL, k: int = 3, beam: int = 4) -> DataFrame:
    """Up to k small edits per record that flip the model's prediction, never touching immutable columns."""
    from tabaudit.operators import counterfactuals as cf
    ens = ensemble(spark, base_dir, model_id)
    columns, immutable = model_columns(spark, base_dir, ens)
    return cf.counterfactuals(spread_records(spark, base_dir), ens, columns, immutable, k, beam=beam)


def counterfactual_search_stats(spark: SparkSession, base_dir: str, model_id: str = PRIVATE_MODEL, k: int = 3, beam: int = 4) -> DataFrame:
    """How many edits of one to three columns each record has, how many flip its prediction, and how many of them the search finds."""
    from tabaudit.operators import counterfactuals as cf
    ens = ensemble(spark, base_dir, model_id)
    columns, immutable = model_columns(spark, base_dir, ens)
    return cf.search_statistics(spread_records(spark, base_dir), ens, columns, immutable, k, beam=beam)


def counterfactual_diff(spark: SparkSession, base_dir: str, model_id: str = PRIVATE_MODEL, k: int = 3) -> DataFrame:
    """Each record stacked with its counterfactuals, one row per column, changed cells marked."""
    from tabaudit.operators import counterfactuals as cf
    ens = ensemble(spark, base_dir, model_id)
    columns, immutable = model_columns(spark, base_dir, ens)
    from tabaudit.session import materialize
    records = records_once(spark, base_dir)
    found = materialize(cf.counterfactuals(records, ens, columns, immutable, k), spark, "counterfactuals")
    return cf.counterfactual_cells(records, found, columns)


def lime_weights(spark: SparkSession, base_dir: str, model_id: str = PRIVATE_MODEL, samples: int = 200) -> DataFrame:
    """Each record's local surrogate weights per model column (LIME), from seeded perturbations."""
    from tabaudit.operators import lime
    ens = ensemble(spark, base_dir, model_id)
    columns, _ = model_columns(spark, base_dir, ens)
    return lime.lime_weights(spread_records(spark, base_dir), ens, columns, samples)


# ---------------------------------------------------------------------------
# SQL statements (DuckDB) of the private model's error analysis.  The noised
# flags use the demonstration key's draws (see the privacy statements); the
# private model is walked with those flags in place of its age_binary and
# sex_Male inputs.

def _private_scored_sql() -> str:
    from tabaudit.plans.census import CLEAN_TABLE_SQL
    from tabaudit.plans.models import FEATURE_RECIPE_SQL, WALK_SQL
    from tabaudit.plans.privacy import _draw_sql, _noised_sql
    return f"""
WITH RECURSIVE clean AS ({CLEAN_TABLE_SQL}),
m AS (SELECT quantile_cont(age, 0.5) AS med FROM clean),
fl AS (
  SELECT record_id, income_class AS label, CASE WHEN sex = 'Male' THEN 1 ELSE 0 END AS sex_Male,
         CASE WHEN age > (SELECT med FROM m) THEN 1 ELSE 0 END AS age_binary
  FROM clean
),
plan AS (
  SELECT max(CASE WHEN column_name = 'age_binary' THEN p END) AS pa, max(CASE WHEN column_name = 'age_binary' THEN q END) AS qa,
         max(CASE WHEN column_name = 'sex_Male' THEN p END) AS ps, max(CASE WHEN column_name = 'sex_Male' THEN q END) AS qs
  FROM noise_plans WHERE plan_id = '{MAIN_PLAN}'
),
d AS (SELECT *, {_draw_sql("age_binary")} AS ua, {_draw_sql("sex_Male")} AS us FROM fl),
pv AS (SELECT record_id, label, age_binary, sex_Male, {_noised_sql("pa", "qa", "ps", "qs")} FROM d CROSS JOIN plan),
rec AS (SELECT DISTINCT * FROM census_records),
starts AS (SELECT record_id, '{PRIVATE_MODEL}' AS model_id FROM pv),
fv AS (
  SELECT p.record_id, f.model_id, f.feature_index,
         CASE f.feature WHEN 'age_binary' THEN p.age_binary_private WHEN 'sex_Male' THEN p.sex_Male_private
              ELSE {FEATURE_RECIPE_SQL} END AS x
  FROM pv p JOIN rec r USING (record_id)
  CROSS JOIN (SELECT * FROM model_features WHERE model_id = '{PRIVATE_MODEL}') f
),
{WALK_SQL},
scored AS (
  SELECT p.*, l.raw_score, 1 / (1 + exp(-l.raw_score)) AS p1,
         CASE WHEN l.raw_score > 0 THEN 1 ELSE 0 END AS prediction
  FROM pv p JOIN leaf_sum l USING (record_id)
),
sc AS (SELECT *, greatest(p1, 1 - p1) AS confidence, prediction <> label AS wrong FROM scored),
cut AS (SELECT quantile_cont(confidence, 0.75) AS threshold FROM sc WHERE wrong),
conf AS (
  SELECT sc.*, age_binary <> age_binary_private AS age_binary_changed, sex_Male <> sex_Male_private AS sex_Male_changed
  FROM sc CROSS JOIN cut WHERE wrong AND confidence >= threshold
)
"""


PRIVACY_IMPACT_SQL = _private_scored_sql() + """
SELECT record_id, confidence, age_binary_changed, sex_Male_changed FROM conf
"""

ERROR_SUMMARY_SQL = _private_scored_sql() + """
SELECT (SELECT count(*) FROM sc)::BIGINT AS n_rows, (SELECT count(*) FILTER (WHERE wrong) FROM sc)::BIGINT AS n_errors,
       (SELECT threshold FROM cut) AS threshold, (SELECT count(*) FROM conf)::BIGINT AS n_confident_errors,
       (SELECT 100 * avg(CASE WHEN age_binary_changed THEN 1.0 ELSE 0.0 END) FROM conf)::DOUBLE AS pct_age_changed,
       (SELECT 100 * avg(CASE WHEN sex_Male_changed THEN 1.0 ELSE 0.0 END) FROM conf)::DOUBLE AS pct_sex_changed
"""

AUDIT_TRUE_ATTRIBUTES_SQL = _private_scored_sql() + """,
b AS (
  SELECT 'noisy' AS basis, (age_binary_private = 1 AND sex_Male_private = 1) AS priv, prediction FROM sc
  UNION ALL
  SELECT 'true', (age_binary = 1 AND sex_Male = 1), prediction FROM sc
),
g AS (
  SELECT basis, count(*) FILTER (WHERE priv) AS n_privileged, count(*) FILTER (WHERE NOT priv) AS n_unprivileged,
         count(*) FILTER (WHERE priv AND prediction = 1) AS pp, count(*) FILTER (WHERE NOT priv AND prediction = 1) AS up
  FROM b GROUP BY basis
),
r AS (
  SELECT basis, n_privileged::BIGINT AS n_privileged, n_unprivileged::BIGINT AS n_unprivileged,
         CASE WHEN n_privileged > 0 THEN pp / n_privileged END AS rate_privileged,
         CASE WHEN n_unprivileged > 0 THEN up / n_unprivileged END AS rate_unprivileged
  FROM g
)
SELECT *, CASE WHEN rate_privileged <> 0 THEN rate_unprivileged / rate_privileged END AS disparate_impact,
       rate_unprivileged - rate_privileged AS parity_difference
FROM r
"""

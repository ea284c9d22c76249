"""Privacy jobs: randomized response on the sensitive flags and the distortion it causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.functions.columns import flag, safe_ratio
from tabaudit.functions.draws import DEMO_KEY, keyed_uniform, noise_key
from tabaudit.functions.ranks import union_all
from tabaudit.operators import privacy
from tabaudit.plans.census import CLEAN_TABLE_SQL
from tabaudit.plans.decisions import AUDIT_SQL, audit_rows
from tabaudit.plans.features import INTERSECT_GROUPS_SQL
from tabaudit.plans.prep import CensusPrep
from tabaudit.session import materialize
from tabaudit.sources.tables import collect_small, table

MAIN_PLAN = "rr_090"
SENSITIVE = ["age_binary", "sex_Male"]
#: Text columns that the private table holds without noise.
OPEN_COLUMNS = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "native_country"]


def noise_plan(spark: SparkSession, base_dir: str, plan_id: str) -> dict[str, tuple[float, float]]:
    """column -> (p, q) of one plan in noise_plans."""
    rows = collect_small(table(spark, base_dir, "noise_plans").where(F.col("plan_id") == plan_id), 1000)
    if not rows:
        raise ValueError(f"no noise plan {plan_id}")
    return {r.column_name: (r.p, r.q) for r in rows}


def private_rows(spark: SparkSession, base_dir: str, plan_id: str = MAIN_PLAN,
                 key: str | None = None, prep: CensusPrep | None = None) -> DataFrame:
    """Clean rows with their true flags and the flags noised under ``plan_id``."""
    prep = prep or CensusPrep(spark, base_dir)
    plan = noise_plan(spark, base_dir, plan_id)
    return privacy.privatize(prep.with_flags(), noise_key(spark, key), plan)


def randomized_response(spark: SparkSession, base_dir: str, plan_id: str = MAIN_PLAN,
                        key: str | None = None) -> DataFrame:
    """One row per clean row and planned column: the true and the noised 0/1 value."""
    plan = noise_plan(spark, base_dir, plan_id)
    rows = CensusPrep(spark, base_dir).with_flags()
    k = noise_key(spark, key)
    parts = [rows.select("record_id", F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value"),
                         privacy.randomized_response(F.col(c), keyed_uniform(k, c, F.col("record_id")), p, q)
                         .alias("value_private"))
             for c, (p, q) in plan.items()]
    return union_all(parts)


def privatize_table(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """The private table, written to the shared folder: age_binary and sex_Male noised independently at p = q = 0.9."""
    rows = private_rows(spark, base_dir, MAIN_PLAN, key)
    return materialize(rows.select("record_id", "age_binary", "sex_Male", "age_binary_private", "sex_Male_private"),
                       spark, "private_table")


def crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows counted by (age_binary, sex_Male), all four cells."""
    return privacy.crosstab(CensusPrep(spark, base_dir).with_flags(), "age_binary", "sex_Male")


def crosstab_cell_errors(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """True and noised counts of each crosstab cell, with signed and percentage error."""
    rows = private_rows(spark, base_dir, MAIN_PLAN, key)
    return privacy.cell_errors(rows, "age_binary", "sex_Male", "age_binary_private", "sex_Male_private")


def crosstab_marginal_errors(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """True and noised totals of each flag value, with signed and percentage error."""
    rows = private_rows(spark, base_dir, MAIN_PLAN, key)
    return privacy.marginal_counts(rows, [(c, f"{c}_private") for c in SENSITIVE])


def value_count_shift(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Rows above the median age and female rows, before and after noise."""
    rows = private_rows(spark, base_dir, MAIN_PLAN, key)
    agg = rows.agg(
        F.count_if(F.col("age_binary") == 1).alias("a0"), F.count_if(F.col("age_binary_private") == 1).alias("a1"),
        F.count_if(F.col("sex_Male") == 0).alias("f0"), F.count_if(F.col("sex_Male_private") == 0).alias("f1"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("age_binary_1").alias("measure"), F.col("a0").cast("long").alias("n_original"),
                 F.col("a1").cast("long").alias("n_private")),
        F.struct(F.lit("female").alias("measure"), F.col("f0").cast("long").alias("n_original"),
                 F.col("f1").cast("long").alias("n_private")))))


def privacy_sweep(spark: SparkSession, base_dir: str, key: str | None = None, target_pct: float = 10.0) -> DataFrame:
    """Budget and worst marginal error of every 'sweep_' plan, in one pass over the rows.

    All plans reuse each cell's keyed draw, so one projection evaluates every
    plan and one aggregate counts every marginal.
    """
    plans_rows = collect_small(table(spark, base_dir, "noise_plans").where(F.col("plan_id").startswith("sweep_")),
                               10_000)
    plans: dict[str, dict[str, tuple[float, float]]] = {}
    for r in plans_rows:
        plans.setdefault(r.plan_id, {})[r.column_name] = (r.p, r.q)
    rows = CensusPrep(spark, base_dir).with_flags()
    k = noise_key(spark, key)
    draws = {c: keyed_uniform(k, c, F.col("record_id")) for c in SENSITIVE}
    aggs = []
    for i, (pid, plan) in enumerate(sorted(plans.items())):
        for c, (p, q) in plan.items():
            noisy = privacy.randomized_response(F.col(c), draws[c], p, q)
            for v in (0, 1):
                aggs.append(F.count_if(noisy == v).alias(f"p{i}__{c}__{v}"))
    for c in SENSITIVE:
        for v in (0, 1):
            aggs.append(F.count_if(F.col(c) == v).alias(f"o__{c}__{v}"))
    wide = rows.agg(*aggs).collect()[0]
    out = []
    for i, (pid, plan) in enumerate(sorted(plans.items())):
        errs = []
        for c in plan:
            for v in (0, 1):
                n_orig = wide[f"o__{c}__{v}"]
                n_priv = wide[f"p{i}__{c}__{v}"]
                if n_orig:
                    errs.append(abs(100.0 * (n_priv - n_orig) / n_orig))
        ps = {pq[0] for pq in plan.values()}
        qs = {pq[1] for pq in plan.values()}
        p, q = min(ps), min(qs)
        eps = privacy.epsilon(p, q)
        worst = max(errs) if errs else None
        out.append((pid, float(p), float(q), eps, None if eps is None else 2 * eps, worst,
                    None if worst is None else worst <= target_pct))
    return spark.createDataFrame(out, "plan_id string, p double, q double, epsilon_attribute double, "
                                      "epsilon_total double, max_abs_error_pct double, within_target boolean")


def corrected_group_rates(rows: DataFrame, plan: dict[str, tuple[float, float]], by: str = "model_id") -> DataFrame:
    """Parity between rows whose true flags are all 1 and the others, from noised flags (``<flag>_private``) and predictions alone.

    Rows are counted by noised flags and prediction first; the few counts are then weighed.
    """
    flags = [f"{c}_private" for c in plan]
    counts = rows.groupBy(by, "prediction", *flags).agg(F.count(F.lit(1)).alias("rows"))
    weight = F.col("rows").cast("double")
    for flag_name, (p, q) in zip(flags, plan.values()):
        weight = weight * privacy.true_ones(F.col(flag_name), p, q)
    chosen = F.col("prediction") == 1
    sums = counts.groupBy(by).agg(
        F.sum("rows").alias("n"), F.sum(weight).alias("n_privileged"),
        F.sum(F.when(chosen, F.col("rows")).otherwise(0)).alias("_chosen"),
        F.sum(F.when(chosen, weight).otherwise(0.0 * weight)).alias("_chosen_privileged"))
    groups = sums.withColumn("n_unprivileged", F.col("n") - F.col("n_privileged")).withColumns({
        "rate_privileged": safe_ratio(F.col("_chosen_privileged"), F.col("n_privileged")),
        "rate_unprivileged": safe_ratio(F.col("_chosen") - F.col("_chosen_privileged"), F.col("n_unprivileged"))})
    return groups.select(
        by, "n", "n_privileged", "n_unprivileged", "rate_privileged", "rate_unprivileged",
        safe_ratio(F.col("rate_unprivileged"), F.col("rate_privileged")).alias("disparate_impact"),
        (F.col("rate_unprivileged") - F.col("rate_privileged")).alias("parity_difference"))


def noised_audit_rows(spark: SparkSession, base_dir: str, plan: dict[str, tuple[float, float]], key: str | None = None) -> DataFrame:
    """Audited decisions with the record's true and noised age and sex flags."""
    median = CensusPrep(spark, base_dir).median_age
    rows = audit_rows(spark, base_dir).where(F.col("prediction").isNotNull()).select(
        "record_id", "model_id", "prediction", flag(F.col("age") > F.lit(median)).alias("age_binary"),
        flag(F.col("gender") == "Male").alias("sex_Male"))
    return privacy.privatize(rows, noise_key(spark, key), plan)


def noise_corrected_fairness(spark: SparkSession, base_dir: str, plan_id: str = MAIN_PLAN, key: str | None = None) -> DataFrame:
    """Each scoring service's parity between older men and everyone else, estimated from noised flags and corrected for the noise."""
    plan = noise_plan(spark, base_dir, plan_id)
    return corrected_group_rates(noised_audit_rows(spark, base_dir, plan, key), plan)


def level_certainty(rows: DataFrame, flags: dict[str, float], columns: list[str]) -> DataFrame:
    """For every flag, column and value: how often the best guess of the flag from that value alone is right.

    ``exposed`` marks values that tell more than the given chance of each flag.  One pass counts all flags and columns:
    values are unpivoted and added up before the shuffle.
    """
    cells = rows.select(*flags, F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns])))
    counts = cells.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"), *[F.sum(flag_name).alias(flag_name) for flag_name in flags])
    each = counts.select("column_name", "level", "n", F.inline(F.array(*[
        F.struct(F.lit(name).alias("flag"), F.col(name).cast("long").alias("n_one"), F.lit(chance).alias("_chance")) for name, chance in flags.items()])))
    certainty = F.greatest("n_one", F.col("n") - F.col("n_one")) / F.col("n")
    return each.select("flag", "column_name", "level", "n", "n_one", certainty.alias("certainty"), (certainty > F.col("_chance")).alias("exposed"))


def attribute_leakage(spark: SparkSession, base_dir: str, plan_id: str = MAIN_PLAN) -> DataFrame:
    """Values of the private table's open columns that give away a person's sex or age group more surely than the noised flag does."""
    plan = noise_plan(spark, base_dir, plan_id)
    return level_certainty(CensusPrep(spark, base_dir).with_flags(), {c: max(plan[c]) for c in SENSITIVE}, OPEN_COLUMNS)


# ---------------------------------------------------------------------------
# SQL statements (DuckDB).

CROSSTAB_SQL = f"""
WITH f AS ({INTERSECT_GROUPS_SQL}),
g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS t(age_binary, sex_Male)),
c AS (SELECT age_binary, sex_Male, count(*) AS n FROM f GROUP BY ALL)
SELECT g.age_binary::INTEGER AS age_binary, g.sex_Male::INTEGER AS sex_Male, coalesce(c.n, 0)::BIGINT AS n
FROM g LEFT JOIN c USING (age_binary, sex_Male)
"""

# With the demonstration key, DuckDB reproduces the keyed draws exactly: the
# first 13 hex digits of SHA-256 over (key, column, record_id) joined by
# the unit separator, divided by 2^52.  These statements hold only while no
# secret key is configured.


def _draw_sql(column: str) -> str:
    return (f"('0x' || substr(sha256(concat_ws(chr(31), '{DEMO_KEY}', '{column}', CAST(record_id AS VARCHAR))), "
            f"1, 13))::BIGINT / 4503599627370496.0")


def _noised_sql(p_age: str, q_age: str, p_sex: str, q_sex: str) -> str:
    return f"""
CASE WHEN age_binary = 1 THEN CASE WHEN ua < {p_age} THEN 1 ELSE 0 END
     ELSE CASE WHEN ua < {q_age} THEN 0 ELSE 1 END END AS age_binary_private,
CASE WHEN sex_Male = 1 THEN CASE WHEN us < {p_sex} THEN 1 ELSE 0 END
     ELSE CASE WHEN us < {q_sex} THEN 0 ELSE 1 END END AS sex_Male_private"""


_PRIVATE_SQL = f"""
WITH f AS ({INTERSECT_GROUPS_SQL}),
plan AS (
  SELECT max(CASE WHEN column_name = 'age_binary' THEN p END) AS pa, max(CASE WHEN column_name = 'age_binary' THEN q END) AS qa,
         max(CASE WHEN column_name = 'sex_Male' THEN p END) AS ps, max(CASE WHEN column_name = 'sex_Male' THEN q END) AS qs
  FROM noise_plans WHERE plan_id = '{MAIN_PLAN}'
),
d AS (SELECT record_id, age_binary, sex_Male, {_draw_sql("age_binary")} AS ua, {_draw_sql("sex_Male")} AS us FROM f),
pv AS (SELECT record_id, age_binary, sex_Male, {_noised_sql("pa", "qa", "ps", "qs")} FROM d CROSS JOIN plan)
"""

PRIVATIZE_TABLE_SQL = _PRIVATE_SQL + """
SELECT record_id, age_binary, sex_Male, age_binary_private::INTEGER AS age_binary_private,
       sex_Male_private::INTEGER AS sex_Male_private
FROM pv
"""

RANDOMIZED_RESPONSE_SQL = _PRIVATE_SQL + """
SELECT record_id, 'age_binary' AS column_name, age_binary AS value, age_binary_private::INTEGER AS value_private FROM pv
UNION ALL
SELECT record_id, 'sex_Male', sex_Male, sex_Male_private::INTEGER FROM pv
"""

CROSSTAB_CELL_ERRORS_SQL = _PRIVATE_SQL + """,
g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS t(a, s)),
c AS (
  SELECT g.a, g.s,
         (SELECT count(*) FROM pv WHERE age_binary = g.a AND sex_Male = g.s) AS n_original,
         (SELECT count(*) FROM pv WHERE age_binary_private = g.a AND sex_Male_private = g.s) AS n_private
  FROM g
)
SELECT a::INTEGER AS age_binary, s::INTEGER AS sex_Male, n_original::BIGINT AS n_original,
       n_private::BIGINT AS n_private, (n_private - n_original)::BIGINT AS difference,
       CASE WHEN n_original > 0 THEN CAST(100 AS DOUBLE) * (n_private - n_original) / n_original END AS pct_error
FROM c
"""

CROSSTAB_MARGINAL_ERRORS_SQL = _PRIVATE_SQL + """,
m AS (
  SELECT 'age_binary' AS dimension, v AS value,
         (SELECT count(*) FROM pv WHERE age_binary = v) AS n_original,
         (SELECT count(*) FROM pv WHERE age_binary_private = v) AS n_private
  FROM (VALUES (0), (1)) AS t(v)
  UNION ALL
  SELECT 'sex_Male', v, (SELECT count(*) FROM pv WHERE sex_Male = v),
         (SELECT count(*) FROM pv WHERE sex_Male_private = v)
  FROM (VALUES (0), (1)) AS t(v)
)
SELECT dimension, value::INTEGER AS value, n_original::BIGINT AS n_original, n_private::BIGINT AS n_private,
       (n_private - n_original)::BIGINT AS difference,
       CASE WHEN n_original > 0 THEN CAST(100 AS DOUBLE) * (n_private - n_original) / n_original END AS pct_error
FROM m
"""

VALUE_COUNT_SHIFT_SQL = _PRIVATE_SQL + """
SELECT 'age_binary_1' AS measure, count(*) FILTER (WHERE age_binary = 1)::BIGINT AS n_original,
       count(*) FILTER (WHERE age_binary_private = 1)::BIGINT AS n_private FROM pv
UNION ALL
SELECT 'female', count(*) FILTER (WHERE sex_Male = 0)::BIGINT, count(*) FILTER (WHERE sex_Male_private = 0)::BIGINT
FROM pv
"""

PRIVACY_SWEEP_SQL = f"""
WITH f AS ({INTERSECT_GROUPS_SQL}),
plans AS (
  SELECT plan_id,
         max(CASE WHEN column_name = 'age_binary' THEN p END) AS pa, max(CASE WHEN column_name = 'age_binary' THEN q END) AS qa,
         max(CASE WHEN column_name = 'sex_Male' THEN p END) AS ps, max(CASE WHEN column_name = 'sex_Male' THEN q END) AS qs,
         min(p) AS p, min(q) AS q
  FROM noise_plans WHERE starts_with(plan_id, 'sweep_') GROUP BY plan_id
),
d AS (SELECT record_id, age_binary, sex_Male, {_draw_sql("age_binary")} AS ua, {_draw_sql("sex_Male")} AS us FROM f),
pv AS (SELECT plan_id, age_binary, sex_Male, {_noised_sql("pa", "qa", "ps", "qs")} FROM d CROSS JOIN plans),
m AS (
  SELECT plan_id,
         count(*) FILTER (WHERE age_binary = 0) AS oa0, count(*) FILTER (WHERE age_binary_private = 0) AS pa0,
         count(*) FILTER (WHERE age_binary = 1) AS oa1, count(*) FILTER (WHERE age_binary_private = 1) AS pa1,
         count(*) FILTER (WHERE sex_Male = 0) AS os0, count(*) FILTER (WHERE sex_Male_private = 0) AS ps0,
         count(*) FILTER (WHERE sex_Male = 1) AS os1, count(*) FILTER (WHERE sex_Male_private = 1) AS ps1
  FROM pv GROUP BY plan_id
),
e AS (
  SELECT plan_id, greatest(
    CASE WHEN oa0 > 0 THEN abs(CAST(100 AS DOUBLE) * (pa0 - oa0) / oa0) END,
    CASE WHEN oa1 > 0 THEN abs(CAST(100 AS DOUBLE) * (pa1 - oa1) / oa1) END,
    CASE WHEN os0 > 0 THEN abs(CAST(100 AS DOUBLE) * (ps0 - os0) / os0) END,
    CASE WHEN os1 > 0 THEN abs(CAST(100 AS DOUBLE) * (ps1 - os1) / os1) END) AS max_abs_error_pct
  FROM m
),
x AS (
  SELECT plans.plan_id, p, q,
         CASE WHEN p < 1 AND q < 1 THEN ln(greatest(p / (1 - q), q / (1 - p))) END AS epsilon_attribute,
         max_abs_error_pct
  FROM plans JOIN e USING (plan_id)
)
SELECT plan_id, p, q, epsilon_attribute, 2 * epsilon_attribute AS epsilon_total, max_abs_error_pct,
       max_abs_error_pct <= 10 AS within_target
FROM x
"""

# The true counts solve a system of four equations per service and prediction; written out for two flags.
NOISE_CORRECTED_FAIRNESS_SQL = AUDIT_SQL + f""",
plan AS (
  SELECT max(CASE WHEN column_name = 'age_binary' THEN p END) AS pa, max(CASE WHEN column_name = 'age_binary' THEN q END) AS qa,
         max(CASE WHEN column_name = 'sex_Male' THEN p END) AS ps, max(CASE WHEN column_name = 'sex_Male' THEN q END) AS qs
  FROM noise_plans WHERE plan_id = '{MAIN_PLAN}'
),
med AS (SELECT quantile_cont(age, 0.5) AS age FROM ({CLEAN_TABLE_SQL})),
d AS (
  SELECT model_id, prediction, coalesce(audit.age > med.age, false)::INTEGER AS age_binary, coalesce(gender = 'Male', false)::INTEGER AS sex_Male,
         {_draw_sql("age_binary")} AS ua, {_draw_sql("sex_Male")} AS us
  FROM audit CROSS JOIN med WHERE prediction IS NOT NULL
),
pv AS (SELECT model_id, prediction, pa, qa, ps, qs, {_noised_sql("pa", "qa", "ps", "qs")} FROM d CROSS JOIN plan),
c AS (
  SELECT model_id, prediction, any_value(pa) AS pa, any_value(qa) AS qa, any_value(ps) AS ps, any_value(qs) AS qs, count(*) AS n,
         count(*) FILTER (WHERE age_binary_private = 1) AS a1, count(*) FILTER (WHERE sex_Male_private = 1) AS s1,
         count(*) FILTER (WHERE age_binary_private = 1 AND sex_Male_private = 1) AS both1
  FROM pv GROUP BY model_id, prediction
),
t AS (
  SELECT model_id, prediction, n,
         (both1 - (1 - qa) * s1 - (1 - qs) * a1 + (1 - qa) * (1 - qs) * n) / ((pa + qa - 1) * (ps + qs - 1)) AS both_true
  FROM c
),
g AS (
  SELECT model_id, sum(n)::BIGINT AS n, sum(both_true) AS n_privileged, sum(n) - sum(both_true) AS n_unprivileged,
         sum(both_true * prediction) / nullif(sum(both_true), 0) AS rate_privileged,
         sum((n - both_true) * prediction) / nullif(sum(n) - sum(both_true), 0) AS rate_unprivileged
  FROM t GROUP BY model_id
)
SELECT *, rate_unprivileged / nullif(rate_privileged, 0) AS disparate_impact, rate_unprivileged - rate_privileged AS parity_difference FROM g
"""

ATTRIBUTE_LEAKAGE_SQL = f"""
WITH clean AS ({CLEAN_TABLE_SQL}),
v AS (
  UNPIVOT (SELECT record_id, {", ".join(OPEN_COLUMNS)} FROM clean) ON {", ".join(OPEN_COLUMNS)} INTO NAME column_name VALUE level
),
f AS (UNPIVOT (SELECT record_id, age_binary, sex_Male FROM ({INTERSECT_GROUPS_SQL})) ON age_binary, sex_Male INTO NAME flag VALUE value),
c AS (
  SELECT flag, column_name, level, count(*)::BIGINT AS n, sum(value)::BIGINT AS n_one FROM v JOIN f USING (record_id) GROUP BY ALL
)
SELECT c.*, greatest(n_one, n - n_one) / n AS certainty, greatest(n_one, n - n_one) / n > greatest(p, q) AS exposed
FROM c JOIN noise_plans ON plan_id = '{MAIN_PLAN}' AND noise_plans.column_name = flag
"""

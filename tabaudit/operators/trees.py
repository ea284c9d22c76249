"""Boosted-tree ensembles stored as node tables: features, scoring, importance.

A model is a node table (one row per node) plus an ordered feature list that
says how each model input is computed from a census record.  The node table
is small and fixed in size, so it is fetched once and shipped to every task;
rows never leave the executors.  Scoring walks all trees for a whole Arrow
batch at once with NumPy, which is far cheaper than one huge CASE
expression per tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tabaudit.sources.tables import collect_small

# A node table larger than this is not a model we ship to every task.
MAX_NODES = 2_000_000


@dataclass
class FeatureSpec:
    index: int
    name: str
    source: str
    kind: str
    level: str | None
    cut: float | None


@dataclass
class Ensemble:
    """Flat node arrays of one model; child links are global node positions."""

    model_id: str
    features: list[FeatureSpec]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    missing_left: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray
    tree_of: np.ndarray
    depth: int
    extra: dict = field(default_factory=dict)

    @property
    def n_trees(self) -> int:
        return len(self.roots)

    @property
    def n_features(self) -> int:
        return len(self.features)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.features]


def load_features(model_features: DataFrame, model_id: str) -> list[FeatureSpec]:
    rows = collect_small(model_features.where(F.col("model_id") == model_id), 100_000)
    specs = [FeatureSpec(r.feature_index, r.feature, r.source_column, r.kind, r.level,
                         None if r.cut is None else float(r.cut)) for r in rows]
    specs.sort(key=lambda s: s.index)
    if [s.index for s in specs] != list(range(len(specs))):
        raise ValueError(f"feature positions of {model_id} are not 0..n-1")
    return specs


def load_ensemble(model_features: DataFrame, tree_nodes: DataFrame, model_id: str) -> Ensemble:
    """Fetch one model's features and nodes and flatten them into arrays."""
    specs = load_features(model_features, model_id)
    nodes = tree_nodes.where(F.col("model_id") == model_id).select(
        "tree_id", "node_id", "feature_index", "threshold", "left_child", "right_child", "missing_left",
        "leaf_value", "cover")
    pdf = pd.DataFrame(collect_small(nodes, MAX_NODES), columns=nodes.columns)
    return ensemble_from_frame(model_id, specs, pdf)


def ensemble_from_frame(model_id: str, specs: list[FeatureSpec], pdf: pd.DataFrame) -> Ensemble:
    """Flatten a node table.  A split whose feature or child is missing ends the walk
    in an empty leaf worth 0, so a damaged tree never stops the job."""
    pdf = pdf.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    pos = {(int(t), int(n)): i for i, (t, n) in enumerate(zip(pdf.tree_id, pdf.node_id))}
    n = len(pdf)
    dead = n
    fidx = pd.to_numeric(pdf.feature_index, errors="coerce").to_numpy(dtype=np.float64)
    is_inner = ~np.isnan(fidx)
    feature = np.where(is_inner, np.nan_to_num(fidx, nan=-1), -1).astype(np.int64)
    left = np.full(n + 1, -1, dtype=np.int64)
    right = np.full(n + 1, -1, dtype=np.int64)
    lc = pd.to_numeric(pdf.left_child, errors="coerce").to_numpy(dtype=np.float64)
    rc = pd.to_numeric(pdf.right_child, errors="coerce").to_numpy(dtype=np.float64)
    for i in np.nonzero(is_inner)[0]:
        t = int(pdf.tree_id[i])
        left[i] = dead if np.isnan(lc[i]) else pos.get((t, int(lc[i])), dead)
        right[i] = dead if np.isnan(rc[i]) else pos.get((t, int(rc[i])), dead)
        if not 0 <= feature[i] < len(specs):
            left[i] = right[i] = dead
            feature[i] = 0
    trees = sorted({int(t) for t in pdf.tree_id})
    roots = np.array([pos.get((t, 0), dead) for t in trees], dtype=np.int64)
    depth = np.zeros(n + 1, dtype=np.int64)
    for i in range(n):
        if is_inner[i]:
            for c in (left[i], right[i]):
                if c != dead:
                    depth[c] = depth[i] + 1
    feature = np.append(feature, -1)
    leaf = pd.to_numeric(pdf.leaf_value, errors="coerce").to_numpy(dtype=np.float64)
    leaf = np.append(np.where(is_inner, 0.0, np.nan_to_num(leaf, nan=0.0)), 0.0)
    missing = np.array([False if pd.isna(v) else bool(v) for v in pdf.missing_left], dtype=bool)
    thr = pd.to_numeric(pdf.threshold, errors="coerce").to_numpy(dtype=np.float64)
    cover = pd.to_numeric(pdf.cover, errors="coerce").to_numpy(dtype=np.float64)
    return Ensemble(
        model_id=model_id, features=specs, roots=roots, feature=feature,
        threshold=np.append(thr, np.nan), left=left, right=right,
        missing_left=np.append(missing, False), leaf_value=leaf, cover=np.append(cover, 0.0),
        tree_of=np.append(pdf.tree_id.to_numpy(dtype=np.int64), -1),
        depth=int(depth.max()) + 1 if n else 0,
    )


def feature_columns(specs: list[FeatureSpec], column_map: dict[str, str] | None = None,
                    overrides: dict[str, Column] | None = None) -> list[Column]:
    """One double expression per model input, in model order.

    ``value`` is the source column's number (null stays null); ``indicator``
    is 1 when the source equals the level exactly; ``above`` is 1 when the
    source is strictly greater than the cut.  ``overrides`` replaces the
    expression of named features (e.g. noised flags).
    """
    column_map = column_map or {}
    overrides = overrides or {}
    out = []
    for s in specs:
        if s.name in overrides:
            out.append(overrides[s.name].cast("double").alias(f"_f{s.index}"))
            continue
        src = F.col(column_map.get(s.source, s.source))
        if s.kind == "value":
            e = src.cast("double")
        elif s.kind == "indicator":
            e = F.when(src == F.lit(s.level), F.lit(1.0)).otherwise(F.lit(0.0))
        elif s.kind == "above":
            e = F.when(src > F.lit(s.cut), F.lit(1.0)).otherwise(F.lit(0.0))
        else:
            raise ValueError(f"unknown feature kind {s.kind}")
        out.append(e.alias(f"_f{s.index}"))
    return out


def packed_inputs(specs: list[FeatureSpec], column_map: dict[str, str] | None = None,
                  overrides: dict[str, Column] | None = None) -> tuple[list[Column], Callable[..., np.ndarray]]:
    """The inputs of ``feature_columns`` in fewer columns, and the function that turns these into a matrix (rows x features).

    All indicators of a source travel as one number, the position of the row's level, so a task gets a column
    per source instead of one per input.  Nulls become NaN.
    """
    own = [s for s in specs if s.kind != "indicator" or s.name in (overrides or {})]
    levels: dict[str, dict[str, list[int]]] = {}
    for s in specs:
        if s not in own:
            levels.setdefault(s.source, {}).setdefault(s.level, []).append(s.index)
    columns = feature_columns(own, column_map, overrides)
    for source, found in levels.items():
        column, *others = [F.col((column_map or {}).get(source, source)) == F.lit(level) for level in found]
        column = F.when(column, F.lit(0))
        for number, same in enumerate(others, 1):
            column = column.when(same, F.lit(number))
        columns.append(column.otherwise(F.lit(-1)))
    places, inputs_of, n_features = [s.index for s in own], [list(found.values()) for found in levels.values()], len(specs)

    def unpack(*cols: pa.Array) -> np.ndarray:
        x = np.zeros((n_features, len(cols[0]) if cols else 0))
        for place, col in zip(places, cols):
            x[place] = col.to_numpy(zero_copy_only=False)
        for inputs, col in zip(inputs_of, cols[len(places):]):
            numbers = col.to_numpy(zero_copy_only=False)
            for number, same in enumerate(inputs):
                x[same] = numbers == number
        return x.T

    return columns, unpack


@dataclass
class Conditions:
    """The different tests "input <= threshold" of a model's splits, and the test of every node (0 for a leaf)."""

    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    of_node: np.ndarray

    def met(self, x: np.ndarray) -> np.ndarray:
        """Which tests send each row to the left: rows x tests."""
        v = x[:, self.feature]
        return np.where(np.isnan(v), self.missing_left, v <= self.threshold)

    def met_by_test(self, x: np.ndarray) -> np.ndarray:
        """The same as 0 and 1, with a test's outcomes side by side: tests x rows."""
        inputs = np.ascontiguousarray(x.T)
        gaps = {f: at for f in np.unique(self.feature) if len(at := np.flatnonzero(np.isnan(inputs[f])))}
        out = np.empty((len(self.feature), len(x)), dtype=np.uint16)
        for own, feature, threshold, missing_left in zip(out, self.feature, self.threshold, self.missing_left):
            own[:] = inputs[feature] <= threshold
            if feature in gaps:
                own[gaps[feature]] = missing_left
        return out


def conditions(ens: Ensemble) -> Conditions:
    """Splits are far more than their different tests, so a row is compared once per test instead of once per split."""
    if "conditions" in ens.extra:
        return ens.extra["conditions"]
    inner = np.nonzero(ens.feature >= 0)[0]
    keys = np.column_stack([ens.feature[inner], ens.missing_left[inner], ens.threshold[inner]]).astype(np.float64)
    found, at = np.unique(keys, axis=0, return_inverse=True) if len(inner) else (np.zeros((1, 3)), inner)
    of_node = np.zeros(len(ens.feature), dtype=np.int64)
    of_node[inner] = at.ravel()
    ens.extra["conditions"] = Conditions(found[:, 0].astype(np.int64), found[:, 2], found[:, 1] > 0, of_node)
    return ens.extra["conditions"]


#: Nodes that a walk holds at once, so that its arrays stay in a core's cache.
WALKED_NODES = 32_768


def reached_leaves(ens: Ensemble, x: np.ndarray, n_trees: int | None = None) -> np.ndarray:
    """Global index of the leaf each row reaches in each tree: rows x trees."""
    out = np.empty((x.shape[0], len(ens.roots[:n_trees])), dtype=np.int64)
    size = max(WALKED_NODES // max(out.shape[1], 1), 1)
    for start in range(0, x.shape[0], size):
        out[start:start + size] = leaves_by_outcomes(ens, conditions(ens).met(x[start:start + size]), slice(n_trees))
    return out


def leaves_by_outcomes(ens: Ensemble, outcomes: np.ndarray, chosen: slice = slice(None)) -> np.ndarray:
    """The same for the chosen trees, from the rows' outcomes of the model's tests (rows x tests)."""
    if "walk" not in ens.extra:
        # Links are stored twice per node, right before left, at twice its position; a leaf leads to itself.
        nodes = np.arange(len(ens.feature))
        inner = ens.feature >= 0
        links = np.column_stack([np.where(inner, ens.right, nodes), np.where(inner, ens.left, nodes)]).ravel() * 2
        ens.extra["walk"] = np.repeat(conditions(ens).of_node, 2), links
    test_at, links = ens.extra["walk"]
    roots = ens.roots[chosen] * 2
    out = np.empty((len(outcomes), len(roots)), dtype=np.int64)
    size = max(WALKED_NODES // max(len(roots), 1), 1)
    for start in range(0, len(outcomes), size):
        met = outcomes[start:start + size]
        row_at = np.arange(len(met))[:, None] * met.shape[1]
        met = met.astype(np.int64).ravel()
        node = np.broadcast_to(roots, (len(row_at), len(roots)))
        for _ in range(ens.depth):
            node = links.take(node + met.take(test_at.take(node) + row_at))
        out[start:start + size] = node >> 1
    return out


#: Most tests that leaves of a group have together.  A group's table has an entry for every outcome of them.
TESTS_PER_GROUP = 12
#: Rows that are looked up at once, so that their outcomes stay in a core's cache.
ROWS_PER_LOOKUP = 8192


def leaf_tests(ens: Ensemble, n_trees: int | None = None) -> list[tuple[int, dict[int, bool]]] | None:
    """The leaves that some row can reach, each with the tests on its path and their outcomes; None if a path never ends."""
    of_node, out = conditions(ens).of_node, []
    stack = [(int(root), {}, 0) for root in ens.roots[:n_trees][::-1]]
    while stack:
        node, path, depth = stack.pop()
        if ens.feature[node] < 0:
            out.append((node, path))
        elif depth >= ens.depth:
            return None
        else:
            test = int(of_node[node])
            stack += [(int(child), path | {test: left}, depth + 1) for child, left in ((ens.right[node], False), (ens.left[node], True))
                      if path.get(test, left) == left]
    return out


def grouped(sets: list, most: int) -> list[tuple[list[int], list[int]]]:
    """Groups of sets of numbers that have at most ``most`` different numbers together: (numbers, positions of the sets).

    A group starts with the first set that is left and takes the number that completes most others, as long as there is room.
    """
    numbers = max((max(s, default=0) for s in sets), default=0) + 1
    member = np.zeros((numbers, len(sets)), dtype=np.int16)
    for at, own in enumerate(sets):
        member[list(own), at] = 1
    out, position = [], np.arange(len(sets))
    while len(position):
        chosen = np.flatnonzero(member[:, 0]).tolist()
        missing = member.sum(axis=0) - member[chosen].sum(axis=0)
        while len(chosen) < most and (missing > 0).any():
            fewest = missing[missing > 0].min()
            if len(chosen) + fewest > most:
                break
            near = member[:, missing == fewest].sum(axis=1)
            near[chosen] = 0
            new = [int(near.argmax())]
            if fewest > 1:
                with_it = np.flatnonzero((missing == fewest) & (member[new[0]] > 0))[0]
                new = [int(n) for n in np.flatnonzero(member[:, with_it]) if n not in chosen]
            chosen += new
            missing = missing - member[new].sum(axis=0)
        out.append((chosen, position[missing == 0].tolist()))
        member, position = member[:, missing > 0], position[missing > 0]
    return out


def outcomes(chosen: list[int], path: dict[int, bool]) -> np.ndarray:
    """For every pattern of outcomes of the chosen tests, first test highest, whether it has those of ``path``."""
    patterns = np.arange(2 ** len(chosen))
    mask = sum(1 << (len(chosen) - 1 - chosen.index(t)) for t in path)
    return patterns & mask == sum(1 << (len(chosen) - 1 - chosen.index(t)) for t, left in path.items() if left)


def patterns_by_group(met: list[np.ndarray], groups: list[list[int]], n_rows: int) -> Iterator[np.ndarray]:
    """For each group of tests the number of every row's pattern of outcomes; ``met`` has every test's outcomes (0 or 1)."""
    for chosen in groups:
        pattern = met[chosen[0]].copy() if chosen else np.zeros(n_rows, dtype=np.uint16)
        for test in chosen[1:]:
            np.add(pattern, pattern, pattern)
            np.add(pattern, met[test], pattern)
        yield pattern.astype(np.intp)


def score_tables(ens: Ensemble, n_trees: int | None = None) -> tuple | None:
    """Summed leaf values by outcomes of tests, for groups of leaves of all trees that share most of their tests.

    A row then needs one lookup per group instead of a walk down every tree.  None if a path has more tests than a group may.
    Call it before the model is sent to tasks, which then need not make the tables themselves.
    """
    key = "scores", n_trees
    if key not in ens.extra:
        leaves = leaf_tests(ens, n_trees)
        if leaves is None or max((len(path) for _, path in leaves), default=0) > TESTS_PER_GROUP:
            ens.extra[key] = None
        else:
            leaves = [(float(ens.leaf_value[leaf]), path) for leaf, path in leaves if ens.leaf_value[leaf]]
            groups = grouped([path for _, path in leaves], TESTS_PER_GROUP)
            tables = [sum(np.where(outcomes(chosen, leaves[at][1]), leaves[at][0], 0.0) for at in own) for chosen, own in groups]
            ens.extra[key] = conditions(ens), [chosen for chosen, _ in groups], tables
    return ens.extra[key]


def raw_scores(ens: Ensemble, x: np.ndarray, n_trees: int | None = None) -> np.ndarray:
    made = score_tables(ens, n_trees)
    if made is None:
        return ens.leaf_value[reached_leaves(ens, x, n_trees)].sum(axis=1)
    tests, groups, tables = made
    out = np.zeros(len(x))
    for start in range(0, len(x), ROWS_PER_LOOKUP):
        part = out[start:start + ROWS_PER_LOOKUP]
        met, found = list(tests.met_by_test(x[start:start + ROWS_PER_LOOKUP])), np.empty(len(part))
        for table, pattern in zip(tables, patterns_by_group(met, groups, len(part))):
            # Patterns never leave the table, so they need no check.
            part += table.take(pattern, out=found, mode="clip")
    return out


def raw_score(ens: Ensemble, column_map: dict[str, str] | None = None, overrides: dict[str, Column] | None = None,
              n_trees: int | None = None) -> Column:
    """The raw log-odds score of each row, from the model's source columns."""
    score_tables(ens, n_trees)
    columns, unpack = packed_inputs(ens.features, column_map, overrides)

    @arrow_udf("double")
    def score(*cols: pa.Array) -> pa.Array:
        return pa.array(raw_scores(ens, unpack(*cols), n_trees))

    return score(*columns)


def with_scores(rows: DataFrame, ens: Ensemble, column_map: dict[str, str] | None = None,
                overrides: dict[str, Column] | None = None, n_trees: int | None = None) -> DataFrame:
    """Adds raw_score, p1 = sigmoid(raw_score) and prediction = raw_score > 0."""
    return rows.withColumn("raw_score", raw_score(ens, column_map, overrides, n_trees)).withColumns({
        "p1": F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("raw_score"))),
        "prediction": F.when(F.col("raw_score") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int"),
    })


def spread(df: DataFrame, key: str | None = "record_id", per_core: int = 4) -> DataFrame:
    """Hash-partition rows on ``key`` before CPU-heavy scoring, into ``spark.sql.shuffle.partitions`` or more.

    Adaptive execution merges small shuffle outputs into few partitions; for
    model stages whose cost is per row (Shapley tables, edited copies) an
    explicit partition count keeps every core busy.  Large inputs follow the
    session's setting, so that a partition fits in a task's memory.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism * per_core, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, key) if key else df.repartition(n)


def split_counts(model_features: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Number of inner nodes splitting on each model feature; unused features get 0."""
    used = tree_nodes.where(F.col("feature_index").isNotNull()).groupBy("model_id", "feature_index") \
        .agg(F.count(F.lit(1)).cast("long").alias("importance"))
    feats = model_features.select("model_id", "feature_index", "feature")
    return feats.join(used, ["model_id", "feature_index"], "left").select(
        "model_id", "feature_index", "feature", F.coalesce(F.col("importance"), F.lit(0).cast("long")).alias("importance"))


def best_round(aucs: list[tuple[int, float | None]], patience: int = 50) -> int:
    """The round early stopping keeps: the last strict improvement before ``patience`` rounds without one."""
    best, best_auc = None, None
    for rnd, auc in sorted(aucs):
        if auc is not None and (best_auc is None or auc > best_auc):
            best, best_auc = rnd, auc
        if best is not None and rnd - best >= patience:
            break
    return best if best is not None else (min(r for r, _ in aucs) if aucs else 0)

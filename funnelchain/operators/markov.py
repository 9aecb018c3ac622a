"""Absorbing Markov chains, fitted for many chains at once.

Every operator takes ``keys``: the columns that identify a chain (none for the
global chain, ``segmentation, segment`` for segments, ``itemid`` for items,
``matrix_id`` for supplied matrices). Edges are reduced to at most
``states x states`` cells per chain by Spark's partial aggregation; only those
cells reach Python, where ``applyInPandas`` solves each chain with NumPy on the
executors. Nothing is collected to the driver and no loop runs over chains.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

from funnelchain.config import DROP, PURCHASE
from funnelchain.functions.expressions import fail_when

ABSORBING = (PURCHASE, DROP)
# Tolerances of the stochastic checks: |x - 1| <= ATOL + RTOL is "equal to 1".
ATOL = 1e-8
RTOL = 1e-5
NEGATIVE_EPS = 1e-12
ITERATION_TOL = 1e-12

_CHAIN = "_chain"

# The per-chain solve runs in executor Python workers; shipping this module by
# value means executors need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _keys(keys) -> list[str]:
    return list(keys or [])


def _keyed(keys, *frames):
    """Give keyless (global) inputs a constant chain key so every step joins and windows by key."""
    keys = _keys(keys)
    if keys:
        return keys, frames
    return [_CHAIN], tuple(f.withColumn(_CHAIN, F.lit(0)) for f in frames)


def _unkeyed(df: DataFrame) -> DataFrame:
    return df.drop(_CHAIN) if _CHAIN in df.columns else df


def _chain_name(keys: Sequence[str]) -> Column:
    if not keys or list(keys) == [_CHAIN]:
        return F.lit("global chain")
    return F.concat_ws("/", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])


def transition_counts(edges: DataFrame, keys=()) -> DataFrame:
    """Edges per observed (from_state, to_state) pair, with total and counted duration."""
    keys = _keys(keys)
    agg = [F.count(F.lit(1)).alias("count")]
    if "delta_seconds" in edges.columns:
        agg += [
            F.sum("delta_seconds").alias("delta_sum"),
            F.count("delta_seconds").alias("delta_count"),
        ]
    return edges.groupBy(*keys, "from_state", "to_state").agg(*agg)


def chain_labels(cells: DataFrame, keys=()) -> DataFrame:
    """Every state label of each chain, as from_state or to_state."""
    keys = _keys(keys)
    return (
        cells.select(*keys, F.col("from_state").alias("state"))
        .unionByName(cells.select(*keys, F.col("to_state").alias("state")))
        .distinct()
    )


def transition_matrix(
    counts: DataFrame,
    keys=(),
    absorbing=ABSORBING,
    states=None,
    absorbing_col: str | None = None,
    dead_ends: bool = False,
) -> DataFrame:
    """Row-stochastic matrix of each chain, one row per ordered pair of its states.

    States are the labels seen in the chain (or ``states`` if given, which
    drops other labels before normalising). count is the pair's edges (0 if
    none); prob is count over the from-state's total; an absorbing state's row
    is the identity whatever its counts. The absorbing list is fixed, or read
    per chain from the array column ``absorbing_col`` (kept in the output).
    The job fails, naming the chain, if a non-absorbing state has no outgoing
    edge; with ``dead_ends`` such a state gets a row of zeros. The label set of a chain is bounded by the state vocabulary, so
    expanding it to all pairs is cheap.
    """
    keys = _keys(keys)
    if states is not None:
        counts = counts.where(F.col("from_state").isin(*states) & F.col("to_state").isin(*states))
    extra = [absorbing_col] if absorbing_col else []
    if absorbing_col:
        chain_abs = counts.groupBy(*keys).agg(F.first(absorbing_col).alias(absorbing_col))
    counts = counts.groupBy(*keys, "from_state", "to_state").agg(F.sum("count").alias("count"))
    labels = chain_labels(counts, keys).groupBy(*keys).agg(F.collect_set("state").alias("labels"))
    if absorbing_col:
        if not keys:
            raise ValueError("a per-chain absorbing column needs chain keys")
        labels = labels.join(chain_abs, keys)
    grid = labels.select(*keys, *extra, F.explode("labels").alias("from_state"), "labels").select(
        *keys, *extra, "from_state", F.explode("labels").alias("to_state")
    )
    m = grid.join(counts, [*keys, "from_state", "to_state"], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    )
    row = Window.partitionBy(*keys, "from_state")
    total = F.sum("count").over(row)
    if absorbing_col:
        is_abs = F.array_contains(F.col(absorbing_col), F.col("from_state"))
    else:
        is_abs = F.col("from_state").isin(*absorbing)
    prob = F.when(is_abs, F.when(F.col("from_state") == F.col("to_state"), 1.0).otherwise(0.0)).otherwise(
        F.when(total == 0, 0.0).otherwise(F.try_divide("count", total)) if dead_ends else F.col("count") / total
    )
    no_exit = F.lit(False) if dead_ends else ~is_abs & (total == 0)
    m = m.withColumn(
        "prob",
        fail_when(
            no_exit,
            F.concat(
                F.lit("state "), F.col("from_state"), F.lit(" has no outgoing edge in "), _chain_name(keys)
            ),
            prob.cast("double"),
        ),
    )
    return m.select(*keys, "from_state", "to_state", "count", "prob", *extra)


def transition_matrix_per_chain(cells: DataFrame, keys, absorbing_col: str = "absorbing") -> DataFrame:
    """transition_matrix with each chain's absorbing states read from an array column."""
    return transition_matrix(cells, keys, absorbing_col=absorbing_col)


def assert_stochastic(matrix: DataFrame, keys=()) -> DataFrame:
    """Pass the matrix through, failing if any row does not sum to 1 within tolerance."""
    keys = _keys(keys)
    row = Window.partitionBy(*keys, "from_state")
    s = F.sum("prob").over(row)
    return matrix.withColumn(
        "prob",
        fail_when(
            F.abs(s - 1.0) > ATOL + RTOL,
            F.concat(F.lit("row "), F.col("from_state"), F.lit(" does not sum to 1 in "), _chain_name(keys)),
            F.col("prob"),
        ),
    )


SOLUTION_FIELDS = [
    T.StructField("state", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("singular", T.BooleanType()),
    T.StructField("absorption", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("visits", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("expected_steps", T.DoubleType()),
    T.StructField("hops", T.IntegerType()),
]


def _solve_one(pdf: pd.DataFrame, absorbing: Sequence[str]) -> list[dict]:
    """Solve one chain given its cells; returns one dict per transient state."""
    labels = sorted(set(pdf["from_state"]).union(pdf["to_state"]))
    abs_set = set(absorbing)
    absorbing_present = [s for s in labels if s in abs_set]
    transient = [s for s in labels if s not in abs_set]
    idx = {s: i for i, s in enumerate(labels)}
    m = np.zeros((len(labels), len(labels)))
    np.add.at(
        m,
        (pdf["from_state"].map(idx).to_numpy(), pdf["to_state"].map(idx).to_numpy()),
        pdf["prob"].to_numpy(dtype=float),
    )
    ti = [idx[s] for s in transient]
    ai = [idx[s] for s in absorbing_present]
    q = m[np.ix_(ti, ti)]
    r = m[np.ix_(ti, ai)]
    t = len(transient)
    if t == 0:
        return [
            {
                "state": None,
                "status": "no_transient" if absorbing_present else "no_absorbing",
                "singular": False,
            }
        ]
    linked = m > NEGATIVE_EPS
    is_absorbing = np.isin(np.arange(len(labels)), ai)
    hops = _transitions_to(linked, is_absorbing)
    # a label whose row is missing or all zero ends the chain as well
    ends = is_absorbing | ~m.any(axis=1)
    singular = bool((_transitions_to(linked, ends)[ti] < 0).any())
    n_mat = None
    if not singular:
        try:
            n_mat = np.linalg.inv(np.eye(t) - q)
        except np.linalg.LinAlgError:
            pass
        singular = n_mat is None or not np.all(np.isfinite(n_mat))
    status = "no_absorbing" if not absorbing_present else "singular" if singular else "ok"
    out = []
    for i, s in enumerate(transient):
        least = int(hops[ti[i]])
        rec = {"state": s, "status": status, "singular": singular, "hops": least if least > 0 else None}
        if status == "ok":
            b_row = n_mat[i] @ r
            rec["absorption"] = {a: float(b_row[k]) for k, a in enumerate(absorbing_present)}
            rec["visits"] = {u: float(n_mat[i, j]) for j, u in enumerate(transient)}
            rec["expected_steps"] = float(n_mat[i].sum())
        out.append(rec)
    return out


def _transitions_to(linked: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Least transitions from each state to any target; -1 where none can be reached."""
    level = np.where(targets, 0, -1)
    for step in range(1, len(linked)):
        new = (level < 0) & linked[:, level == step - 1].any(axis=1)
        if not new.any():
            break
        level[new] = step
    return level


def settled_values(q: np.ndarray, r: np.ndarray, tol: float = ITERATION_TOL) -> tuple[np.ndarray, int]:
    """Outcome probabilities after repeated one-step updates, and how many updates they took.

    Updates start at 0 and end with the first that changes no value by more than
    ``tol``. Update k adds Q^(k-1) R, so its size is known without making those
    before it; doubling finds the last update that still matters in a few
    matrix products, however slowly the chain settles.
    """
    if np.abs(r).max(initial=0) <= tol:
        return r, 1
    powers, sums = [q], [r]
    while np.abs(powers[-1] @ r).max(initial=0) > tol:
        sums.append(sums[-1] + powers[-1] @ sums[-1])
        powers.append(powers[-1] @ powers[-1])
    # made updates: value after them, and Q to their number
    made, value, power = 0, np.zeros_like(r), np.eye(len(q))
    for k in range(len(powers) - 1, -1, -1):
        ahead = power @ powers[k]
        if np.abs(ahead @ r).max(initial=0) > tol:
            value = value + power @ sums[k]
            made, power = made + 2**k, ahead
    last = power @ r
    return value + last + q @ last, made + 2


def solve_chains(matrix: DataFrame, keys=(), absorbing=ABSORBING, absorbing_col: str | None = None) -> DataFrame:
    """Canonical-form solution of every chain: one row per (chain, transient state).

    Columns: keys, state, status ('ok', 'singular', 'no_absorbing',
    'no_transient'), singular, absorption (map outcome -> probability, only
    for absorbing states that are labels of the chain), visits (the row of
    N = inverse(I - Q)), expected_steps (row sum of N) and hops (least
    transitions to absorption). A chain without transient states gives
    one row with a null state.

    The absorbing list is fixed, or read per chain from ``absorbing_col``.
    """
    keys = _keys(keys)
    cells = matrix.select(
        *keys,
        "from_state",
        "to_state",
        F.col("prob").cast("double").alias("prob"),
        *([absorbing_col] if absorbing_col else []),
    )
    gkeys = keys
    if not keys:
        cells = cells.withColumn(_CHAIN, F.lit(0))
        gkeys = [_CHAIN]
    key_fields = [cells.schema[k] for k in gkeys]
    out_schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_fields] + SOLUTION_FIELDS)
    fixed = tuple(absorbing)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        chain_abs = fixed
        if absorbing_col:
            chain_abs = tuple(pdf[absorbing_col].iloc[0])
        recs = _solve_one(pdf, chain_abs)
        names = [f.name for f in SOLUTION_FIELDS]
        # object columns keep None (not NaN) for missing maps and numbers
        res = pd.DataFrame({n: pd.Series([r.get(n) for r in recs], dtype=object) for n in names})
        for k in gkeys:
            res.insert(0, k, pdf[k].iloc[0])
        return res[[f.name for f in out_schema.fields]]

    solved = cells.groupBy(*gkeys).applyInPandas(solve, schema=out_schema)
    if not keys:
        solved = solved.drop(_CHAIN)
    return solved


def unsolved_chains(solution: DataFrame, keys) -> DataFrame:
    """Keys of the chains in which some transient state cannot reach absorption, or that have no absorbing state."""
    stuck = F.col("state").isNotNull() & ((F.col("status") != "ok") | F.col("hops").isNull())
    return solution.where(stuck | (F.col("status") == "no_absorbing")).select(*keys).distinct()


def require_solved(solution: DataFrame, keys=()) -> DataFrame:
    """Transient-state rows of solvable chains; the job fails, naming the chain, otherwise.

    Every column that a caller can read carries the check, so that it stays in
    the plan whichever columns are selected.
    """
    keys = _keys(keys)
    bad = F.col("status").isin("singular", "no_absorbing")
    message = F.concat(F.lit("cannot solve "), _chain_name(keys), F.lit(": "), F.col("status"))
    checked = {c: fail_when(bad, message, F.col(c)) for c in ("state", "absorption", "visits", "expected_steps")}
    return solution.withColumns(checked).where(F.col("state").isNotNull())


def iterative_absorption(matrix: DataFrame, keys=(), absorbing=ABSORBING) -> DataFrame:
    """Outcome probabilities by repeated one-step updates until they settle, and the number of updates.

    One row per chain and transient state: keys, state, absorption, iterations.
    A chain that has no solution fails the job.
    """
    keys, (matrix,) = _keyed(keys, matrix)
    fields = [matrix.schema[k] for k in keys] + [f for f in SOLUTION_FIELDS if f.name in ("state", "absorption")]
    schema = T.StructType([*fields, T.StructField("iterations", T.IntegerType())])
    fixed = tuple(absorbing)

    def settle(pdf: pd.DataFrame) -> pd.DataFrame:
        m = pdf.pivot_table("prob", "from_state", "to_state", "sum", 0.0)
        outcomes = [a for a in fixed if a in m.columns]
        transient = [s for s in m.index if s not in outcomes]
        values, updates = settled_values(
            m.reindex(transient, columns=transient, fill_value=0.0).to_numpy(), m.loc[transient, outcomes].to_numpy()
        )
        out = pd.DataFrame({"state": transient, "absorption": [dict(zip(outcomes, v)) for v in values.tolist()]})
        return out.assign(iterations=updates, **{k: pdf[k].iloc[0] for k in keys})[schema.names]

    solvable = require_solved(solve_chains(matrix, keys, absorbing), keys).select(*keys, "state")
    settled = matrix.groupBy(*keys).applyInPandas(settle, schema)
    return _unkeyed(settled.join(solvable, [*keys, "state"]))


def absorption_probabilities(solution: DataFrame, keys=(), outcomes=ABSORBING, names=None) -> DataFrame:
    """Probability of each outcome from each transient state; null for an outcome that is not a label."""
    keys = _keys(keys)
    names = names or [f"{o.lower()}_prob" for o in outcomes]
    s = require_solved(solution, keys)
    return s.select(
        *keys,
        "state",
        *[F.try_element_at("absorption", F.lit(o)).alias(n) for o, n in zip(outcomes, names)],
    )


def expected_steps(solution: DataFrame, keys=()) -> DataFrame:
    """Expected transitions to absorption (row sums of N), counting the final one."""
    keys = _keys(keys)
    return require_solved(solution, keys).select(*keys, "state", "expected_steps")


def fundamental_matrix(solution: DataFrame, keys=()) -> DataFrame:
    """N = inverse(I - Q): expected visits to each transient state, counting the start."""
    keys = _keys(keys)
    s = require_solved(solution, keys)
    return s.select(
        *keys, F.col("state").alias("from_state"), F.explode("visits").alias("to_state", "visits")
    )


def holding_times(edges: DataFrame, keys=()) -> DataFrame:
    """Mean seconds spent in each from-state, with the documented imputation.

    A state's own mean is used when positive; otherwise it takes the unweighted
    mean of the chain's positive state means. If no mean is positive but some
    exists the value is null; if no state has any non-null delta it is 1.0.
    START edges last 0 seconds, so START always takes the imputed value.
    """
    keys, (edges,) = _keyed(keys, edges)
    means = edges.groupBy(*keys, F.col("from_state").alias("state")).agg(
        F.avg("delta_seconds").alias("mean")
    )
    return _unkeyed(_impute_holding(means, keys))


def _impute_holding(means: DataFrame, keys) -> DataFrame:
    chain = Window.partitionBy(*keys)
    positive = F.col("mean") > 0
    fill = F.avg(F.when(positive, F.col("mean"))).over(chain)
    any_mean = F.count("mean").over(chain) > 0
    value = F.when(positive, F.col("mean")).when(any_mean, fill).otherwise(F.lit(1.0))
    return means.select(
        *keys,
        "state",
        value.alias("holding_seconds"),
        (~F.coalesce(positive, F.lit(False))).alias("imputed"),
    )


def holding_times_from_counts(counts: DataFrame, keys=()) -> DataFrame:
    """holding_times computed from transition_counts (delta_sum / delta_count per from-state)."""
    keys, (counts,) = _keyed(keys, counts)
    per_state = counts.groupBy(*keys, F.col("from_state").alias("state")).agg(
        F.sum("delta_sum").alias("s"), F.sum("delta_count").alias("c")
    )
    means = per_state.select(*keys, "state", F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("mean"))
    return _unkeyed(_impute_holding(means, keys))


def expected_time(solution: DataFrame, holding: DataFrame, keys=()) -> DataFrame:
    """Semi-Markov expected seconds to absorption: sum over j of N[s, j] * tau(j).

    A transient state without a holding time takes the mean of the chain's
    available holding times, or 1.0 if none is available.
    """
    keys, (solution, holding) = _keyed(keys, solution, holding)
    n = fundamental_matrix(solution, keys)
    tau = holding.select(*keys, F.col("state").alias("to_state"), "holding_seconds")
    fallback = holding.groupBy(*keys).agg(F.avg("holding_seconds").alias("fallback"))
    joined = n.join(tau, [*keys, "to_state"], "left").join(fallback, keys, "left")
    t = F.coalesce(F.col("holding_seconds"), F.col("fallback"), F.lit(1.0))
    return _unkeyed(
        joined.groupBy(*keys, F.col("from_state").alias("state")).agg(
            F.sum(F.col("visits") * t).alias("expected_time_seconds")
        )
    )


def chain_meta(matrix: DataFrame, keys=(), absorbing=ABSORBING) -> DataFrame:
    """Transient and absorbing states of each chain in canonical order (sorted by name).

    The job fails if a chain has no absorbing state.
    """
    keys = _keys(keys)
    labels = chain_labels(matrix, keys)
    is_abs = F.col("state").isin(*absorbing)
    meta = labels.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(~is_abs, F.col("state")))).alias("transient"),
        F.array_sort(F.collect_list(F.when(is_abs, F.col("state")))).alias("absorbing"),
    )
    meta = meta.withColumn(
        "absorbing",
        fail_when(
            F.size("absorbing") == 0,
            F.concat(F.lit("no absorbing state in "), _chain_name(keys)),
            F.col("absorbing"),
        ),
    )
    return meta.select(*keys, F.concat("transient", "absorbing").alias("states_order"), "transient", "absorbing")


ISSUE_CODES = ("negative", "no_absorbing", "not_square", "outflow", "row_sum", "self_loop", "singular")


def validate_matrices(
    matrix: DataFrame,
    keys=(),
    absorbing=ABSORBING,
    solution: DataFrame | None = None,
    require_columns: bool = False,
) -> DataFrame:
    """Issue report per chain: valid and the sorted list of issue codes.

    not_square: a label without a row (or, with ``require_columns``, without a
    column); row_sum: a row sum differs from 1 by more than 1e-8 + 1e-5;
    negative: an entry below -1e-12; self_loop / outflow: an absorbing state
    with a row whose self entry is not 1 or with a non-zero entry elsewhere;
    no_absorbing: no absorbing label; singular: I - Q has no inverse, or a
    transient state reaches neither an absorbing state nor a state without a
    row (or with an all-zero one).
    """
    if solution is not None:
        keys, (matrix, solution) = _keyed(keys, matrix, solution)
    else:
        keys, (matrix,) = _keyed(keys, matrix)
    cells = matrix.groupBy(*keys, "from_state", "to_state").agg(F.sum("prob").alias("prob"))
    labels = chain_labels(cells, keys)
    label_stats = labels.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.max(F.col("state").isin(*absorbing)).alias("has_absorbing"),
    )
    rows = cells.groupBy(*keys, "from_state").agg(
        F.sum("prob").alias("row_sum"),
        F.min("prob").alias("row_min"),
        F.sum(F.when(F.col("from_state") == F.col("to_state"), F.col("prob")).otherwise(0.0)).alias("self_p"),
        F.max(
            F.when(F.col("from_state") != F.col("to_state"), F.abs(F.col("prob"))).otherwise(0.0)
        ).alias("other_max"),
    )
    is_abs = F.col("from_state").isin(*absorbing)
    per_chain = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.abs(F.col("row_sum") - 1.0) > ATOL + RTOL).alias("bad_row_sum"),
        F.max(F.col("row_min") < -NEGATIVE_EPS).alias("bad_negative"),
        F.max(is_abs & (F.abs(F.col("self_p") - 1.0) > ATOL + RTOL)).alias("bad_self"),
        F.max(is_abs & (F.col("other_max") > ATOL)).alias("bad_outflow"),
    )
    cols_n = cells.groupBy(*keys).agg(F.countDistinct("to_state").alias("n_cols"))
    if solution is None:
        solution = solve_chains(cells, keys, absorbing)
    sing = solution.groupBy(*keys).agg(F.max("singular").alias("singular"))
    rep = (
        label_stats.join(per_chain, keys, "left").join(cols_n, keys, "left").join(sing, keys, "left")
    )
    not_square = F.col("n_rows") < F.col("n_labels")
    if require_columns:
        not_square = not_square | (F.col("n_cols") < F.col("n_labels"))
    flags = {
        "negative": F.coalesce(F.col("bad_negative"), F.lit(False)),
        "no_absorbing": ~F.col("has_absorbing"),
        "not_square": F.coalesce(not_square, F.lit(True)),
        "outflow": F.coalesce(F.col("bad_outflow"), F.lit(False)),
        "row_sum": F.coalesce(F.col("bad_row_sum"), F.lit(False)),
        "self_loop": F.coalesce(F.col("bad_self"), F.lit(False)),
        "singular": F.coalesce(F.col("singular"), F.lit(False)),
    }
    issues = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in flags.items()])))
    return _unkeyed(rep.select(*keys, (F.size(issues) == 0).alias("valid"), issues.alias("issues")))

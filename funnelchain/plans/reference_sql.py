"""Reference SQL (DuckDB dialect) stating what the jobs return.

The statements are written independently of the Spark plans: sessions use a
plain per-visitor window, and the global and segment chains use the closed
form of a chain over START, VIEW and ADD_TO_CART with no self-loops and no
edge back into START (which is what journeys built here look like):

    d   = 1 - p(V,A) * p(A,V)
    x_V = (r_V + p(V,A) * r_A) / d
    x_A = (r_A + p(A,V) * r_V) / d
    x_S = r_S + p(S,V) * x_V + p(S,A) * x_A

with r = p(s, outcome) for absorption, r = 1 for steps and r = holding time
for seconds. Input tables are views named web_events, item_props_1,
item_props_2, stored_journeys and matrix_cells.
"""

from __future__ import annotations

GAP_US = 30 * 60 * 1_000_000

# Cleaning, the item dimension and enrichment.
CLEAN_CTES = """
props AS (
  SELECT timestamp, itemid, property, value FROM item_props_1
  UNION ALL SELECT timestamp, itemid, property, value FROM item_props_2
),
parsed AS (
  SELECT *, TRY_CAST(trim(value, ' \t\r\n') AS DOUBLE) AS d FROM props
  WHERE timestamp IS NOT NULL AND itemid IS NOT NULL AND property IS NOT NULL AND value IS NOT NULL
    AND lower(property) = 'categoryid'
),
obs AS (
  SELECT itemid, timestamp, CAST(d AS BIGINT) AS categoryid FROM parsed
  WHERE d IS NOT NULL AND isfinite(d) AND d = floor(d)
),
dim AS (
  SELECT itemid, timestamp, categoryid FROM (
    SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY timestamp DESC, categoryid DESC) AS rn FROM obs
  ) WHERE rn = 1
),
mapped AS (
  SELECT *, CASE lower(event) WHEN 'view' THEN 'VIEW' WHEN 'addtocart' THEN 'ADD_TO_CART'
                              WHEN 'transaction' THEN 'PURCHASE' END AS event_norm
  FROM web_events
),
clean AS (
  SELECT timestamp, visitorid, event, itemid,
         CASE WHEN event_norm = 'PURCHASE' THEN transactionid END AS transactionid, event_norm
  FROM mapped
  WHERE timestamp IS NOT NULL AND visitorid IS NOT NULL AND event IS NOT NULL AND itemid IS NOT NULL
    AND event_norm IS NOT NULL AND NOT (event_norm = 'PURCHASE' AND transactionid IS NULL)
),
enriched AS (
  SELECT c.timestamp, c.visitorid, c.event, c.itemid, c.transactionid, c.event_norm,
         epoch_ms(c.timestamp) AS ts,
         strftime(epoch_ms(c.timestamp), '%Y-%m-%d') AS date,
         CAST(hour(epoch_ms(c.timestamp)) AS SMALLINT) AS hour,
         CAST(isodow(epoch_ms(c.timestamp)) - 1 AS TINYINT) AS dow,
         m.categoryid, m.categoryid IS NOT NULL AS has_category
  FROM clean c LEFT JOIN dim m ON c.itemid = m.itemid
)"""


def session_ctes(gap_us: int = GAP_US) -> str:
    """Events ordered per visitor, sessions, kept events and journeys (as CTEs)."""
    return f"""
ev AS (
  SELECT visitorid, itemid, categoryid, event_norm, ts, timestamp * 1000 AS t_us,
         CASE event_norm WHEN 'VIEW' THEN 0 WHEN 'ADD_TO_CART' THEN 1 ELSE 2 END AS prio
  FROM enriched
),
g AS (
  SELECT *, lag(t_us) OVER w AS prev_t, lag(prio) OVER w AS prev_p, row_number() OVER w AS seq
  FROM ev WINDOW w AS (PARTITION BY visitorid ORDER BY t_us, prio, itemid)
),
s AS (
  SELECT *, (prev_t IS NULL OR t_us - prev_t > {gap_us}) AS starts,
         sum(CASE WHEN prev_t IS NULL OR t_us - prev_t > {gap_us} THEN 1 ELSE 0 END)
           OVER (PARTITION BY visitorid ORDER BY seq ROWS UNBOUNDED PRECEDING) AS session_id
  FROM g
),
st AS (
  SELECT visitorid, session_id, count(*) AS event_count, min(t_us) AS start_t, max(t_us) AS end_t,
         min(seq) FILTER (WHERE prio = 2) AS fp_seq, min(t_us) FILTER (WHERE prio = 2) AS fp_t
  FROM s GROUP BY visitorid, session_id HAVING count(*) >= 2
),
kept AS (
  SELECT s.*, st.event_count, st.start_t, st.end_t, st.fp_seq, st.fp_t
  FROM s JOIN st USING (visitorid, session_id)
  WHERE (s.starts OR s.prev_p <> s.prio) AND (st.fp_seq IS NULL OR s.seq <= st.fp_seq)
),
k AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS pos,
         lag(event_norm) OVER w AS p_state, lag(t_us) OVER w AS p_t, lag(itemid) OVER w AS p_item,
         lag(categoryid) OVER w AS p_cat, lead(seq) OVER w AS next_seq
  FROM kept WINDOW w AS (PARTITION BY visitorid, session_id ORDER BY seq)
),
catc AS (
  SELECT visitorid, session_id, categoryid, count(*) AS c FROM k WHERE categoryid IS NOT NULL
  GROUP BY ALL
),
dom AS (
  SELECT visitorid, session_id, categoryid AS dominant FROM (
    SELECT *, row_number() OVER (PARTITION BY visitorid, session_id ORDER BY c DESC, categoryid) AS rn FROM catc
  ) WHERE rn = 1
),
firstbuy AS (SELECT visitorid, min(fp_t) AS vfp FROM st GROUP BY visitorid),
attrs AS (
  SELECT st.visitorid, st.session_id, make_timestamp(st.start_t) AS session_start_ts,
         make_timestamp(st.end_t) AS session_end_ts,
         coalesce(st.start_t > fb.vfp, false) AS is_repeat, d.dominant AS dominant_session_categoryid,
         CAST((SELECT count(*) FROM k WHERE k.visitorid = st.visitorid AND k.session_id = st.session_id)
              + CASE WHEN st.fp_t IS NULL THEN 1 ELSE 0 END AS INTEGER) AS event_count_in_session,
         st.fp_t IS NOT NULL AS has_purchase_in_session
  FROM st LEFT JOIN dom d USING (visitorid, session_id) LEFT JOIN firstbuy fb USING (visitorid)
),
edges AS (
  SELECT visitorid, session_id, pos AS step, coalesce(p_state, 'START') AS from_state, event_norm AS to_state,
         coalesce(p_t, t_us) AS from_us, t_us AS to_us, p_cat AS from_categoryid, categoryid AS to_categoryid,
         p_item AS from_itemid, itemid AS to_itemid
  FROM k
  UNION ALL
  SELECT visitorid, session_id, pos + 1, event_norm, 'DROP', t_us, t_us, categoryid, NULL, itemid, NULL
  FROM k WHERE next_seq IS NULL AND fp_t IS NULL
),
journeys AS (
  SELECT e.visitorid, CAST(e.session_id AS BIGINT) AS session_id, CAST(e.step AS INTEGER) AS step,
         a.session_start_ts, a.session_end_ts, e.from_state, e.to_state,
         make_timestamp(e.from_us) AS from_ts, make_timestamp(e.to_us) AS to_ts,
         (e.to_us - e.from_us) / 1e6 AS delta_seconds,
         e.from_categoryid, e.to_categoryid, e.from_itemid, e.to_itemid,
         a.is_repeat, a.dominant_session_categoryid, a.event_count_in_session, a.has_purchase_in_session
  FROM edges e JOIN attrs a USING (visitorid, session_id)
)"""


def chain_ctes(source: str, keys: str = "") -> str:
    """Closed-form absorbing chain over START/VIEW/ADD_TO_CART per key group of ``source`` edges.

    Produces CTE ``sol`` with columns keys..., state, purchase_prob, drop_prob,
    expected_steps, and the visits n_sv, n_sa, n_ss (from the state to VIEW,
    ADD_TO_CART, START).
    """
    k = f"{keys}, " if keys else ""
    kj = " AND ".join(f"c.{x.strip()} = t.{x.strip()}" for x in keys.split(",")) if keys else "true"
    return f"""
cc AS (SELECT {k}from_state AS f, to_state AS t, count(*) AS n FROM {source} GROUP BY ALL),
labels AS (SELECT DISTINCT {k}f AS state FROM cc UNION SELECT DISTINCT {k}t FROM cc),
tot AS (SELECT {k}f, sum(n) AS tot FROM cc GROUP BY ALL),
pr AS (
  SELECT c.*, CASE WHEN c.f IN ('PURCHASE', 'DROP') THEN NULL ELSE c.n / t.tot END AS p
  FROM cc c JOIN tot t ON c.f = t.f AND {kj}
),
pv AS (
  SELECT {k}
    coalesce(sum(p) FILTER (WHERE f = 'START' AND t = 'VIEW'), 0) AS p_sv,
    coalesce(sum(p) FILTER (WHERE f = 'START' AND t = 'ADD_TO_CART'), 0) AS p_sa,
    coalesce(sum(p) FILTER (WHERE f = 'START' AND t = 'PURCHASE'), 0) AS p_sp,
    coalesce(sum(p) FILTER (WHERE f = 'START' AND t = 'DROP'), 0) AS p_sd,
    coalesce(sum(p) FILTER (WHERE f = 'VIEW' AND t = 'ADD_TO_CART'), 0) AS p_va,
    coalesce(sum(p) FILTER (WHERE f = 'VIEW' AND t = 'PURCHASE'), 0) AS p_vp,
    coalesce(sum(p) FILTER (WHERE f = 'VIEW' AND t = 'DROP'), 0) AS p_vd,
    coalesce(sum(p) FILTER (WHERE f = 'ADD_TO_CART' AND t = 'VIEW'), 0) AS p_av,
    coalesce(sum(p) FILTER (WHERE f = 'ADD_TO_CART' AND t = 'PURCHASE'), 0) AS p_ap,
    coalesce(sum(p) FILTER (WHERE f = 'ADD_TO_CART' AND t = 'DROP'), 0) AS p_ad,
    bool_or(t = 'PURCHASE') AS has_p, bool_or(t = 'DROP') AS has_d
  FROM pr GROUP BY ALL
),
xs AS (
  SELECT *, 1 - p_va * p_av AS d,
    (p_vp + p_va * p_ap) / (1 - p_va * p_av) AS bp_v, (p_ap + p_av * p_vp) / (1 - p_va * p_av) AS bp_a,
    (p_vd + p_va * p_ad) / (1 - p_va * p_av) AS bd_v, (p_ad + p_av * p_vd) / (1 - p_va * p_av) AS bd_a,
    (1 + p_va) / (1 - p_va * p_av) AS t_v, (1 + p_av) / (1 - p_va * p_av) AS t_a
  FROM pv
),
sol0 AS (
  SELECT {k}'START' AS state, p_sp + p_sv * bp_v + p_sa * bp_a AS bp, p_sd + p_sv * bd_v + p_sa * bd_a AS bd,
         1 + p_sv * t_v + p_sa * t_a AS expected_steps,
         p_sv / d + p_sa * p_av / d AS n_sv, p_sv * p_va / d + p_sa / d AS n_sa, 1.0 AS n_ss, has_p, has_d
  FROM xs
  UNION ALL SELECT {k}'VIEW', bp_v, bd_v, t_v, 1 / d, p_va / d, 0.0, has_p, has_d FROM xs
  UNION ALL SELECT {k}'ADD_TO_CART', bp_a, bd_a, t_a, p_av / d, 1 / d, 0.0, has_p, has_d FROM xs
),
sol AS (
  SELECT s.* EXCLUDE (bp, bd, has_p, has_d),
         CASE WHEN has_p THEN bp END AS purchase_prob, CASE WHEN has_d THEN bd END AS drop_prob
  FROM sol0 s SEMI JOIN labels l ON l.state = s.state {"AND " + " AND ".join(f"l.{x.strip()} = s.{x.strip()}" for x in keys.split(",")) if keys else ""}
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip().rstrip(",") for p in parts) + "\n"


ITEM_CATEGORY_MAP = _with(CLEAN_CTES) + "SELECT itemid, timestamp, categoryid FROM dim"
CATEGORY_OBSERVATIONS = _with(CLEAN_CTES) + "SELECT itemid, timestamp, categoryid FROM obs"
NORMALIZED_EVENTS = _with(CLEAN_CTES) + "SELECT * FROM clean"
ENRICHED_EVENTS = _with(CLEAN_CTES) + "SELECT * FROM enriched"
REJECTED_EVENTS = (
    _with(CLEAN_CTES)
    + """SELECT timestamp, visitorid, event, itemid, transactionid,
  CASE WHEN timestamp IS NULL OR visitorid IS NULL OR event IS NULL OR itemid IS NULL THEN 'missing_field'
       WHEN event_norm IS NULL THEN 'unknown_event' ELSE 'purchase_without_id' END AS reason
FROM mapped
WHERE timestamp IS NULL OR visitorid IS NULL OR event IS NULL OR itemid IS NULL OR event_norm IS NULL
   OR (event_norm = 'PURCHASE' AND transactionid IS NULL)"""
)
REJECTED_PROPERTIES = (
    _with(CLEAN_CTES)
    + """SELECT timestamp, itemid, property, value,
  CASE WHEN timestamp IS NULL OR itemid IS NULL OR value IS NULL THEN 'missing_field' ELSE 'bad_value' END AS reason
FROM (SELECT *, TRY_CAST(trim(value, ' \t\r\n') AS DOUBLE) AS d FROM props
      WHERE property IS NOT NULL AND lower(property) = 'categoryid')
WHERE timestamp IS NULL OR itemid IS NULL OR value IS NULL OR d IS NULL OR NOT isfinite(d) OR d <> floor(d)"""
)

_J = _with(CLEAN_CTES, session_ctes())

EVENT_GAPS = (
    _J
    + """SELECT visitorid, CAST(seq AS BIGINT) AS seq, ts, event_norm, itemid,
  make_timestamp(prev_t) AS prev_ts, coalesce((t_us - prev_t) / 1e6, 0.0) AS gap_seconds FROM g"""
)
SESSION_IDS = _J + "SELECT visitorid, CAST(seq AS BIGINT) AS seq, ts, event_norm, itemid, CAST(session_id AS BIGINT) AS session_id FROM s"
SESSION_BOUNDS = (
    _J
    + """SELECT visitorid, CAST(session_id AS BIGINT) AS session_id, CAST(event_count AS BIGINT) AS event_count,
  make_timestamp(start_t) AS session_start_ts, make_timestamp(end_t) AS session_end_ts, fp_t IS NOT NULL AS has_purchase
FROM st"""
)
COLLAPSED_STATES = (
    _J
    + "SELECT visitorid, CAST(session_id AS BIGINT) AS session_id, pos, ts, event_norm, itemid, categoryid FROM k"
)
JOURNEYS = _J + "SELECT * FROM journeys"

TRANSITION_COUNTS = (
    _J
    + """SELECT from_state, to_state, count(*) AS count, sum(delta_seconds) AS delta_sum,
  count(delta_seconds) AS delta_count FROM journeys GROUP BY ALL"""
)
TRANSITION_DURATIONS = (
    _J
    + """SELECT from_state, to_state, count(*) AS edges, avg(delta_seconds) AS mean_seconds,
  min(delta_seconds) AS min_seconds, max(delta_seconds) AS max_seconds FROM journeys GROUP BY ALL"""
)
TRANSITION_MATRIX = (
    _J
    + """, c AS (SELECT from_state, to_state, count(*) AS n FROM journeys GROUP BY ALL),
lab AS (SELECT from_state AS s FROM c UNION SELECT to_state FROM c),
grid AS (SELECT a.s AS from_state, b.s AS to_state FROM lab a, lab b),
m AS (SELECT g.from_state, g.to_state, coalesce(c.n, 0) AS count FROM grid g LEFT JOIN c USING (from_state, to_state))
SELECT from_state, to_state, count,
  CASE WHEN from_state IN ('PURCHASE', 'DROP') THEN CASE WHEN from_state = to_state THEN 1.0 ELSE 0.0 END
       ELSE count / sum(count) OVER (PARTITION BY from_state) END AS prob
FROM m"""
)
JOURNEY_INVARIANTS = (
    _J
    + """SELECT count(*) FILTER (WHERE from_state IN ('PURCHASE', 'DROP') AND to_state <> from_state) AS absorbing_exit_edges,
  count(*) FILTER (WHERE delta_seconds IS NULL OR delta_seconds < 0) AS bad_deltas FROM journeys"""
)
_QC = """, ends AS (
  SELECT visitorid, session_id, arg_min(from_state, step) AS first_from, arg_max(to_state, step) AS last_to,
         bool_or(has_purchase_in_session) AS hp, count(*) AS edges
  FROM journeys GROUP BY ALL
)"""
JOURNEY_QC = (
    _J
    + _QC
    + """SELECT true AS columns_ok,
  (SELECT coalesce(bool_and(delta_seconds >= 0), true) FROM journeys) AS non_negative_deltas_ok,
  (SELECT coalesce(bool_and(first_from = 'START'), true) FROM ends) AS first_transition_starts_ok,
  (SELECT coalesce(bool_and(CASE WHEN hp THEN last_to = 'PURCHASE' ELSE last_to = 'DROP' END), true) FROM ends)
    AS purchase_session_terminal_ok"""
)
PREP_SUMMARY = (
    _J
    + _QC
    + """SELECT sum(edges)::BIGINT AS transitions_rows, count(DISTINCT visitorid) AS unique_visitors,
  count(*) AS unique_sessions, 100.0 * avg(CASE WHEN hp THEN 1.0 ELSE 0.0 END) AS has_purchase_sessions_pct,
  (SELECT count(*) FROM dim) AS mapping_rows,
  ['visitorid', 'session_id', 'session_start_ts', 'session_end_ts', 'from_state', 'to_state', 'from_ts', 'to_ts',
   'delta_seconds', 'from_categoryid', 'to_categoryid', 'from_itemid', 'to_itemid', 'is_repeat',
   'dominant_session_categoryid', 'event_count_in_session', 'has_purchase_in_session'] AS columns_present,
  true AS columns_ok,
  (SELECT coalesce(bool_and(delta_seconds >= 0), true) FROM journeys) AS non_negative_deltas_ok,
  coalesce(bool_and(first_from = 'START'), true) AS first_transition_starts_ok,
  coalesce(bool_and(CASE WHEN hp THEN last_to = 'PURCHASE' ELSE last_to = 'DROP' END), true)
    AS purchase_session_terminal_ok
FROM ends"""
)

_CHAIN = _with(CLEAN_CTES, session_ctes(), chain_ctes("journeys"))
GLOBAL_ABSORPTION = _CHAIN + "SELECT state, purchase_prob, drop_prob FROM sol"
GLOBAL_EXPECTED_STEPS = _CHAIN + "SELECT state, expected_steps FROM sol"
FUNDAMENTAL_MATRIX = (
    _CHAIN
    + """SELECT state AS from_state, to_state, visits FROM (
  SELECT state, 'VIEW' AS to_state, n_sv AS visits FROM sol
  UNION ALL SELECT state, 'ADD_TO_CART', n_sa FROM sol
  UNION ALL SELECT state, 'START', n_ss FROM sol
) WHERE to_state IN (SELECT state FROM sol)"""
)
MARKOV_MODEL_META = (
    _CHAIN
    + """SELECT list_concat(list_sort(list(state) FILTER (WHERE state NOT IN ('PURCHASE', 'DROP'))),
                   list_sort(list(state) FILTER (WHERE state IN ('PURCHASE', 'DROP')))) AS states_order,
  list_sort(list(state) FILTER (WHERE state NOT IN ('PURCHASE', 'DROP'))) AS transient,
  list_sort(list(state) FILTER (WHERE state IN ('PURCHASE', 'DROP'))) AS absorbing
FROM labels"""
)
_HOLD = """, means AS (SELECT from_state AS state, avg(delta_seconds) AS mean FROM journeys GROUP BY ALL),
hold AS (
  SELECT state, CASE WHEN mean > 0 THEN mean
                     WHEN (SELECT count(mean) FROM means) > 0 THEN (SELECT avg(mean) FILTER (WHERE mean > 0) FROM means)
                     ELSE 1.0 END AS holding_seconds,
         NOT coalesce(mean > 0, false) AS imputed
  FROM means
)"""
HOLDING_TIMES = _with(CLEAN_CTES, session_ctes()) + _HOLD + "SELECT * FROM hold"
GLOBAL_EXPECTED_TIME = (
    _CHAIN
    + _HOLD
    + """, tau AS (
  SELECT coalesce((SELECT holding_seconds FROM hold WHERE state = 'START'), 0) AS t_s,
         coalesce((SELECT holding_seconds FROM hold WHERE state = 'VIEW'), 0) AS t_v,
         coalesce((SELECT holding_seconds FROM hold WHERE state = 'ADD_TO_CART'), 0) AS t_a
)
SELECT s.state, s.n_ss * t_s + s.n_sv * t_v + s.n_sa * t_a AS expected_time_seconds FROM sol s, tau"""
)

_ROLLUP_TEMPLATE = """, rollup AS (
  SELECT j.visitorid, j.session_id, min(j.session_start_ts) AS session_start_ts,
         {purchase_flag} AS has_purchase, count(*) AS edges
  FROM journeys j GROUP BY ALL
),
rcat AS (
  SELECT visitorid, session_id, to_categoryid AS cat, count(*) AS c FROM journeys
  WHERE to_categoryid IS NOT NULL GROUP BY ALL
),
rdom AS (
  SELECT visitorid, session_id, cat AS dominant_categoryid FROM (
    SELECT *, row_number() OVER (PARTITION BY visitorid, session_id ORDER BY c DESC, cat) AS rn FROM rcat
  ) WHERE rn = 1
),
roll AS (SELECT r.*, d.dominant_categoryid FROM rollup r LEFT JOIN rdom d USING (visitorid, session_id)),
um AS (
  SELECT visitorid, count(*) AS total_sessions, count(*) FILTER (WHERE has_purchase) AS purchase_sessions,
         count(DISTINCT CASE WHEN has_purchase THEN dominant_categoryid END) AS distinct_purchase_categories
  FROM roll GROUP BY visitorid
),
umx AS (
  SELECT visitorid, total_sessions, purchase_sessions, distinct_purchase_categories,
         purchase_sessions / total_sessions AS purchase_rate, purchase_sessions > 0 AS is_repeat_user,
         CASE WHEN distinct_purchase_categories <= 1 THEN 'single' ELSE 'multiple' END AS category_span,
         CASE WHEN purchase_sessions / total_sessions <= 0.2 THEN 'low'
              WHEN purchase_sessions / total_sessions <= 0.5 THEN 'medium' ELSE 'high' END AS purchase_rate_bucket
  FROM um
),
topc AS (
  SELECT CAST(row_number() OVER (ORDER BY sessions DESC, categoryid) AS INTEGER) AS rank, categoryid, sessions
  FROM (SELECT dominant_categoryid AS categoryid, count(*) AS sessions FROM roll
        WHERE dominant_categoryid IS NOT NULL GROUP BY ALL)
  QUALIFY rank <= 5
),
seglab AS (
  SELECT r.visitorid, r.session_id, 'category' AS segmentation, 'category_' || CAST(r.dominant_categoryid AS VARCHAR) AS segment
  FROM roll r WHERE r.dominant_categoryid IN (SELECT categoryid FROM topc)
  UNION ALL SELECT r.visitorid, r.session_id, 'purchase_rate', u.purchase_rate_bucket FROM roll r JOIN umx u USING (visitorid)
  UNION ALL SELECT r.visitorid, r.session_id, 'single_vs_multiple', u.category_span FROM roll r JOIN umx u USING (visitorid)
),
segedges AS (
  SELECT j.*, 'new_repeat' AS segmentation, CASE WHEN j.is_repeat THEN 'repeat' WHEN NOT j.is_repeat THEN 'new' END AS segment FROM journeys j
  UNION ALL SELECT j.*, l.segmentation, l.segment FROM journeys j JOIN seglab l USING (visitorid, session_id)
)"""


def rollup_ctes(purchase_flag: str = "bool_or(j.to_state = 'PURCHASE')") -> str:
    """Session rollup, visitor metrics, top categories and segment-labelled edges over ``journeys``."""
    return _ROLLUP_TEMPLATE.format(purchase_flag=purchase_flag)


_ROLLUP = rollup_ctes()
_SEG = _with(CLEAN_CTES, session_ctes()) + _ROLLUP

SESSION_ROLLUP = (
    _SEG
    + "SELECT visitorid, session_id, session_start_ts, has_purchase, dominant_categoryid, edges FROM roll"
)
USER_METRICS = _SEG + "SELECT * FROM umx"
TOP_CATEGORIES = _SEG + "SELECT * FROM topc"
SESSION_SEGMENTS = (
    _SEG
    + """SELECT visitorid, session_id, segmentation, segment FROM seglab
UNION ALL SELECT visitorid, session_id, 'new_repeat', CASE WHEN bool_or(is_repeat) THEN 'repeat' ELSE 'new' END
FROM journeys GROUP BY visitorid, session_id"""
)
SEGMENT_ABSORPTION = (
    _with(CLEAN_CTES, session_ctes())
    + _ROLLUP
    + ","
    + chain_ctes("segedges", "segmentation, segment").strip()
    + "\nSELECT segmentation, segment, state, purchase_prob, drop_prob FROM sol"
)
_SEG_OUTCOME = (
    _with(CLEAN_CTES, session_ctes())
    + _ROLLUP
    + """, oedges AS (SELECT *, CASE WHEN has_purchase_in_session THEN 'PURCHASE' ELSE 'DROP' END AS outcome FROM segedges),"""
    + chain_ctes("oedges", "segmentation, segment, outcome").strip()
    + """, ohm AS (SELECT segmentation, segment, outcome, from_state AS state, avg(delta_seconds) AS mean
            FROM oedges GROUP BY ALL),
ohold AS (
  SELECT m.segmentation, m.segment, m.outcome, m.state,
         CASE WHEN m.mean > 0 THEN m.mean
              WHEN count(m.mean) OVER w > 0 THEN avg(CASE WHEN m.mean > 0 THEN m.mean END) OVER w ELSE 1.0 END AS h
  FROM ohm m WINDOW w AS (PARTITION BY m.segmentation, m.segment, m.outcome)
),
otau AS (
  SELECT segmentation, segment, outcome,
         coalesce(max(h) FILTER (WHERE state = 'START'), 0) AS t_s,
         coalesce(max(h) FILTER (WHERE state = 'VIEW'), 0) AS t_v,
         coalesce(max(h) FILTER (WHERE state = 'ADD_TO_CART'), 0) AS t_a
  FROM ohold GROUP BY ALL
),
ores AS (
  SELECT s.segmentation, s.segment, s.outcome, s.state, s.expected_steps,
         s.n_ss * t.t_s + s.n_sv * t.t_v + s.n_sa * t.t_a AS expected_time_seconds
  FROM sol s JOIN otau t USING (segmentation, segment, outcome)
)"""
)
SEGMENT_EXPECTED_STEPS = (
    _SEG_OUTCOME
    + """SELECT segmentation, segment, state,
  max(expected_steps) FILTER (WHERE outcome = 'PURCHASE') AS expected_steps_purchase,
  max(expected_steps) FILTER (WHERE outcome = 'DROP') AS expected_steps_drop
FROM ores GROUP BY ALL"""
)
SEGMENT_EXPECTED_TIME = (
    _SEG_OUTCOME
    + """SELECT segmentation, segment, state,
  max(expected_time_seconds) FILTER (WHERE outcome = 'PURCHASE') AS expected_time_seconds_purchase,
  max(expected_time_seconds) FILTER (WHERE outcome = 'DROP') AS expected_time_seconds_drop
FROM ores GROUP BY ALL"""
)

_ITEMS_TEMPLATE = """, bridge AS (
  SELECT DISTINCT itemid, visitorid, session_id FROM (
    SELECT from_itemid AS itemid, visitorid, session_id FROM journeys
    UNION ALL SELECT to_itemid, visitorid, session_id FROM journeys
  ) WHERE itemid IS NOT NULL
),
per_item AS (SELECT itemid, count(*) AS sessions FROM bridge GROUP BY itemid),
supported AS (
  SELECT itemid, sessions, (SELECT count(*) FROM per_item WHERE sessions < {min_sessions}) AS skipped_items
  FROM per_item WHERE sessions >= {min_sessions}
),
sflag AS (
  SELECT visitorid, session_id, bool_or(to_state = 'PURCHASE') AS hp, bool_or(has_purchase_in_session) AS hpc,
         count(*) AS edges FROM journeys GROUP BY ALL
),
istart AS (
  SELECT b.itemid, count(*) AS sessions, count(*) FILTER (WHERE f.hp) AS buys FROM bridge b
  JOIN sflag f USING (visitorid, session_id) WHERE b.itemid IN (SELECT itemid FROM supported) GROUP BY b.itemid
),
imetrics AS (
  SELECT itemid, sessions, nullif(buys, 0) / sessions AS purchase_prob,
         nullif(sessions - buys, 0) / sessions AS drop_prob FROM istart
),
ranked AS (
  SELECT 'purchase' AS ranking, CAST(row_number() OVER (ORDER BY purchase_prob DESC NULLS LAST, sessions DESC, itemid) AS INTEGER) AS position,
         itemid, sessions, purchase_prob AS prob FROM imetrics QUALIFY position <= 10
  UNION ALL
  SELECT 'drop', CAST(row_number() OVER (ORDER BY drop_prob DESC NULLS LAST, sessions DESC, itemid) AS INTEGER),
         itemid, sessions, drop_prob FROM imetrics QUALIFY row_number() OVER (ORDER BY drop_prob DESC NULLS LAST, sessions DESC, itemid) <= 10
),
topset AS (SELECT DISTINCT itemid FROM ranked),
isess AS (
  SELECT b.itemid, b.visitorid, b.session_id, CASE WHEN f.hpc THEN 'PURCHASE' ELSE 'DROP' END AS outcome
  FROM bridge b JOIN sflag f USING (visitorid, session_id) WHERE b.itemid IN (SELECT itemid FROM supported)
),
iedges AS (SELECT i.itemid, i.outcome, j.from_state, j.delta_seconds FROM isess i JOIN journeys j USING (visitorid, session_id)),
imeans AS (SELECT itemid, outcome, from_state, count(*) AS n, avg(delta_seconds) AS mean FROM iedges GROUP BY ALL),
ihold AS (
  SELECT *, CASE WHEN mean > 0 THEN mean
                 WHEN count(mean) OVER w > 0 THEN avg(CASE WHEN mean > 0 THEN mean END) OVER w ELSE 1.0 END AS h
  FROM imeans WINDOW w AS (PARTITION BY itemid, outcome)
),
iout AS (
  SELECT h.itemid, h.outcome, n.sessions, sum(h.n) / n.sessions AS expected_steps,
         sum(h.n * coalesce(h.h, 0)) / n.sessions AS expected_time_seconds
  FROM ihold h JOIN (SELECT itemid, outcome, count(*) AS sessions FROM isess GROUP BY ALL) n USING (itemid, outcome)
  GROUP BY h.itemid, h.outcome, n.sessions
)"""


def item_ctes(min_sessions: int = 50) -> str:
    """Item bridge, supported items, start metrics, rankings and outcome chains over ``journeys``."""
    return _ITEMS_TEMPLATE.format(min_sessions=min_sessions)


_ITEMS = item_ctes()
_IT = _with(CLEAN_CTES, session_ctes()) + _ITEMS

ITEM_SESSIONS = _IT + "SELECT * FROM bridge"
SUPPORTED_ITEMS = _IT + "SELECT * FROM supported"
ITEM_START_METRICS = _IT + "SELECT * FROM imetrics"
TOP_ITEMS = _IT + "SELECT * FROM ranked"
ITEM_TIME_AND_STEPS = _IT + "SELECT * FROM iout"
ITEM_ABSORPTION_REPORT = _IT + "SELECT * FROM imetrics WHERE itemid IN (SELECT itemid FROM topset)"
ITEM_EXPECTED_STEPS_REPORT = (
    _IT
    + """SELECT t.itemid,
  max(o.expected_steps) FILTER (WHERE o.outcome = 'PURCHASE') AS expected_steps_purchase,
  max(o.expected_steps) FILTER (WHERE o.outcome = 'DROP') AS expected_steps_drop
FROM topset t LEFT JOIN iout o USING (itemid) GROUP BY t.itemid"""
)
ITEM_EXPECTED_TIME_REPORT = (
    _IT
    + """SELECT t.itemid,
  max(o.expected_time_seconds) FILTER (WHERE o.outcome = 'PURCHASE') AS expected_time_seconds_purchase,
  max(o.expected_time_seconds) FILTER (WHERE o.outcome = 'DROP') AS expected_time_seconds_drop
FROM topset t LEFT JOIN iout o USING (itemid) GROUP BY t.itemid"""
)

PATH_FREQUENCIES = (
    _J
    + """, p AS (
  SELECT visitorid, session_id, 'START>' || string_agg(to_state, '>' ORDER BY step) AS path, count(*) AS edges
  FROM journeys GROUP BY ALL
)
SELECT path, CAST(edges AS INTEGER) AS edges, count(*) AS sessions, count(*) / (SELECT count(*) FROM p) AS share
FROM p GROUP BY ALL"""
)
_SESS = """, sx AS (
  SELECT visitorid, session_id, min(session_start_ts) AS st, count(*) AS edges, bool_or(to_state = 'PURCHASE') AS hp
  FROM journeys GROUP BY ALL
)"""
DAILY_CONVERSION = (
    _J
    + _SESS
    + """SELECT CAST(st AS DATE) AS date, count(*) AS sessions, sum(edges)::BIGINT AS edges,
  nullif(count(*) FILTER (WHERE hp), 0) / count(*) AS purchase_prob, sum(edges) / count(*) AS expected_steps
FROM sx GROUP BY ALL"""
)
HOUR_WEEKDAY_CONVERSION = (
    _J
    + _SESS
    + """SELECT CAST(isodow(st) - 1 AS TINYINT) AS dow, CAST(hour(st) AS SMALLINT) AS hour, count(*) AS sessions,
  count(*) FILTER (WHERE hp) AS purchase_sessions, count(*) FILTER (WHERE hp) / count(*) AS purchase_prob
FROM sx GROUP BY ALL"""
)


def _gap_row(minutes: int) -> str:
    body = _with(CLEAN_CTES, session_ctes(minutes * 60 * 1_000_000)) + _SESS
    return f"""SELECT {minutes} AS gap_minutes, count(*) AS sessions, sum(edges)::BIGINT AS edges,
  nullif(count(*) FILTER (WHERE hp), 0) / count(*) AS purchase_prob, sum(edges) / count(*) AS expected_steps
FROM (SELECT * FROM ({body} SELECT * FROM sx))"""


GAP_SENSITIVITY = "\nUNION ALL\n".join(f"({_gap_row(m)})" for m in (15, 30, 60, 240, 720))

_STORED_CTES = """
sj AS (SELECT * FROM stored_journeys)"""
MODEL_FROM_STORED_JOURNEYS = (
    _with(_STORED_CTES, chain_ctes("sj")) + "SELECT state, purchase_prob, drop_prob, expected_steps FROM sol"
)
_STORED_AS_JOURNEYS = "WITH journeys AS (SELECT * FROM stored_journeys)"
STORED_MIN_ITEM_SESSIONS = 3
STORED_JOURNEYS_ITEM_REPORT = (
    _STORED_AS_JOURNEYS
    + item_ctes(STORED_MIN_ITEM_SESSIONS)
    + "\nSELECT itemid, sessions, purchase_prob, drop_prob FROM imetrics WHERE itemid IN (SELECT itemid FROM topset)"
)
STORED_JOURNEYS_SEGMENT_ABSORPTION = (
    _STORED_AS_JOURNEYS
    + rollup_ctes("coalesce(bool_or(j.has_purchase_in_session), false)")
    + ","
    + chain_ctes("segedges", "segmentation, segment").strip()
    + "\nSELECT segmentation, segment, state, purchase_prob, drop_prob FROM sol"
)
STORED_JOURNEYS_QC = """WITH sj AS (
  SELECT *, TRY_CAST(regexp_replace(from_ts, 'Z$', '+00:00') AS TIMESTAMPTZ) AS f_ts,
            TRY_CAST(regexp_replace(to_ts, 'Z$', '+00:00') AS TIMESTAMPTZ) AS t_ts FROM stored_journeys
),
o AS (
  SELECT visitorid, session_id,
         arg_min(from_state, (f_ts, t_ts, from_state <> 'START', to_state IN ('PURCHASE', 'DROP'))) AS first_from,
         arg_max(to_state, (f_ts, t_ts, from_state <> 'START', to_state IN ('PURCHASE', 'DROP'))) AS last_to,
         coalesce(bool_or(has_purchase_in_session), false) AS hp
  FROM sj GROUP BY ALL
)
SELECT (SELECT count(*) FROM sj WHERE from_state IN ('PURCHASE', 'DROP') AND to_state <> from_state) AS absorbing_exit_edges,
  (SELECT count(*) FROM sj WHERE delta_seconds < 0) AS negative_deltas,
  (SELECT count(*) FROM sj WHERE delta_seconds IS NULL) AS null_deltas,
  coalesce(bool_and(first_from = 'START'), true) AS first_transition_starts_ok,
  coalesce(bool_and(CASE WHEN hp THEN last_to = 'PURCHASE' ELSE last_to = 'DROP' END), true) AS purchase_session_terminal_ok,
  (SELECT count(*) FROM sj WHERE delta_seconds < 0 OR delta_seconds IS NULL) = 0 AS non_negative_deltas_ok
FROM o"""

BY_QUERY = {
    "item_category_map": ITEM_CATEGORY_MAP,
    "category_observations": CATEGORY_OBSERVATIONS,
    "normalized_events": NORMALIZED_EVENTS,
    "enriched_events": ENRICHED_EVENTS,
    "rejected_events": REJECTED_EVENTS,
    "rejected_properties": REJECTED_PROPERTIES,
    "event_gaps": EVENT_GAPS,
    "session_ids": SESSION_IDS,
    "session_bounds": SESSION_BOUNDS,
    "collapsed_states": COLLAPSED_STATES,
    "journeys": JOURNEYS,
    "transition_counts": TRANSITION_COUNTS,
    "transition_durations": TRANSITION_DURATIONS,
    "transition_matrix": TRANSITION_MATRIX,
    "journey_invariants": JOURNEY_INVARIANTS,
    "journey_qc": JOURNEY_QC,
    "prep_summary": PREP_SUMMARY,
    "global_absorption": GLOBAL_ABSORPTION,
    "global_expected_steps": GLOBAL_EXPECTED_STEPS,
    "fundamental_matrix": FUNDAMENTAL_MATRIX,
    "markov_model_meta": MARKOV_MODEL_META,
    "holding_times": HOLDING_TIMES,
    "global_expected_time": GLOBAL_EXPECTED_TIME,
    "session_rollup": SESSION_ROLLUP,
    "user_metrics": USER_METRICS,
    "top_categories": TOP_CATEGORIES,
    "session_segments": SESSION_SEGMENTS,
    "segment_absorption": SEGMENT_ABSORPTION,
    "segment_expected_steps": SEGMENT_EXPECTED_STEPS,
    "segment_expected_time": SEGMENT_EXPECTED_TIME,
    "item_sessions": ITEM_SESSIONS,
    "supported_items": SUPPORTED_ITEMS,
    "item_start_metrics": ITEM_START_METRICS,
    "top_items": TOP_ITEMS,
    "item_time_and_steps": ITEM_TIME_AND_STEPS,
    "item_absorption_report": ITEM_ABSORPTION_REPORT,
    "item_expected_steps_report": ITEM_EXPECTED_STEPS_REPORT,
    "item_expected_time_report": ITEM_EXPECTED_TIME_REPORT,
    "path_frequencies": PATH_FREQUENCIES,
    "daily_conversion": DAILY_CONVERSION,
    "hour_weekday_conversion": HOUR_WEEKDAY_CONVERSION,
    "gap_sensitivity": GAP_SENSITIVITY,
    "model_from_stored_journeys": MODEL_FROM_STORED_JOURNEYS,
    "stored_journeys_qc": STORED_JOURNEYS_QC,
    "stored_journeys_item_report": STORED_JOURNEYS_ITEM_REPORT,
    "stored_journeys_segment_absorption": STORED_JOURNEYS_SEGMENT_ABSORPTION,
}


OUTCOME_TIME_AND_STEPS = (
    _with(CLEAN_CTES, session_ctes())
    + """, oedges AS (SELECT *, CASE WHEN has_purchase_in_session THEN 'PURCHASE' ELSE 'DROP' END AS outcome
            FROM journeys),"""
    + chain_ctes("oedges", "outcome").strip()
    + """, ohm AS (SELECT outcome, from_state AS state, avg(delta_seconds) AS mean FROM oedges GROUP BY ALL),
ohold AS (
  SELECT outcome, state,
         CASE WHEN mean > 0 THEN mean
              WHEN count(mean) OVER w > 0 THEN avg(CASE WHEN mean > 0 THEN mean END) OVER w ELSE 1.0 END AS h
  FROM ohm WINDOW w AS (PARTITION BY outcome)
),
otau AS (
  SELECT outcome, coalesce(max(h) FILTER (WHERE state = 'START'), 0) AS t_s,
         coalesce(max(h) FILTER (WHERE state = 'VIEW'), 0) AS t_v,
         coalesce(max(h) FILTER (WHERE state = 'ADD_TO_CART'), 0) AS t_a
  FROM ohold GROUP BY ALL
)
SELECT s.outcome, s.state, s.expected_steps, s.n_ss * t.t_s + s.n_sv * t.t_v + s.n_sa * t.t_a AS expected_time_seconds
FROM sol s JOIN otau t USING (outcome)"""
)

ALL_CATEGORY_ABSORPTION = (
    _with(CLEAN_CTES, session_ctes())
    + _ROLLUP
    + """, catedges AS (
  SELECT j.*, r.dominant_categoryid AS categoryid FROM journeys j JOIN roll r USING (visitorid, session_id)
  WHERE r.dominant_categoryid IS NOT NULL
),"""
    + chain_ctes("catedges", "categoryid").strip()
    + """, ncat AS (SELECT dominant_categoryid AS categoryid, count(*) AS sessions FROM roll
          WHERE dominant_categoryid IS NOT NULL GROUP BY ALL)
SELECT s.categoryid, s.state, n.sessions, s.purchase_prob, s.drop_prob FROM sol s JOIN ncat n USING (categoryid)"""
)

ITEM_FULL_CHAIN_ABSORPTION = (
    _IT
    + """, itemedges AS (
  SELECT b.itemid, j.from_state, j.to_state FROM bridge b JOIN journeys j USING (visitorid, session_id)
  WHERE b.itemid IN (SELECT itemid FROM supported)
),"""
    + chain_ctes("itemedges", "itemid").strip()
    + "\nSELECT itemid, state, purchase_prob, drop_prob, expected_steps FROM sol"
)

SEGMENT_TRANSITION_MATRICES = (
    _with(CLEAN_CTES, session_ctes())
    + _ROLLUP
    + """, sc AS (SELECT segmentation, segment, from_state, to_state, count(*) AS n FROM segedges GROUP BY ALL),
slab AS (SELECT segmentation, segment, from_state AS s FROM sc UNION SELECT segmentation, segment, to_state FROM sc),
sgrid AS (
  SELECT a.segmentation, a.segment, a.s AS from_state, b.s AS to_state
  FROM slab a JOIN slab b ON a.segmentation = b.segmentation AND a.segment = b.segment
),
sm AS (
  SELECT g.*, coalesce(c.n, 0) AS count FROM sgrid g
  LEFT JOIN sc c USING (segmentation, segment, from_state, to_state)
)
SELECT segmentation, segment, from_state, to_state, count,
  CASE WHEN from_state IN ('PURCHASE', 'DROP') THEN CASE WHEN from_state = to_state THEN 1.0 ELSE 0.0 END
       ELSE count / sum(count) OVER (PARTITION BY segmentation, segment, from_state) END AS prob
FROM sm"""
)

BY_QUERY.update(
    {
        "outcome_time_and_steps": OUTCOME_TIME_AND_STEPS,
        "all_category_absorption": ALL_CATEGORY_ABSORPTION,
        "item_full_chain_absorption": ITEM_FULL_CHAIN_ABSORPTION,
        "segment_transition_matrices": SEGMENT_TRANSITION_MATRICES,
    }
)

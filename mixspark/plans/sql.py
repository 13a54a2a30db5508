"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant computes one query's result over the tables registered as
views under their names (trials, batch_log, models, run_metrics, ...). The
tests run them in DuckDB and compare with the Spark jobs. Row-level
arithmetic is written in the same order as the Spark expressions, so values
agree exactly before any aggregate.
"""

from __future__ import annotations

from mixspark import spec

_D = spec.DESCRIPTORS
_NOT_NULL = ["study_id", "batch_id", "protocol", "family"] + spec.FEATURES + ["y"]
_FLOATS = spec.FEATURES + ["y"]
_TOL = "1.0001e-5"

# Clean trials: rows equal in all columns once, protocol filled from the calendar, every rule passed.
CLEAN_CTE = f"""
WITH dedup AS (SELECT DISTINCT * FROM trials),
filled AS (
  SELECT d.trial_id, d.study_id, d.run_id, d.batch_id,
         coalesce(d.protocol, b.protocol, 'v1') AS protocol,
         d.family, d.lab_site, {", ".join("d." + c for c in spec.FEATURES)}, d.y,
         d.measured_at, d.ingested_at, d.note
  FROM dedup d LEFT JOIN batch_log b ON d.batch_id = b.batch_id
),
clean AS (
  SELECT * FROM filled
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _NOT_NULL)}
    AND batch_id >= 0 AND protocol IN ('v1', 'v2') AND family IN ('esters', 'silicones', 'alcanes')
    AND {" AND ".join(f"{c} BETWEEN 0 AND 1" for c in spec.FRACTIONS)}
    AND {" AND ".join(f"isfinite({c})" for c in _FLOATS)}
    AND abs(x1 + x2 + x3 - 1.0e0) <= {_TOL}
)"""


def _rule_checks_union() -> str:
    parts = [f"SELECT '{c}' AS column_name, 'not_null' AS chk, {c} IS NULL AS failed FROM trials" for c in _NOT_NULL]
    parts.append("SELECT 'batch_id', 'range', batch_id < 0 FROM trials")
    parts += [f"SELECT '{c}', 'range', NOT ({c} BETWEEN 0 AND 1) FROM trials" for c in spec.FRACTIONS]
    parts.append("SELECT 'protocol', 'allowed', protocol NOT IN ('v1', 'v2') FROM trials")
    parts.append("SELECT 'family', 'allowed', family NOT IN ('esters', 'silicones', 'alcanes') FROM trials")
    parts += [f"SELECT '{c}', 'finite', NOT isfinite({c}) FROM trials" for c in _FLOATS]
    return "\nUNION ALL ".join(parts)


CHECK_COLUMNS = f"""
WITH cells AS ({_rule_checks_union()})
SELECT column_name, chk AS "check", count(*)::BIGINT AS n_failed FROM cells WHERE failed GROUP BY ALL
"""

CHECK_COMPOSITION_SUM = f"""
SELECT DISTINCT trial_id, x1 + x2 + x3 AS total FROM trials
WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND NOT (abs(x1 + x2 + x3 - 1.0e0) <= {_TOL})
"""

CHECK_BATCH_KEYS = """
SELECT study_id, list_sort(array_agg(DISTINCT batch_id)) AS batch_ids, count(DISTINCT trial_id)::BIGINT AS n_rows
FROM trials WHERE study_id IS NOT NULL AND batch_id IS NOT NULL
GROUP BY study_id HAVING count(DISTINCT batch_id) >= 2
"""

UNION_BATCHES = """
SELECT t.trial_id, t.batch_id, coalesce(t.protocol, b.protocol, 'v1') AS protocol
FROM trials t LEFT JOIN batch_log b ON t.batch_id = b.batch_id
"""

BATCH_SUMMARY = CLEAN_CTE + """
SELECT batch_id, count(DISTINCT batch_id)::BIGINT AS n_batches, count(DISTINCT study_id)::BIGINT AS n_studies,
       count(*)::BIGINT AS n_rows, list_sort(array_agg(DISTINCT family)) AS families
FROM clean GROUP BY ROLLUP (batch_id)
"""

CHECK_STUDY_DESCRIPTORS = CLEAN_CTE + f""",
per AS (
  SELECT study_id, count(*)::BIGINT AS n_rows, {", ".join(f"min({c}) < max({c}) AS v_{c}" for c in _D)}
  FROM clean GROUP BY study_id
)
SELECT study_id,
       list_filter([{", ".join(f"CASE WHEN v_{c} THEN '{c}' END" for c in _D)}], lambda x: x IS NOT NULL) AS columns,
       n_rows
FROM per WHERE {" OR ".join(f"v_{c}" for c in _D)}
"""

MANIFEST_RECONCILIATION = CLEAN_CTE + """,
seen AS (
  SELECT batch_id, list_sort(array_agg(DISTINCT protocol)) AS sp, list_sort(array_agg(DISTINCT family)) AS sf,
         count(DISTINCT study_id)::BIGINT AS n
  FROM clean GROUP BY batch_id
),
joined AS (
  SELECT coalesce(b.batch_id, s.batch_id) AS batch_id, coalesce(b.protocol, 'v1') AS planned_protocol,
         coalesce(s.sp, []::VARCHAR[]) AS seen_protocols, coalesce(s.sf, []::VARCHAR[]) AS seen_families,
         b.planned_studies, coalesce(s.n, 0)::BIGINT AS n_studies,
         list_sort(list_filter(coalesce(s.sf, []::VARCHAR[]),
                               lambda f: NOT list_contains(coalesce(b.families, []::VARCHAR[]), f))) AS unplanned_families,
         b.batch_id IS NOT NULL AS planned, s.batch_id IS NOT NULL AS arrived
  FROM batch_log b FULL OUTER JOIN seen s ON b.batch_id = s.batch_id
)
SELECT batch_id, planned_protocol, seen_protocols, seen_families, planned_studies, n_studies, unplanned_families,
       coalesce(planned AND arrived AND seen_protocols = [planned_protocol] AND len(unplanned_families) = 0, false) AS ok
FROM joined
"""


def _lattice(m: int) -> str:
    return f"""SELECT (i * {m + 1} - (i * (i - 1)) // 2 + j)::INT AS point_id,
              i::DOUBLE / {m}.0e0 AS x1, j::DOUBLE / {m}.0e0 AS x2, ({m} - i - j)::DOUBLE / {m}.0e0 AS x3
       FROM range(0, {m + 1}) a(i), range(0, {m + 1}) b(j) WHERE i + j <= {m}"""


def _pure(i: int) -> str:
    d1, d2 = f"c{i}_d1", f"c{i}_d2"
    return f"(5.0e0 + 1.8e0 * {d1} + -0.9e0 * {d2} + 0.4e0 * ({d1} * {d1}))"


def _binary(i: int, j: int, a: str) -> str:
    di1, di2, dj1, dj2 = f"c{i}_d1", f"c{i}_d2", f"c{j}_d1", f"c{j}_d2"
    dist = f"(({di1} - {dj1}) * ({di1} - {dj1}) + ({di2} - {dj2}) * ({di2} - {dj2}))"
    return f"(2.4e0 * {di2} * {dj2} - {a} * {dist})"


def _antagonism(protocol: str) -> str:
    return f"(CASE {protocol} WHEN 'v1' THEN 3.1e0 WHEN 'v2' THEN 5.4e0 END)"


def _offset(protocol: str) -> str:
    return f"(CASE {protocol} WHEN 'v1' THEN 0.0e0 WHEN 'v2' THEN -1.2e0 END)"


def _coefficients(protocol: str) -> dict[str, str]:
    a = _antagonism(protocol)
    out = {f"b{i}": _pure(i) for i in (1, 2, 3)}
    out.update({f"b{i}{j}": _binary(i, j, a) for i, j in [(1, 2), (1, 3), (2, 3)]})
    return out


def _response(protocol: str) -> str:
    b = _coefficients(protocol)
    return (
        f"({b['b1']} * x1 + {b['b2']} * x2 + {b['b3']} * x3 + {b['b12']} * x1 * x2 + {b['b13']} * x1 * x3"
        f" + {b['b23']} * x2 * x3 + {_offset(protocol)})"
    )


_STUDY_CTE = CLEAN_CTE + f""",
d AS (SELECT study_id, {", ".join(f"arg_min({c}, trial_id) AS {c}" for c in _D)} FROM clean GROUP BY study_id),
p AS (SELECT DISTINCT study_id, protocol FROM clean),
studies AS (SELECT p.study_id, p.protocol, {", ".join("d." + c for c in _D)} FROM p JOIN d ON p.study_id = d.study_id)"""

MIXTURE_COEFFICIENTS = _STUDY_CTE + f"""
SELECT study_id, protocol, {", ".join(f"{e} AS {n}" for n, e in _coefficients("protocol").items())} FROM studies
"""

MIXTURE_RESPONSE = CLEAN_CTE + f"""
SELECT trial_id, {_response("protocol")} AS response, y - {_response("protocol")} AS residual FROM clean
"""

TERNARY_PROJECTION = CLEAN_CTE + """
SELECT trial_id, x2 + x3 / 2.0e0 AS px, x3 * (sqrt(3.0e0) / 2.0e0) AS py FROM clean
"""

LATTICE_DESIGN = CLEAN_CTE + f"""
SELECT s.study_id, pts.point_id, pts.x1, pts.x2, pts.x3
FROM (SELECT DISTINCT study_id FROM clean) s, ({_lattice(3)}) pts
"""

STUDY_SURFACE_OPTIMUM = _STUDY_CTE + f""",
scored AS (
  SELECT s.study_id, s.protocol, pts.point_id, pts.x1, pts.x2, pts.x3,
         {_response("protocol")} AS score
  FROM studies s, ({_lattice(20)}) pts
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY study_id, protocol ORDER BY -score, point_id) AS rk FROM scored
)
SELECT study_id, protocol,
       max(x1) FILTER (WHERE rk = 1) AS best_x1, max(x2) FILTER (WHERE rk = 1) AS best_x2,
       max(x3) FILTER (WHERE rk = 1) AS best_x3, max(score) FILTER (WHERE rk = 1) AS best_score,
       max(score) FILTER (WHERE rk = 12) AS threshold,
       avg(x1) AS centroid_x1, avg(x2) AS centroid_x2, avg(x3) AS centroid_x3, min(x1) AS x1_min, max(x1) AS x1_max
FROM ranked WHERE rk <= 12 GROUP BY study_id, protocol
"""

REFERENCE_CURRENT = CLEAN_CTE + """
SELECT trial_id, batch_id,
       CASE WHEN batch_id = (SELECT max(batch_id) FROM clean) THEN 'current' ELSE 'reference' END AS side
FROM clean
"""

FIT_SCALER = CLEAN_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg({c}) AS mean, "
    f"CASE WHEN stddev_pop({c}) < 1e-8 THEN 1.0e0 ELSE stddev_pop({c}) END AS std FROM clean"
    for c in spec.FEATURES
)

_GROUPS = {"fractions": spec.FRACTIONS, "d1": ["c1_d1", "c2_d1", "c3_d1"], "d2": ["c1_d2", "c2_d2", "c3_d2"]}

FIT_POOLED_SCALER = CLEAN_CTE + f""",
cells AS ({" UNION ALL ".join(f"SELECT '{g}' AS g, {c} AS v FROM clean" for g, cols in _GROUPS.items() for c in cols)}),
st AS (SELECT g, avg(v) AS mean, stddev_pop(v) AS std FROM cells GROUP BY g),
names AS (SELECT * FROM (VALUES {", ".join(f"('{c}', '{g}')" for g, cols in _GROUPS.items() for c in cols)}) t(column_name, feature_group))
SELECT n.column_name, n.feature_group, st.mean, CASE WHEN st.std < 1e-8 THEN 1.0e0 ELSE st.std END AS std
FROM names n JOIN st ON n.feature_group = st.g
"""


def _augment() -> str:
    slots = ["f1", "f2", "f3", "d11", "d12", "d21", "d22", "d31", "d32"]
    parts = []
    for perm_id, perm in enumerate(spec.PERMUTATIONS):
        cols = [spec.FRACTIONS[p] for p in perm] + [f"c{p + 1}_d{k}" for p in perm for k in (1, 2)]
        parts.append(f"SELECT trial_id, {perm_id} AS perm_id, {', '.join(f'{c} AS {s}' for c, s in zip(cols, slots))}, y FROM clean")
    return "\nUNION ALL ".join(parts)


AUGMENT_PERMUTATIONS = CLEAN_CTE + "\n" + _augment()

NEW_CATEGORIES = CLEAN_CTE + """,
b AS (SELECT max(batch_id) AS b FROM clean),
cells AS (
  SELECT 'family' AS column_name, family AS value, batch_id FROM clean
  UNION ALL SELECT 'protocol', protocol, batch_id FROM clean
),
cur AS (SELECT DISTINCT column_name, value FROM cells, b WHERE cells.batch_id = b.b),
ref AS (SELECT DISTINCT column_name, value FROM cells, b WHERE cells.batch_id < b.b),
fresh AS (SELECT * FROM cur EXCEPT SELECT * FROM ref)
SELECT column_name, list_sort(array_agg(value)) AS new_values FROM fresh GROUP BY column_name
"""

_SIDED = CLEAN_CTE + f""",
b AS (SELECT max(batch_id) AS b FROM clean),
cells AS (
  {" UNION ALL ".join(
      f"SELECT '{c}' AS column_name, {c} AS value, CASE WHEN batch_id = b.b THEN 'current' ELSE 'reference' END AS side "
      f"FROM clean, b WHERE batch_id <= b.b AND {c} IS NOT NULL AND NOT isnan({c})" for c in _D)}
)"""

QUANTILE_EDGES = _SIDED + """,
q AS (
  SELECT column_name,
         list_sort(list_distinct(quantile_cont(value, [0.0e0, 0.1e0, 0.2e0, 0.3e0, 0.4e0, 0.5e0, 0.6e0, 0.7e0, 0.8e0, 0.9e0, 1.0e0]))) AS e
  FROM cells WHERE side = 'reference' GROUP BY column_name
)
SELECT column_name,
       CASE WHEN len(e) >= 3 THEN list_concat(['-inf'::DOUBLE], e[2:len(e) - 1], ['inf'::DOUBLE]) ELSE e END AS edges,
       len(e)::INT AS n_edges
FROM q
"""

KS_STATISTIC = _SIDED + """,
counts AS (
  SELECT column_name, value,
         count(*) FILTER (WHERE side = 'reference') AS cr, count(*) FILTER (WHERE side = 'current') AS cc
  FROM cells GROUP BY column_name, value
),
run AS (
  SELECT column_name,
         sum(cr) OVER w AS rr, sum(cc) OVER w AS rc,
         sum(cr) OVER (PARTITION BY column_name) AS tr, sum(cc) OVER (PARTITION BY column_name) AS tc
  FROM counts
  WINDOW w AS (PARTITION BY column_name ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT column_name,
       max(CASE WHEN tr > 0 AND tc > 0 THEN abs(rr::DOUBLE / tr::DOUBLE - rc::DOUBLE / tc::DOUBLE) END) AS ks
FROM run GROUP BY column_name
"""

BEST_EPOCH = """
WITH log AS (SELECT DISTINCT * FROM epoch_log),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY val_rmse, epoch) AS rk
  FROM log WHERE val_rmse IS NOT NULL AND NOT isnan(val_rmse)
),
n AS (SELECT model_version, count(DISTINCT epoch)::BIGINT AS n_epochs FROM log GROUP BY model_version)
SELECT r.model_version, r.epoch AS best_epoch, r.val_rmse AS best_val_rmse, r.train_rmse, n.n_epochs
FROM ranked r JOIN n ON r.model_version = n.model_version WHERE rk = 1
"""

_GAP_CTE = r"""
m AS (SELECT DISTINCT model_version, metric, value FROM run_metrics),
usable AS (SELECT * FROM m WHERE value IS NOT NULL AND NOT isnan(value)),
overall AS (SELECT model_version, value AS o FROM usable WHERE metric = 'test.rmse'),
fam AS (
  SELECT model_version, regexp_extract(metric, '^test_(.+)\.rmse$', 1) AS family, value AS rmse
  FROM usable WHERE regexp_matches(metric, '^test_.+\.rmse$')
),
worst AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY rmse DESC, family) AS rk FROM fam),
gaps AS (
  SELECT w.model_version, w.family AS worst_family, w.rmse AS worst_rmse, w.rmse - o.o AS gap
  FROM worst w JOIN overall o ON w.model_version = o.model_version WHERE w.rk = 1
)"""

WORST_GROUP_GAP = "WITH " + _GAP_CTE + "\nSELECT * FROM gaps"

_GATE_CTE = _GAP_CTE + """,
models_seen AS (SELECT DISTINCT model_version FROM m),
v AS (
  SELECT model_version,
         max(CASE WHEN metric = 'test.rmse' AND NOT isnan(value) THEN value END) AS r,
         max(CASE WHEN metric = 'test.r2' AND NOT isnan(value) THEN value END) AS r2
  FROM m GROUP BY model_version
),
wide AS (
  SELECT s.model_version, v.r, v.r2, g.gap
  FROM models_seen s LEFT JOIN v ON s.model_version = v.model_version LEFT JOIN gaps g ON s.model_version = g.model_version
),
checks AS (
  SELECT model_version, 'max_test_rmse' AS check_name, r AS value, 0.19e0 AS threshold, coalesce(r <= 0.19e0, false) AS passed FROM wide
  UNION ALL SELECT model_version, 'min_test_r2', r2, 0.9e0, coalesce(r2 >= 0.9e0, false) FROM wide
  UNION ALL SELECT model_version, 'max_family_rmse_gap', gap, 0.1e0, coalesce(gap <= 0.1e0, false) FROM wide
),
gate AS (SELECT *, bool_and(passed) OVER (PARTITION BY model_version) AS model_passed FROM checks)"""

QUALITY_GATE = "WITH " + _GATE_CTE + "\nSELECT * FROM gate"

ELIGIBLE_CHALLENGERS = "WITH " + _GATE_CTE + """,
verdict AS (SELECT model_version, bool_and(passed) AS gate_passed FROM gate GROUP BY model_version)
SELECT md.model_version, md.alias, coalesce(v.gate_passed, false) AS gate_passed,
       coalesce(v.gate_passed, false) AND NOT coalesce(md.alias = 'champion', false) AS eligible
FROM models md LEFT JOIN verdict v ON md.model_version = v.model_version
"""

METRICS_DIFF = """
WITH m AS (SELECT DISTINCT model_version, metric, value FROM run_metrics),
latest AS (SELECT DISTINCT model_version FROM m ORDER BY model_version DESC LIMIT 2),
pick AS (SELECT min(model_version) AS base, max(model_version) AS new FROM latest),
old AS (SELECT metric, value AS old_value FROM m, pick WHERE m.model_version = pick.base),
cur AS (SELECT metric, value AS new_value FROM m, pick WHERE m.model_version = pick.new)
SELECT coalesce(old.metric, cur.metric) AS metric, old.old_value, cur.new_value,
       CASE WHEN NOT isnan(old.old_value) AND NOT isnan(cur.new_value) THEN cur.new_value - old.old_value END AS delta
FROM old FULL OUTER JOIN cur ON old.metric = cur.metric
"""

_FINITE = "lambda x: x IS NOT NULL AND isfinite(x)"

VALIDATE_FORMULATIONS = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, composition AS c, descriptors AS d FROM formulation_requests),
flags AS (
  SELECT request_id, c, d,
         coalesce(list_bool_and(list_transform(c, {_FINITE})), true) AS c_finite,
         coalesce(list_bool_and(list_transform(c, lambda x: x IS NOT NULL AND isfinite(x) AND x >= 0)), true) AS c_ok,
         len(d) = 3 AND coalesce(list_bool_and(list_transform(d, lambda p: p IS NOT NULL AND len(p) = 2)), true) AS d_shape,
         coalesce(list_bool_and(list_transform(d, lambda p: p IS NULL OR coalesce(list_bool_and(list_transform(p, {_FINITE})), true))), true) AS d_values
  FROM r
)
SELECT request_id, 'composition_null' AS reason FROM flags WHERE c IS NULL
UNION ALL SELECT request_id, 'composition_size' FROM flags WHERE c IS NOT NULL AND len(c) != 3
UNION ALL SELECT request_id, 'composition_value' FROM flags WHERE c IS NOT NULL AND NOT c_ok
UNION ALL SELECT request_id, 'composition_sum' FROM flags
  WHERE c IS NOT NULL AND len(c) = 3 AND c_finite AND NOT (abs(c[1] + c[2] + c[3] - 1.0e0) <= 1e-6)
UNION ALL SELECT request_id, 'descriptors_null' FROM flags WHERE d IS NULL
UNION ALL SELECT request_id, 'descriptors_shape' FROM flags WHERE d IS NOT NULL AND NOT d_shape
UNION ALL SELECT request_id, 'descriptors_value' FROM flags WHERE d IS NOT NULL AND NOT d_values
"""

_REGION_REQUESTS_CTE = f"""
WITH r AS (
  SELECT request_id, study_id, descriptors,
         coalesce(n_samples, 4000) AS n_samples, coalesce(top_fraction, 0.05e0) AS top_fraction,
         coalesce(objective, 'maximize') AS objective, coalesce(seed, 0)::BIGINT AS seed,
         coalesce(descriptors IS NOT NULL AND len(descriptors) = 3
                  AND list_bool_and(list_transform(descriptors, lambda p: p IS NOT NULL AND len(p) = 2
                        AND coalesce(list_bool_and(list_transform(p, {_FINITE})), true))), false) AS d_ok
  FROM region_requests
),
checked AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN NOT d_ok THEN 'descriptors' END,
      CASE WHEN NOT (n_samples BETWEEN 100 AND 50000) THEN 'n_samples' END,
      CASE WHEN NOT (top_fraction > 0 AND top_fraction <= 0.5e0 AND isfinite(top_fraction)) THEN 'top_fraction' END,
      CASE WHEN objective NOT IN ('maximize', 'minimize') THEN 'objective' END,
      CASE WHEN NOT (seed >= 0) THEN 'seed' END], lambda x: x IS NOT NULL)) AS reasons
  FROM r
)"""

VALIDATE_REGION_REQUESTS = _REGION_REQUESTS_CTE + """
SELECT request_id, study_id, n_samples::INT AS n_samples, top_fraction, objective, seed, len(reasons) = 0 AS valid, reasons
FROM checked
"""

_FLAT_DESCRIPTORS = ", ".join(f"descriptors[{i}][{j}] AS c{i}_d{j}" for i in (1, 2, 3) for j in (1, 2))

CANDIDATE_FRAME = _REGION_REQUESTS_CTE + f""",
flat AS (SELECT request_id, {_FLAT_DESCRIPTORS} FROM checked WHERE len(reasons) = 0)
SELECT f.request_id, pts.point_id, pts.x1, pts.x2, pts.x3, {", ".join("f." + c for c in _D)}
FROM flat f, ({_lattice(10)}) pts
"""

_TOP_CTE = _REGION_REQUESTS_CTE + f""",
flat AS (
  SELECT request_id, objective, {_FLAT_DESCRIPTORS},
         least(496, greatest(3, round_even(496 * top_fraction, 0)::INT)) AS k
  FROM checked WHERE len(reasons) = 0
),
scored AS (
  SELECT f.request_id, f.objective, f.k, pts.point_id, pts.x1, pts.x2, pts.x3,
         {_response("'v1'")} AS score
  FROM flat f, ({_lattice(30)}) pts
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id
                               ORDER BY CASE WHEN objective = 'maximize' THEN -score ELSE score END, point_id) AS rk
  FROM scored
),
kept AS (SELECT request_id, rk::INT AS rank, point_id, x1, x2, x3, score FROM ranked WHERE rk <= k)"""

TOP_FRACTION = _TOP_CTE + "\nSELECT * FROM kept"

REGION_BEST = _TOP_CTE + """
SELECT request_id,
       max(x1) FILTER (WHERE rank = 1) AS best_x1, max(x2) FILTER (WHERE rank = 1) AS best_x2,
       max(x3) FILTER (WHERE rank = 1) AS best_x3, max(score) FILTER (WHERE rank = 1) AS best_score,
       arg_max(score, rank) AS threshold, max(rank)::INT AS region_size
FROM kept GROUP BY request_id
"""

REGION_SUMMARY = _TOP_CTE + """
SELECT request_id, count(*)::BIGINT AS n_kept, avg(x1) AS centroid_x1, avg(x2) AS centroid_x2, avg(x3) AS centroid_x3,
       min(x1) AS x1_min, max(x1) AS x1_max, min(x2) AS x2_min, max(x2) AS x2_max, min(x3) AS x3_min, max(x3) AS x3_max,
       min(score) AS score_min, avg(score) AS score_mean, max(score) AS score_max
FROM kept GROUP BY request_id
"""

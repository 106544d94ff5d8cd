"""Reference SQL (DuckDB dialect) for the jobs in ``evaluation``.

Each constant states what one job returns, written directly from its definition
with no ordering tricks, over views named after the input tables. The tests run
these and compare with the Spark results.
"""

_LADDER = """
steps AS (
  SELECT run_id, split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored_rows GROUP BY ALL),
lad AS (
  SELECT s.*,
    (SELECT sum(pos) FROM steps t WHERE t.run_id = s.run_id AND t.split = s.split AND t.score >= s.score) AS tp,
    (SELECT sum(neg) FROM steps t WHERE t.run_id = s.run_id AND t.split = s.split AND t.score >= s.score) AS fp,
    (SELECT sum(pos) FROM steps t WHERE t.run_id = s.run_id AND t.split = s.split) AS P,
    (SELECT sum(neg) FROM steps t WHERE t.run_id = s.run_id AND t.split = s.split) AS N
  FROM steps s)
"""

_THRESHOLDS = """
th AS (
  SELECT i.run_id, CASE WHEN r.threshold IS NULL OR isnan(r.threshold) THEN 0.5 ELSE r.threshold END AS threshold
  FROM (SELECT DISTINCT run_id FROM scored_rows) i LEFT JOIN model_runs r USING (run_id))
"""

PR_CURVE_SQL = f"""
WITH {_LADDER}
SELECT run_id, split, score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS precision,
       CASE WHEN P > 0 THEN tp / P END AS recall
FROM lad
UNION ALL
SELECT DISTINCT run_id, split, NULL::DOUBLE, 0::BIGINT, 0::BIGINT, 1.0::DOUBLE, 0.0::DOUBLE FROM scored_rows
"""

ROC_CURVE_SQL = f"""
WITH {_LADDER},
cand AS (
  SELECT run_id, split, NULL::DOUBLE AS threshold, 0 AS fp, 0 AS tp, N, P, 0 AS idx FROM (SELECT DISTINCT run_id, split, N, P FROM lad)
  UNION ALL
  SELECT run_id, split, score, fp, tp, N, P,
         (SELECT count(*) FROM lad b WHERE b.run_id = a.run_id AND b.split = a.split AND b.score >= a.score) FROM lad a),
nb AS (
  SELECT c.*,
    (SELECT max(idx) FROM cand d WHERE d.run_id = c.run_id AND d.split = c.split) AS last_idx,
    (SELECT any_value(d.fp) FROM cand d WHERE d.run_id = c.run_id AND d.split = c.split AND d.idx = c.idx - 1) AS pfp,
    (SELECT any_value(d.tp) FROM cand d WHERE d.run_id = c.run_id AND d.split = c.split AND d.idx = c.idx - 1) AS ptp,
    (SELECT any_value(d.fp) FROM cand d WHERE d.run_id = c.run_id AND d.split = c.split AND d.idx = c.idx + 1) AS nfp,
    (SELECT any_value(d.tp) FROM cand d WHERE d.run_id = c.run_id AND d.split = c.split AND d.idx = c.idx + 1) AS ntp
  FROM cand c)
SELECT run_id, split, threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
FROM nb
WHERE idx = 0 OR idx = last_idx OR (nfp - fp) - (fp - pfp) <> 0 OR (ntp - tp) - (tp - ptp) <> 0
"""

ROC_AUC_SQL = """
WITH p AS (SELECT run_id, split, score FROM scored_rows WHERE label = 1),
     n AS (SELECT run_id, split, score FROM scored_rows WHERE label = 0),
     g AS (SELECT run_id, split, count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn
           FROM scored_rows GROUP BY ALL),
     pairs AS (SELECT p.run_id, p.split,
                 sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS s
               FROM p JOIN n ON p.run_id = n.run_id AND p.split = n.split GROUP BY ALL)
SELECT g.run_id, g.split, CASE WHEN np > 0 AND nn > 0 THEN s / (np * nn) END AS roc_auc,
       np::BIGINT AS n_positive, nn::BIGINT AS n_negative
FROM g LEFT JOIN pairs USING (run_id, split)
"""

AVERAGE_PRECISION_SQL = f"""
WITH {_LADDER}
SELECT run_id, split, CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS avg_precision
FROM lad GROUP BY ALL
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_THRESHOLDS},
c AS (
  SELECT s.run_id, s.split,
    count(*) FILTER (WHERE label = 0 AND NOT (score >= threshold)) AS c00,
    count(*) FILTER (WHERE label = 0 AND score >= threshold) AS c01,
    count(*) FILTER (WHERE label = 1 AND NOT (score >= threshold)) AS c10,
    count(*) FILTER (WHERE label = 1 AND score >= threshold) AS c11
  FROM scored_rows s JOIN th USING (run_id) GROUP BY ALL),
cells AS (
  SELECT run_id, split, 0 AS actual, 0 AS predicted, c00 AS count, c00 + c01 AS n FROM c UNION ALL
  SELECT run_id, split, 0, 1, c01, c00 + c01 FROM c UNION ALL
  SELECT run_id, split, 1, 0, c10, c10 + c11 FROM c UNION ALL
  SELECT run_id, split, 1, 1, c11, c10 + c11 FROM c)
SELECT run_id, split, actual::INT AS actual, predicted::INT AS predicted, count::BIGINT AS count,
       CASE WHEN n > 0 THEN count / n END AS rate
FROM cells
"""

_SUITE = f"""
{_THRESHOLDS},
c AS (
  SELECT s.run_id, s.split, any_value(threshold) AS threshold,
    count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp,
    count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
    count(*) FILTER (WHERE label = 1 AND NOT (score >= threshold)) AS fn,
    count(*) FILTER (WHERE label = 0 AND NOT (score >= threshold)) AS tn
  FROM scored_rows s JOIN th USING (run_id) GROUP BY ALL),
r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
            CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
            CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0 FROM r),
{_LADDER},
rk AS (
  SELECT run_id, split,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) END AS roc_auc,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS avg_precision
  FROM lad GROUP BY ALL),
suite AS (
  SELECT f.run_id, f.split, roc_auc, avg_precision, f1 AS f1_fraud, p1 AS precision_fraud, r1 AS recall_fraud,
         (f1 + f0) / 2 AS f1_macro, (tp + fn)::BIGINT AS support_fraud, threshold::DOUBLE AS threshold,
         tp, fp, fn, tn
  FROM f JOIN rk USING (run_id, split))
"""

METRIC_SUITE_SQL = f"""
WITH {_SUITE}
SELECT run_id, split, roc_auc, avg_precision, f1_fraud, precision_fraud, recall_fraud, f1_macro, support_fraud,
       threshold FROM suite
"""

_VAL_LADDER = """
vsteps AS (
  SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored_rows WHERE split = 'val' GROUP BY ALL),
vlad AS (
  SELECT s.*,
    (SELECT sum(pos) FROM vsteps t WHERE t.run_id = s.run_id AND t.score >= s.score) AS tp,
    (SELECT sum(neg) FROM vsteps t WHERE t.run_id = s.run_id AND t.score >= s.score) AS fp,
    (SELECT sum(pos) FROM vsteps t WHERE t.run_id = s.run_id) AS P
  FROM vsteps s)
"""

THRESHOLD_RECALL_FLOOR_SQL = f"""
WITH {_VAL_LADDER},
best AS (SELECT run_id, max(P) AS P, max(score) FILTER (WHERE P > 0 AND tp / P >= 0.85) AS s FROM vlad GROUP BY ALL)
SELECT b.run_id, CASE WHEN b.P > 0 THEN b.s ELSE 0.5 END AS threshold,
       CASE WHEN b.P > 0 THEN (SELECT tp / P FROM vlad v WHERE v.run_id = b.run_id AND v.score = b.s) END AS recall
FROM best b
"""

THRESHOLD_MAX_F1_SQL = f"""
WITH {_VAL_LADDER},
f AS (SELECT *, 2 * (tp / (tp + fp)) * (tp / P) / ((tp / (tp + fp)) + (tp / P) + 1e-8) AS f1 FROM vlad WHERE P > 0),
best AS (SELECT run_id, max(f1) AS f1 FROM f GROUP BY ALL)
SELECT r.run_id, coalesce((SELECT min(score) FROM f WHERE f.run_id = r.run_id AND f.f1 = b.f1), 0.5) AS threshold,
       b.f1 AS f1
FROM (SELECT DISTINCT run_id FROM vsteps) r LEFT JOIN best b USING (run_id)
"""

THRESHOLD_MIN_COST_SQL = f"""
WITH {_VAL_LADDER},
c AS (SELECT *, 10.0 * (P - tp) + 1.0 * fp AS cost FROM vlad WHERE P > 0),
best AS (SELECT run_id, min(cost) AS cost FROM c GROUP BY ALL)
SELECT r.run_id, coalesce((SELECT min(score) FROM c WHERE c.run_id = r.run_id AND c.cost = b.cost), 0.5) AS threshold,
       b.cost AS cost
FROM (SELECT DISTINCT run_id FROM vsteps) r LEFT JOIN best b USING (run_id)
"""

THRESHOLD_GRID_SQL = """
WITH g AS (SELECT DISTINCT run_id, split FROM scored_rows),
grid AS (SELECT g.run_id, g.split, i / 100 AS t FROM g, range(1, 100) r(i)),
pt AS (
  SELECT grid.run_id, grid.split, t,
    (SELECT count(*) FROM scored_rows s WHERE s.run_id = grid.run_id AND s.split = grid.split AND label = 1 AND score >= t) AS tp,
    (SELECT count(*) FROM scored_rows s WHERE s.run_id = grid.run_id AND s.split = grid.split AND label = 0 AND score >= t) AS fp,
    (SELECT count(*) FROM scored_rows s WHERE s.run_id = grid.run_id AND s.split = grid.split AND label = 1) AS P
  FROM grid),
m AS (SELECT *, tp / (tp + fp + 1e-9) AS precision, tp / (P + 1e-9) AS recall FROM pt),
f AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-9) AS f1 FROM m),
b AS (SELECT run_id, split, max(f1) AS mf FROM f GROUP BY ALL),
bt AS (SELECT f.run_id, f.split, min(t) AS bt FROM f JOIN b ON f.run_id = b.run_id AND f.split = b.split AND f.f1 = b.mf GROUP BY ALL)
SELECT f.run_id, f.split, t AS threshold, precision, recall, f1, (t = bt.bt) AS is_best
FROM f JOIN bt USING (run_id, split)
"""

OPERATING_POINT_SQL = f"""
WITH {_THRESHOLDS},
d AS (SELECT DISTINCT s.run_id, score, threshold FROM scored_rows s JOIN th USING (run_id) WHERE split = 'test'),
pick AS (SELECT run_id, any_value(threshold) AS threshold, arg_min(score, [abs(score - threshold), score]) AS s
         FROM d GROUP BY ALL)
SELECT p.run_id, p.threshold, p.s AS score,
  (SELECT count(*) FILTER (WHERE label = 1) / count(*) FROM scored_rows x WHERE x.run_id = p.run_id AND split = 'test' AND score >= p.s) AS precision,
  (SELECT CASE WHEN count(*) FILTER (WHERE label = 1) > 0 THEN
      count(*) FILTER (WHERE label = 1 AND score >= p.s) / count(*) FILTER (WHERE label = 1) END
   FROM scored_rows x WHERE x.run_id = p.run_id AND split = 'test') AS recall
FROM pick p
"""

CLASSIFY_SQL = f"""
WITH {_THRESHOLDS}
SELECT s.run_id, split, row_id, score, threshold,
       CASE WHEN NOT isnan(score) AND score >= threshold THEN 1 ELSE 0 END::INT AS predicted
FROM scored_rows s JOIN th USING (run_id)
"""

THRESHOLD_THEN_HOLDOUT_SQL = f"""
WITH {_VAL_LADDER},
floor AS (SELECT run_id, CASE WHEN max(P) > 0 THEN max(score) FILTER (WHERE tp / P >= 0.85) ELSE 0.5 END AS t
          FROM vlad GROUP BY ALL),
tt AS (SELECT DISTINCT run_id FROM scored_rows WHERE split = 'test'),
th AS (SELECT tt.run_id, coalesce(floor.t, 0.5) AS t FROM tt LEFT JOIN floor USING (run_id)),
c AS (SELECT s.run_id, any_value(t) AS threshold,
        count(*) FILTER (WHERE label = 1 AND score >= t) AS tp, count(*) FILTER (WHERE label = 0 AND score >= t) AS fp,
        count(*) FILTER (WHERE label = 1 AND NOT score >= t) AS fn, count(*) FILTER (WHERE label = 0 AND NOT score >= t) AS tn
      FROM scored_rows s JOIN th USING (run_id) WHERE split = 'test' GROUP BY ALL),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT run_id, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM r
"""

_TEST_SUITE = _SUITE.replace("FROM scored_rows", "FROM (SELECT * FROM scored_rows WHERE split = 'test')")

COMPARE_DATASETS_SQL = f"""
WITH {_TEST_SUITE}
SELECT (SELECT any_value(dataset) FROM scored_rows x WHERE x.run_id = suite.run_id AND x.split = 'test') AS dataset,
       run_id, threshold, roc_auc, avg_precision, precision_fraud, recall_fraud, f1_fraud,
       (tp + fn) / (tp + fp + fn + tn) AS positive_rate
FROM suite
"""

_VERDICT = """
SELECT run_id, dataset, metric, value, target,
       coalesce(value IS NOT NULL AND NOT isnan(value) AND value >= target, false) AS passed,
       bool_and(coalesce(value IS NOT NULL AND NOT isnan(value) AND value >= target, false)) OVER (PARTITION BY run_id)
         AS run_passed
FROM rows
"""

HOLDOUT_BENCHMARK_GATE_SQL = f"""
WITH {_TEST_SUITE},
ds AS (SELECT run_id, any_value(dataset) AS dataset FROM scored_rows WHERE split = 'test' GROUP BY ALL),
long AS (
  SELECT run_id, 'roc_auc' AS metric, roc_auc AS value FROM suite UNION ALL
  SELECT run_id, 'avg_precision', avg_precision FROM suite UNION ALL
  SELECT run_id, 'recall_fraud', recall_fraud FROM suite UNION ALL
  SELECT run_id, 'precision_fraud', precision_fraud FROM suite),
rows AS (SELECT l.run_id, ds.dataset, l.metric, l.value, t.target
         FROM long l JOIN ds USING (run_id) JOIN metric_targets t ON t.dataset = ds.dataset AND t.metric = l.metric)
{_VERDICT}
"""

_LATEST = """
latest AS (SELECT run_id, split, metric, arg_max(value, logged_at) AS value, max(logged_at) AS logged_at
           FROM run_metrics GROUP BY ALL)
"""

REGISTRY_GATE_SQL = f"""
WITH {_LATEST},
rows AS (SELECT r.run_id, r.dataset, t.metric, l.value, t.target
         FROM model_runs r JOIN metric_targets t USING (dataset)
         LEFT JOIN latest l ON l.run_id = r.run_id AND l.metric = t.metric AND l.split = 'holdout')
{_VERDICT}
"""

CHAMPION_CHALLENGER_SQL = f"""
WITH {_TEST_SUITE},
m AS (SELECT s.*, r.dataset, r.version, r.stage FROM suite s JOIN model_runs r USING (run_id)),
ch AS (SELECT * FROM m WHERE stage = 'Production')
SELECT c.dataset, c.run_id AS challenger_run_id, ch.run_id AS champion_run_id,
       round(c.f1_fraud - ch.f1_fraud, 6) AS delta_f1, round(c.roc_auc - ch.roc_auc, 6) AS delta_auc,
       round(c.precision_fraud - ch.precision_fraud, 6) AS delta_precision,
       round(c.recall_fraud - ch.recall_fraud, 6) AS delta_recall,
       coalesce(round(c.f1_fraud - ch.f1_fraud, 6) >= 0, false) AS passed
FROM m c JOIN ch ON c.dataset = ch.dataset AND c.version > ch.version AND c.stage <> 'Production'
"""

PROMOTION_DECISION_SQL = f"""
WITH {_LATEST},
f AS (SELECT r.*, l.value AS f1, CASE WHEN r.dataset = 'credit' THEN 0.45 ELSE 0.74 END AS floor
      FROM model_runs r LEFT JOIN latest l ON l.run_id = r.run_id AND l.split = 'holdout' AND l.metric = 'f1_fraud'),
cand AS (SELECT model_name, arg_max(run_id, version) AS run_id, arg_max(f1, version) AS f1 FROM f
         WHERE stage IN ('None', 'Staging') AND f1 IS NOT NULL AND NOT isnan(f1) AND f1 >= floor GROUP BY ALL),
champ AS (SELECT model_name, arg_max(run_id, version) AS run_id, arg_max(f1, version) AS f1 FROM f
          WHERE stage = 'Production' GROUP BY ALL),
m AS (SELECT DISTINCT model_name FROM model_runs)
SELECT m.model_name, cand.run_id AS candidate_run_id, champ.run_id AS champion_run_id,
       round(cand.f1 - champ.f1, 6) AS gain,
       CASE WHEN cand.run_id IS NULL THEN 'no_action'
            WHEN champ.run_id IS NULL OR champ.f1 IS NULL OR isnan(champ.f1) THEN 'promote'
            WHEN round(cand.f1 - champ.f1, 6) >= 0.02 THEN 'promote' ELSE 'keep' END AS decision
FROM m LEFT JOIN cand USING (model_name) LEFT JOIN champ USING (model_name)
"""

# The isotonic fit by its min-max closed form: g(x_i) = max over j <= i of min over k >= i of the
# weighted mean of labels on distinct scores j..k.
_ISOTONIC = """
v AS (SELECT run_id, score, count(*) AS w, sum(label) AS wy,
             row_number() OVER (PARTITION BY run_id ORDER BY score) AS i
      FROM scored_rows WHERE split = 'val' GROUP BY run_id, score),
c AS (SELECT *, sum(w) OVER (PARTITION BY run_id ORDER BY i) AS cw, sum(wy) OVER (PARTITION BY run_id ORDER BY i) AS cy
      FROM v),
mm AS (SELECT x.run_id, x.i, a.i AS j, min((b.cy - a.cy + a.wy) / (b.cw - a.cw + a.w)) AS mn
       FROM c x JOIN c a ON a.run_id = x.run_id AND a.i <= x.i JOIN c b ON b.run_id = x.run_id AND b.i >= x.i
       GROUP BY x.run_id, x.i, a.i),
fit AS (SELECT c.run_id, c.score, max(mn) AS fitted, any_value(c.w) AS rows
        FROM mm JOIN c ON c.run_id = mm.run_id AND c.i = mm.i GROUP BY c.run_id, c.score)
"""

ISOTONIC_FIT_SQL = f"""
WITH {_ISOTONIC}
SELECT run_id, score, fitted, rows::BIGINT AS rows FROM fit
"""

ISOTONIC_APPLY_SQL = f"""
WITH {_ISOTONIC},
t AS (SELECT run_id, row_id, score FROM scored_rows WHERE split = 'test'),
nb AS (SELECT t.*,
         (SELECT max(f.score) FROM fit f WHERE f.run_id = t.run_id AND f.score <= t.score) AS a,
         (SELECT min(f.score) FROM fit f WHERE f.run_id = t.run_id AND f.score >= t.score) AS b FROM t),
vv AS (SELECT nb.*, fa.fitted AS fa, fb.fitted AS fb FROM nb
        LEFT JOIN fit fa ON fa.run_id = nb.run_id AND fa.score = nb.a
        LEFT JOIN fit fb ON fb.run_id = nb.run_id AND fb.score = nb.b)
SELECT run_id, row_id, score,
  least(greatest(CASE WHEN a IS NULL THEN fb WHEN b IS NULL THEN fa WHEN a = b THEN fa
                      ELSE fa + (fb - fa) * (score - a) / (b - a) END, 0.0), 1.0) AS calibrated
FROM vv
"""

CALIBRATION_CURVE_SQL = """
SELECT run_id, split, least(greatest(floor(score * 10), 0), 9)::INT AS bin, count(*) AS rows,
       avg(score) AS mean_score, avg(label::DOUBLE) AS positive_rate
FROM scored_rows WHERE NOT isnan(score) GROUP BY ALL
"""

QUERIES = {
    "calibration_curve": CALIBRATION_CURVE_SQL,
    "pr_curve": PR_CURVE_SQL,
    "roc_curve": ROC_CURVE_SQL,
    "roc_auc": ROC_AUC_SQL,
    "average_precision": AVERAGE_PRECISION_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "metric_suite": METRIC_SUITE_SQL,
    "threshold_recall_floor": THRESHOLD_RECALL_FLOOR_SQL,
    "threshold_max_f1": THRESHOLD_MAX_F1_SQL,
    "threshold_min_cost": THRESHOLD_MIN_COST_SQL,
    "threshold_grid": THRESHOLD_GRID_SQL,
    "operating_point": OPERATING_POINT_SQL,
    "classify": CLASSIFY_SQL,
    "threshold_then_holdout": THRESHOLD_THEN_HOLDOUT_SQL,
    "compare_datasets": COMPARE_DATASETS_SQL,
    "holdout_benchmark_gate": HOLDOUT_BENCHMARK_GATE_SQL,
    "registry_gate": REGISTRY_GATE_SQL,
    "champion_challenger": CHAMPION_CHALLENGER_SQL,
    "promotion_decision": PROMOTION_DECISION_SQL,
    "isotonic_fit": ISOTONIC_FIT_SQL,
    "isotonic_apply": ISOTONIC_APPLY_SQL,
}

UPSERT_RUN_METRICS_SQL = """
WITH l AS (SELECT run_id, split, metric, arg_max(value, logged_at) AS value, max(logged_at) AS logged_at
           FROM run_metrics GROUP BY ALL)
SELECT l.run_id, l.split, l.metric, l.value, l.logged_at, r.model_name, r.version
FROM l LEFT JOIN model_runs r USING (run_id)
"""

PREDICTION_STORE_ROUNDTRIP_SQL = "SELECT run_id, dataset, split, row_id, label, score FROM scored_rows"

# Reference SQL of the jobs in ``registry``.
REGISTRY_QUERIES = {
    "upsert_run_metrics": UPSERT_RUN_METRICS_SQL,
    "prediction_store_roundtrip": PREDICTION_STORE_ROUNDTRIP_SQL,
}

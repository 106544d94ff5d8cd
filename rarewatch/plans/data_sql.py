"""Reference SQL (DuckDB dialect) for the ingest, preparation and profiling jobs.

Each constant states what one job returns over views named after the input
tables. Jobs whose membership is open (seeded samples) have invariant tests
instead of a reference query.
"""

_FEATURES = ["Time", "Amount"] + [f"V{i}" for i in range(1, 29)]
_COLS = ", ".join(_FEATURES)

CANONICAL_PROJECTION_SQL = f"SELECT {_COLS} FROM card_txn"

_CHECKS = (
    [(c, "not_null", f"{c} IS NULL") for c in _FEATURES + ["Class"]]
    + [(c, "finite", f"{c} IS NOT NULL AND (isnan({c}) OR isinf({c}))") for c in _FEATURES]
    + [(c, "non_negative", f"{c} IS NOT NULL AND NOT isnan({c}) AND {c} < 0") for c in ("Time", "Amount")]
    + [("Class", "in_set", "Class IS NOT NULL AND Class NOT IN (0, 1)")]
)

VALUE_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{k}' AS \"check\", count(*) FILTER (WHERE {p}) AS n_failed FROM card_txn"
    for c, k, p in _CHECKS)

SCHEMA_CHECK_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS \"column\", 'ok' AS status, count(*) FILTER (WHERE {c} IS NOT NULL AND TRY_CAST({c} AS DOUBLE) IS NULL)"
     f"::BIGINT AS n_uncoercible FROM card_txn" for c in _FEATURES]
    + ["SELECT 'Class', 'ok', count(*) FILTER (WHERE Class IS NOT NULL AND Class::DOUBLE <> floor(Class::DOUBLE))::BIGINT"
       " FROM card_txn"])

VALIDATE_CARD_DATASET_SQL = f"""
WITH c AS (SELECT count(*) AS n_rows, count(*) FILTER (WHERE Class = 1) AS n_positives,
  {", ".join(f"count(*) FILTER (WHERE {p}) AS c{i}" for i, (_, _, p) in enumerate(_CHECKS))} FROM card_txn),
r AS (SELECT *, CASE WHEN n_rows > 0 THEN n_positives / n_rows ELSE 0.0 END AS positive_rate FROM c),
e AS (SELECT *, list_sort(list_distinct(list_filter([{", ".join(f"CASE WHEN c{i} > 0 THEN '{c}:{k}' END" for i, (c, k, _) in enumerate(_CHECKS))},
  CASE WHEN NOT (positive_rate > 0.0005 AND positive_rate < 0.05) THEN 'positive_rate' END], lambda x: x IS NOT NULL))) AS errors
  FROM r)
SELECT len(errors) = 0 AS passed, n_rows, n_positives, positive_rate, errors FROM e
"""

INGEST_CHECK_SQL = """
SELECT count(*) AS n_rows, 31 AS n_columns,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE Class = 1) / count(*) ELSE 0.0 END AS positive_rate,
       count(*) >= 200000 AS ok
FROM card_txn
"""

INGEST_CARD_TRANSACTIONS_SQL = f"""
SELECT txn_id, {", ".join(f"{c}::DOUBLE AS {c}" for c in _FEATURES)}, Class::INT AS Class FROM card_txn
"""

_CLASS_TEXT = """CASE WHEN regexp_matches(trim(default_flag), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
       AND TRY_CAST(trim(default_flag) AS DOUBLE) = floor(TRY_CAST(trim(default_flag) AS DOUBLE))
  THEN TRY_CAST(TRY_CAST(trim(default_flag) AS DOUBLE) AS INT) END"""

INGEST_CREDIT_DEFAULT_SQL = f"""
SELECT account_id, {", ".join(f"x{i}::DOUBLE AS x{i}" for i in range(1, 24))}, ({_CLASS_TEXT})::INT AS Class
FROM credit_default
"""

COERCE_NUMERIC_SQL = f"""
SELECT default_flag AS raw, ({_CLASS_TEXT})::INT AS Class, count(*) AS rows FROM credit_default GROUP BY default_flag
"""

ENCODE_LABELS_SQL = """
SELECT DISTINCT txId, CASE WHEN class = '1' THEN 1 ELSE 0 END::INT AS Class
FROM (SELECT DISTINCT txId, class FROM chain_txn_classes) WHERE class <> 'unknown'
"""

INGEST_CHAIN_TRANSACTIONS_SQL = f"""
SELECT f.txId, f.time_step, {", ".join(f"f.f{i}" for i in range(1, 166))},
       CASE WHEN c.class = '1' THEN 1 ELSE 0 END::INT AS Class
FROM chain_txn_features f JOIN (SELECT DISTINCT txId, class FROM chain_txn_classes) c USING (txId)
WHERE c.class <> 'unknown'
"""

DEDUP_EXACT_SQL = f"""
SELECT min(txn_id) AS txn_id, count(*) AS copies FROM card_txn GROUP BY {_COLS}, Class
"""

_TEMPORAL = """
t AS (SELECT txn_id, Time, Class, row_number() OVER (ORDER BY Time, txn_id) - 1 AS r, count(*) OVER () AS n
      FROM card_txn WHERE Class IN (0, 1) AND Time IS NOT NULL AND NOT isnan(Time)),
s AS (SELECT *, CASE WHEN r >= n - floor(0.15 * n) THEN 'test'
                     WHEN r >= n - 2 * floor(0.15 * n) THEN 'val' ELSE 'train' END AS split FROM t)
"""

TEMPORAL_SPLIT_SQL = f"WITH {_TEMPORAL} SELECT txn_id, Time, split FROM s"

SPLIT_SUMMARY_SQL = f"""
WITH {_TEMPORAL},
n AS (SELECT * FROM (VALUES ('train'), ('val'), ('test')) v(split))
SELECT n.split, count(s.txn_id) AS rows, count(s.txn_id) FILTER (WHERE Class = 1) AS positives,
       CASE WHEN count(s.txn_id) > 0 THEN count(s.txn_id) FILTER (WHERE Class = 1) / count(s.txn_id) ELSE 0.0 END AS rate
FROM n LEFT JOIN s USING (split) GROUP BY n.split
"""

_SCALER = """
v AS (SELECT 'Time' AS "column", Time AS x FROM card_txn UNION ALL SELECT 'Amount', Amount FROM card_txn),
q AS (SELECT "column", quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
      FROM v WHERE x IS NOT NULL AND isfinite(x) GROUP BY ALL),
sc AS (SELECT *, CASE WHEN q3 - q1 = 0 THEN 1.0 ELSE q3 - q1 END AS iqr FROM q)
"""

ROBUST_SCALER_FIT_SQL = f'WITH {_SCALER} SELECT "column", median, q1, q3, iqr FROM sc'

ROBUST_SCALE_SQL = f"""
WITH {_SCALER}
SELECT txn_id, (Time - t.median) / t.iqr AS Time, (Amount - a.median) / a.iqr AS Amount, V1
FROM card_txn, (SELECT * FROM sc WHERE "column" = 'Time') t, (SELECT * FROM sc WHERE "column" = 'Amount') a
"""

CLASS_BALANCE_SQL = """
WITH c AS (SELECT Class, count(*) AS rows FROM card_txn GROUP BY Class)
SELECT Class, rows, rows / sum(rows) OVER () AS share,
       CASE WHEN sum(rows) FILTER (WHERE Class = 1) OVER () > 0
            THEN coalesce(sum(rows) FILTER (WHERE Class = 0) OVER (), 0) / sum(rows) FILTER (WHERE Class = 1) OVER () END
         AS ratio
FROM c
"""

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, count(x) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev,
  min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT {c} AS x FROM card_txn WHERE {c} IS NOT NULL AND isfinite({c}))""" for c in _FEATURES)

CLASS_HISTOGRAM_SQL = """
WITH r AS (SELECT Class, Amount AS v FROM card_txn WHERE Class IN (0, 1) AND Amount IS NOT NULL AND isfinite(Amount)),
cap AS (SELECT quantile_cont(v, 0.99) AS cap, quantile_cont(v, 0.99) / 59 AS w FROM r),
b AS (SELECT Class, v, least(floor(v / w), 58)::INT AS b0, w FROM r, cap WHERE v >= 0 AND v <= cap),
b2 AS (SELECT Class, CASE WHEN b0 > 0 AND v < b0 * w THEN b0 - 1
                          WHEN b0 < 58 AND v >= (b0 + 1) * w THEN b0 + 1 ELSE b0 END AS bin FROM b),
grid AS (SELECT c.Class, g.bin FROM (SELECT DISTINCT Class FROM r) c, range(0, 59) g(bin)),
cnt AS (SELECT grid.Class, grid.bin, count(b2.bin) AS count FROM grid LEFT JOIN b2 USING (Class, bin) GROUP BY ALL)
SELECT Class, bin::INT AS bin, bin * w AS lower, (bin + 1) * w AS upper, count,
       CASE WHEN sum(count) OVER (PARTITION BY Class) > 0 THEN count / (sum(count) OVER (PARTITION BY Class) * w) END
         AS density
FROM cnt, cap
"""

AUTO_CLASS_WEIGHT_SQL = f"""
WITH l AS (
  SELECT 'card' AS dataset, Class AS label FROM card_txn
  UNION ALL SELECT 'credit', CASE trim(default_flag) WHEN '1' THEN 1 WHEN '0' THEN 0 END FROM credit_default
  UNION ALL SELECT 'chain', CASE WHEN c.class = '1' THEN 1 ELSE 0 END
    FROM chain_txn_features f JOIN (SELECT DISTINCT txId, class FROM chain_txn_classes) c USING (txId)
    WHERE c.class <> 'unknown'),
a AS (SELECT dataset, count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) AS positives
      FROM l WHERE label IN (0, 1) GROUP BY ALL)
SELECT dataset, negatives, positives, round_even(negatives / greatest(positives, 1), 2) AS weight,
       negatives / greatest(positives, 1) AS weight_exact
FROM a
"""

CLASS_BALANCE_BY_STEP_SQL = """
SELECT time_step, count(*) AS rows, count(*) FILTER (WHERE class = '1') AS illicit,
       count(*) FILTER (WHERE class = '2') AS licit, count(*) FILTER (WHERE class = 'unknown') AS unknown,
       count(*) FILTER (WHERE class IS NULL) AS missing,
       CASE WHEN count(*) FILTER (WHERE class IN ('1', '2')) > 0
            THEN count(*) FILTER (WHERE class = '1') / count(*) FILTER (WHERE class IN ('1', '2')) END AS illicit_rate
FROM chain_txn_features f LEFT JOIN (SELECT DISTINCT txId, class FROM chain_txn_classes) c USING (txId)
GROUP BY time_step
"""

CUTOFF_SPLIT_SQL = """
WITH l AS (SELECT f.time_step, CASE WHEN c.class = '1' THEN 1 ELSE 0 END AS Class
           FROM chain_txn_features f JOIN (SELECT DISTINCT txId, class FROM chain_txn_classes) c USING (txId)
           WHERE c.class <> 'unknown')
SELECT CASE WHEN time_step <= 34 THEN 'train' ELSE 'test' END AS split, count(*) AS n_rows,
       count(*) FILTER (WHERE Class = 1) AS n_positives, count(*) FILTER (WHERE Class = 1) / count(*) AS positive_rate,
       min(time_step) AS min_step, max(time_step) AS max_step
FROM l GROUP BY 1
"""

QUERIES = {
    "canonical_projection": CANONICAL_PROJECTION_SQL,
    "schema_check": SCHEMA_CHECK_SQL,
    "value_checks": VALUE_CHECKS_SQL,
    "validate_card_dataset": VALIDATE_CARD_DATASET_SQL,
    "ingest_check": INGEST_CHECK_SQL,
    "ingest_card_transactions": INGEST_CARD_TRANSACTIONS_SQL,
    "ingest_credit_default": INGEST_CREDIT_DEFAULT_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "encode_labels": ENCODE_LABELS_SQL,
    "ingest_chain_transactions": INGEST_CHAIN_TRANSACTIONS_SQL,
    "dedup_exact": DEDUP_EXACT_SQL,
    "temporal_split": TEMPORAL_SPLIT_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "robust_scaler_fit": ROBUST_SCALER_FIT_SQL,
    "robust_scale": ROBUST_SCALE_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "describe_columns": DESCRIBE_COLUMNS_SQL,
    "class_histogram": CLASS_HISTOGRAM_SQL,
    "auto_class_weight": AUTO_CLASS_WEIGHT_SQL,
    "class_balance_by_step": CLASS_BALANCE_BY_STEP_SQL,
    "cutoff_split": CUTOFF_SPLIT_SQL,
}

# Which job module runs each query above.
MODULES = {
    **{k: "ingest" for k in ("canonical_projection", "schema_check", "value_checks", "validate_card_dataset",
                             "ingest_check", "ingest_card_transactions", "ingest_credit_default", "coerce_numeric",
                             "encode_labels", "ingest_chain_transactions")},
    **{k: "preparation" for k in ("dedup_exact", "temporal_split", "split_summary", "robust_scaler_fit",
                                  "robust_scale")},
    **{k: "profiling" for k in ("class_balance", "describe_columns", "class_histogram", "auto_class_weight",
                                "class_balance_by_step", "cutoff_split")},
}

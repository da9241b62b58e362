"""Expected-result SQL (DuckDB dialect) for the feature, example and metric jobs.

Each constant states, over the tables registered under their own names, what
the matching job returns; the tests run both and compare.
"""

from __future__ import annotations

from cohortml.plans.cohort_sql import COHORT_SQL, curve_areas_sql

_U = "CAST('0x' || substr(md5('11:' || {key}), 1, 8) AS BIGINT) / 4294967296.0"
_PART = "CASE WHEN " + _U + " < 0.7 THEN 'train' ELSE 'test' END"

# Long tuples, exact repeats once, and the dictionary of names.
_TUPLES = "SELECT DISTINCT patient_id, feature, value FROM patient_features"
FEATURE_DICTIONARY_SQL = """
SELECT feature, CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT feature FROM patient_features) d
"""

ASSEMBLE_VECTORS_SQL = f"""
SELECT p.patient_id, list(coalesce(v.value, 0.0) ORDER BY d.position) AS features
FROM (SELECT DISTINCT patient_id FROM patient_features) p
CROSS JOIN ({FEATURE_DICTIONARY_SQL}) d
LEFT JOIN (SELECT patient_id, feature, max(value) AS value FROM ({_TUPLES}) t GROUP BY ALL) v
  ON v.patient_id = p.patient_id AND v.feature = d.feature
GROUP BY p.patient_id
"""

_LONG_VECTORS = f"""
SELECT a.patient_id, u.position, u.x
FROM ({ASSEMBLE_VECTORS_SQL}) a,
     LATERAL (SELECT CAST(i - 1 AS INTEGER) AS position, a.features[i] AS x
              FROM range(1, len(a.features) + 1) r(i)) u
"""

SCALER_FIT_SQL = f"""
SELECT s.position, d.feature, s.mean, s.std
FROM (SELECT position, avg(x) AS mean, CASE WHEN count(*) > 1 THEN stddev_samp(x) END AS std
      FROM ({_LONG_VECTORS}) l GROUP BY position) s
JOIN ({FEATURE_DICTIONARY_SQL}) d USING (position)
"""

SCALER_TRANSFORM_SQL = f"""
SELECT l.patient_id,
       list(CASE WHEN s.std IS NULL OR s.std = 0 THEN 0.0 ELSE (l.x - s.mean) / s.std END
            ORDER BY l.position) AS features
FROM ({_LONG_VECTORS}) l JOIN ({SCALER_FIT_SQL}) s USING (position)
GROUP BY l.patient_id
"""
PATIENT_FEATURE_VECTORS_SQL = SCALER_TRANSFORM_SQL

JOIN_LABELS_SQL = f"""
SELECT c.patient_id, CASE WHEN c.expire_flag = 'Y' THEN 1.0 ELSE 0.0 END AS label, a.features
FROM ({COHORT_SQL}) c JOIN ({ASSEMBLE_VECTORS_SQL}) a USING (patient_id)
"""

CLASS_COUNTS_SQL = "SELECT CAST(label AS DOUBLE) AS label, count(*) AS examples FROM labeled_points GROUP BY 1"

FILTER_BY_CLASS_SQL = "SELECT patient_id, label, features FROM labeled_points WHERE label = 1.0"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT patient_id, label, features, {_PART.format(key='patient_id')} AS part FROM labeled_points
"""


def _draws_sql(source: str) -> str:
    return f"""
WITH neg AS (SELECT *, row_number() OVER (ORDER BY patient_id) - 1 AS rk FROM ({source}) s WHERE label = 0.0),
     sizes AS (SELECT (SELECT count(*) FROM ({source}) s WHERE label = 1.0) AS p, (SELECT count(*) FROM neg) AS n),
     picks AS (SELECT i AS draw_id,
                      CAST('0x' || substr(md5('11:draw:' || CAST(i AS VARCHAR)), 1, 15) AS BIGINT) % sizes.n AS rk
               FROM sizes, range(0, CASE WHEN sizes.n = 0 THEN 0 ELSE sizes.p END) r(i))
SELECT CAST(picks.draw_id AS BIGINT) AS draw_id, neg.patient_id, neg.label, neg.features
FROM picks JOIN neg USING (rk)
"""


SAMPLE_WITH_REPLACEMENT_SQL = _draws_sql("SELECT patient_id, label, features FROM labeled_points")

BALANCE_CLASSES_SQL = f"""
SELECT CAST(-1 AS BIGINT) AS draw_id, patient_id, label, features FROM labeled_points
WHERE label = 1.0 AND EXISTS (SELECT 1 FROM labeled_points WHERE label = 0.0)
UNION ALL ({SAMPLE_WITH_REPLACEMENT_SQL})
"""

BALANCED_TRAIN_TEST_SPLIT_SQL = f"""
SELECT draw_id, patient_id, label, features,
       {_PART.format(key="patient_id || ':' || CAST(draw_id AS VARCHAR)")} AS part
FROM ({BALANCE_CLASSES_SQL}) b
"""


def gradient_descent_sql(train: str, kind: str, size: int = 8, iterations: int = 100) -> str:
    """Final weights ``(position, weight)`` of the study's recurrence over ``train``
    (columns ``features``, ``label``), as a recursive CTE, one step per level."""
    reg = 0.01 if kind == "svm" else 0.0
    ws = [f"w{k}" for k in range(size)]
    dot = " + ".join(f"x{k} * w.w{k}" for k in range(size))
    if kind == "svm":
        coef = f"CASE WHEN (2 * y - 1) * ({dot}) < 1 THEN -(2 * y - 1) ELSE 0.0 END"
    else:
        coef = f"(1.0 / (1.0 + exp(-({dot}))) - y)"
    step = "(1.0 / sqrt(w.t + 1))"
    updates = ", ".join(
        f"w.w{k} * (1 - {reg} * {step}) - (sum({coef} * x{k}) / count(*)) * {step} AS w{k}" for k in range(size)
    )
    xs = ", ".join(f"features[{k + 1}] AS x{k}" for k in range(size))
    return f"""
WITH RECURSIVE tr AS (SELECT CAST(label AS DOUBLE) AS y, {xs} FROM ({train}) s),
steps(t, {', '.join(ws)}) AS (
  SELECT 0, {', '.join('0.0::DOUBLE' for _ in ws)}
  UNION ALL
  SELECT w.t + 1, {updates}
  FROM steps w, tr WHERE w.t < {iterations}
  GROUP BY w.t, {', '.join('w.' + x for x in ws)}
),
last AS (SELECT * FROM steps ORDER BY t DESC LIMIT 1)
SELECT CAST(k AS INTEGER) AS position,
       [{', '.join(ws)}][k + 1] AS weight
FROM last, range(0, {size}) r(k)
"""


def _scores_sql(kind: str) -> str:
    train = f"SELECT * FROM labeled_points WHERE {_U.format(key='patient_id')} < 0.7"
    weights = gradient_descent_sql(train, kind)
    dot = "list_sum(list_transform(range(1, len(l.features) + 1), lambda i: l.features[i] * wv.ws[i]))"
    score = dot if kind == "svm" else f"1.0 / (1.0 + exp(-({dot})))"
    return f"""
WITH wv AS (SELECT list(weight ORDER BY position) AS ws FROM ({weights}) g)
SELECT l.patient_id, {score} AS score, l.label
FROM labeled_points l, wv WHERE {_U.format(key='l.patient_id')} >= 0.7
"""


SVM_TRAIN_SQL = gradient_descent_sql("SELECT features, label FROM labeled_points", "svm")
LOGISTIC_TRAIN_SQL = gradient_descent_sql("SELECT features, label FROM labeled_points", "logistic")
SVM_SCORE_SQL = _scores_sql("svm")
LOGISTIC_SCORE_SQL = _scores_sql("logistic")

_RUN_SCORES = "SELECT run_id, score, label FROM model_scores"
AREA_UNDER_ROC_SQL = f"SELECT run_id, auroc FROM ({curve_areas_sql(_RUN_SCORES, 'run_id')}) a"
AREA_UNDER_PR_SQL = f"SELECT run_id, aupr FROM ({curve_areas_sql(_RUN_SCORES, 'run_id')}) a"

SCORE_CALIBRATION_SQL = """
WITH g AS (SELECT run_id, score, count(*) AS rows, count(*) FILTER (WHERE label = 1.0) AS deaths
           FROM model_scores GROUP BY run_id, score),
     c AS (SELECT *, sum(rows) OVER (PARTITION BY run_id ORDER BY score) - rows AS lower,
                  sum(rows) OVER (PARTITION BY run_id) AS n
           FROM g)
SELECT run_id, CAST(floor(10.0 * lower / n) AS INTEGER) AS decile, CAST(sum(rows) AS BIGINT) AS rows,
       CAST(sum(deaths) AS BIGINT) AS deaths, sum(score * rows) / sum(rows) AS mean_score,
       sum(deaths) / sum(rows) AS observed_rate
FROM c GROUP BY run_id, decile
"""

OPERATING_POINTS_SQL = """
WITH r AS (SELECT run_id, count(*) FILTER (WHERE label = 1.0) AS p, count(*) FILTER (WHERE label = 0.0) AS n
           FROM model_scores GROUP BY run_id),
     g AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1.0) AS p, count(*) FILTER (WHERE label = 0.0) AS n
           FROM model_scores GROUP BY run_id, score),
     c AS (SELECT run_id, score, CAST(sum(p) OVER w AS BIGINT) AS tp, CAST(sum(n) OVER w AS BIGINT) AS fp
           FROM g WINDOW w AS (PARTITION BY run_id ORDER BY score DESC))
SELECT run_id, score AS threshold, tp, fp, p - tp AS fn, n - fp AS tn,
       tp / nullif(p, 0) AS recall, fp / nullif(n, 0) AS false_alarm_rate, tp / nullif(tp + fp, 0) AS precision
FROM c JOIN r USING (run_id)
"""

"""Expected-result SQL (DuckDB dialect) for the study jobs over the raw stay export."""

from __future__ import annotations

from cohortml.plans.cohort_sql import COHORT_SQL, curve_areas_sql
from cohortml.plans.example_sql import _draws_sql, gradient_descent_sql

_U = "CAST('0x' || substr(md5('11:' || {key}), 1, 8) AS BIGINT) / 4294967296.0"
_FEATURES = (
    "age",
    "CASE WHEN gender = 'F' THEN 0.0 ELSE 1.0 END",
    "sapsi_first",
    "sapsi_min",
    "sapsi_max",
    "sofa_first",
    "sofa_min",
    "sofa_max",
)

_UNSCALED = f"""
SELECT patient_id, CASE WHEN expire_flag = 'Y' THEN 1.0 ELSE 0.0 END AS label,
       {', '.join(f'CAST({e} AS DOUBLE) AS f{k}' for k, e in enumerate(_FEATURES))}
FROM ({COHORT_SQL}) c
"""


def _scaled(source: str, stats_source: str) -> str:
    stats = ", ".join(f"avg(f{k}) AS m{k}, stddev_samp(f{k}) AS s{k}" for k in range(8))
    cells = ", ".join(
        f"CASE WHEN st.s{k} IS NULL OR st.s{k} = 0 THEN 0.0 ELSE coalesce((u.f{k} - st.m{k}) / st.s{k}, 0.0) END" for k in range(8)
    )
    return f"""
SELECT u.patient_id, u.label, [{cells}] AS features
FROM ({source}) u, (SELECT {stats} FROM ({stats_source}) z) st
"""


# One labelled vector per cohort patient, standardized over the whole cohort.
COHORT_LABELED_VECTORS_SQL = _scaled(_UNSCALED, _UNSCALED)


def _sets(vectors: str) -> str:
    """The rows of both regimes, drawn and split."""
    balanced = f"""
SELECT CAST(-1 AS BIGINT) AS draw_id, patient_id, label, features FROM ({vectors}) l
WHERE label = 1.0 AND EXISTS (SELECT 1 FROM ({vectors}) m WHERE label = 0.0)
UNION ALL ({_draws_sql(vectors)})
"""
    return f"""
SELECT 'imbalanced' AS regime, CASE WHEN {_U.format(key='patient_id')} < 0.7 THEN 'train' ELSE 'test' END AS part,
       patient_id, label, features
FROM ({vectors}) l
UNION ALL
SELECT 'balanced' AS regime,
       CASE WHEN {_U.format(key="patient_id || ':' || CAST(draw_id AS VARCHAR)")} < 0.7 THEN 'train' ELSE 'test' END AS part,
       patient_id, label, features
FROM ({balanced}) b
"""


SPLIT_SIZES_SQL = f"""
SELECT regime, part, count(*) AS rows, count(*) FILTER (WHERE label = 1.0) AS deaths,
       count(DISTINCT patient_id) AS patients
FROM ({_sets(COHORT_LABELED_VECTORS_SQL)}) s GROUP BY regime, part
"""


def _report(sets: str) -> str:
    parts = []
    for regime in ("imbalanced", "balanced"):
        for kind in ("svm", "logistic"):
            train = f"SELECT features, label FROM ({sets}) s WHERE regime = '{regime}' AND part = 'train'"
            weights = gradient_descent_sql(train, kind)
            dot = "list_sum(list_transform(range(1, 9), lambda i: t.features[i] * wv.ws[i]))"
            score = dot if kind == "svm" else f"1.0 / (1.0 + exp(-({dot})))"
            parts.append(f"""
SELECT '{regime}' AS regime, '{kind}' AS model, wv.ws AS weights, {score} AS score, t.label
FROM (SELECT list(weight ORDER BY position) AS ws FROM ({weights}) g) wv
LEFT JOIN (SELECT * FROM ({sets}) s WHERE regime = '{regime}' AND part = 'test') t ON TRUE
""")
    scored = " UNION ALL ".join(parts)
    areas = curve_areas_sql(
        f"SELECT regime || '/' || model AS run, score, label FROM ({scored}) x WHERE label IS NOT NULL", "run"
    )
    return f"""
SELECT w.regime, w.model, w.weights, a.auroc, a.aupr
FROM (SELECT DISTINCT regime, model, weights FROM ({scored}) x) w
LEFT JOIN ({areas}) a ON a.run = w.regime || '/' || w.model
"""


LINEAR_MODEL_REPORT_SQL = _report(_sets(COHORT_LABELED_VECTORS_SQL))

_WITH_GAPS = f"SELECT * REPLACE ({', '.join(f'nullif(f{k}, -999999.0) AS f{k}' for k in (3, 4, 6, 7))}) FROM ({_UNSCALED}) v"
IMPUTED_SCORE_REPORT_SQL = _report(_sets(_scaled(_WITH_GAPS, _WITH_GAPS)))

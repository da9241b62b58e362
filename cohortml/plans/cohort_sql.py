"""Expected-result SQL (DuckDB dialect) for the cohort and profiling jobs.

Each constant states, as plain SQL over the raw tables registered under their
own names, what the matching job in :mod:`cohortml.plans.cohort_jobs`
returns. The tests run both and compare.
"""

from __future__ import annotations

_DECIMAL = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
_STAY_TIME = r"'^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)'"
_CHART_TIME = r"'^([0-9]+)/([0-9]+)/([0-9]+) ([0-9]+):([0-9]+)'"
_SCORES = ("sapsi_first", "sapsi_min", "sapsi_max", "sofa_first", "sofa_min", "sofa_max")


def _time(column: str, pattern: str, seconds: bool) -> str:
    t = f"coalesce({column}, '')"
    f = [f"TRY_CAST(regexp_extract({t}, {pattern}, {i}) AS INTEGER)" for i in range(1, 7 if seconds else 6)]
    sec = f"to_seconds({f[5]})" if seconds else "to_seconds(0)"
    return (
        f"CASE WHEN regexp_matches({t}, {pattern}) THEN "
        f"make_timestamp({f[0]}, 1, 1, 0, 0, 0) + to_months({f[1]} - 1) + to_days({f[2]} - 1) "
        f"+ to_hours({f[3]}) + to_minutes({f[4]}) + {sec} "
        f"ELSE error('unreadable time in column {column}') END"
    )


def _score(column: str) -> str:
    t = f"trim(coalesce({column}, ''))"
    return f"CASE WHEN regexp_matches({t}, {_DECIMAL}) THEN CAST({t} AS DOUBLE) ELSE -999999.0 END AS {column}"


# Typed stays: one row per raw stay.
TYPED_STAYS_SQL = f"""
SELECT coalesce(icustay_id, '') AS stay_id,
       coalesce(subject_id, '') AS patient_id,
       coalesce(gender, '') AS gender,
       coalesce(hospital_expire_flg, '') AS expire_flag,
       {_time('icustay_intime', _STAY_TIME, True)} AS intime,
       {_time('icustay_outtime', _STAY_TIME, True)} AS outtime,
       CASE WHEN regexp_matches(trim(coalesce(icustay_admit_age, '')), {_DECIMAL})
            THEN CAST(trim(coalesce(icustay_admit_age, '')) AS DOUBLE)
            ELSE error('unreadable number in column icustay_admit_age') END AS age,
       {', '.join(_score(c) for c in _SCORES)}
FROM icu_stays
"""

# Typed stays with both admission scores recorded.
SCORED_STAYS_SQL = f"""
SELECT * FROM ({TYPED_STAYS_SQL}) t
WHERE sapsi_first <> -999999.0 AND sofa_first <> -999999.0
"""

# Each patient's latest scored stay; ties on time go to the greatest stay id.
COHORT_SQL = f"""
SELECT stay_id, patient_id, gender, expire_flag, intime, outtime, age,
       {', '.join(_SCORES)}
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY intime DESC, stay_id DESC) AS rn
      FROM ({SCORED_STAYS_SQL}) s) r
WHERE rn = 1
"""

# Kept notes, typed.
TYPED_NOTES_SQL = f"""
SELECT note_id, coalesce(subject_id, '') AS patient_id, coalesce(hadm_id, '') AS admission_id,
       {_time('charttime', _CHART_TIME, False)} AS charttime, text
FROM (SELECT * FROM note_events WHERE text IS NOT NULL AND text <> '') k
"""

STAYS_TYPED_INGEST_SQL = TYPED_STAYS_SQL
NOTES_TYPED_INGEST_SQL = TYPED_NOTES_SQL
NOTES_CSV_INGEST_SQL = f"SELECT patient_id, admission_id, charttime, text FROM ({TYPED_NOTES_SQL}) n"
FILTER_SCORED_STAYS_SQL = SCORED_STAYS_SQL
LATEST_STAY_SQL = COHORT_SQL

COHORT_COUNTS_SQL = f"""
SELECT (SELECT count(charttime) FROM ({TYPED_NOTES_SQL}) n) AS notes,
       (SELECT count(DISTINCT patient_id) FROM ({TYPED_NOTES_SQL}) n) AS note_patients,
       (SELECT count(*) FROM ({COHORT_SQL}) c) AS stays,
       (SELECT count(DISTINCT patient_id) FROM ({COHORT_SQL}) c) AS stay_patients
"""

COHORT_SUMMARY_BY_GENDER_SQL = f"""
SELECT gender, count(*) AS patients,
       count(*) FILTER (WHERE expire_flag = 'Y') AS deaths,
       (count(*) FILTER (WHERE expire_flag = 'Y')) / count(*) AS death_rate,
       avg(sapsi_first) AS mean_sapsi_first, avg(sofa_first) AS mean_sofa_first
FROM ({COHORT_SQL}) c GROUP BY gender
"""

ENCODE_GENDER_SQL = """
SELECT coalesce(icustay_id, '') AS stay_id, coalesce(gender, '') AS gender,
       CASE WHEN gender = 'F' THEN 0.0 ELSE 1.0 END AS gender_code
FROM icu_stays
"""

ENCODE_LABEL_SQL = """
SELECT coalesce(icustay_id, '') AS stay_id, coalesce(hospital_expire_flg, '') AS expire_flag,
       CASE WHEN hospital_expire_flg = 'Y' THEN 1.0 ELSE 0.0 END AS label
FROM icu_stays
"""

# The cohort's eight unscaled features, long.
FEATURE_TUPLES_SQL = f"""
SELECT patient_id, feature, value FROM (
  SELECT patient_id, age, CASE WHEN gender = 'F' THEN 0.0 ELSE 1.0 END AS gender,
         sapsi_first AS sapadm, sapsi_min AS sapmin, sapsi_max AS sapmax,
         sofa_first AS sofaadm, sofa_min AS sofamin, sofa_max AS sofamax
  FROM ({COHORT_SQL}) c)
UNPIVOT (value FOR feature IN (age, gender, sapadm, sapmin, sapmax, sofaadm, sofamin, sofamax))
"""

_FEATURE_ORDER = ("age", "gender", "sapadm", "sapmin", "sapmax", "sofaadm", "sofamin", "sofamax")

COHORT_FEATURE_STATS_SQL = f"""
SELECT CAST(CASE feature {' '.join(f"WHEN '{n}' THEN {i}" for i, n in enumerate(_FEATURE_ORDER))} END AS INTEGER) AS position,
       feature, count(*) AS n, avg(value) AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(value) END AS std,
       count(*) FILTER (WHERE value = -999999.0) AS markers
FROM ({FEATURE_TUPLES_SQL}) t GROUP BY feature
"""

SCORE_MISSING_PROFILE_SQL = f"""
WITH d AS (
  SELECT stay_id, {', '.join(f'max(CASE WHEN {c} = -999999.0 THEN 1 ELSE 0 END) AS {c}' for c in _SCORES)},
         max(CASE WHEN sapsi_first = -999999.0 OR sofa_first = -999999.0 THEN 1 ELSE 0 END) AS dropped
  FROM ({TYPED_STAYS_SQL}) t GROUP BY stay_id
), tot AS (
  SELECT count(*) AS stays, {', '.join(f'sum({c}) AS {c}' for c in _SCORES)}, sum(dropped) AS dropped FROM d
)
{' UNION ALL '.join(f"SELECT '{c}' AS score, stays, CAST({c} AS BIGINT) AS missing, {c} / stays AS missing_share, CAST(dropped AS BIGINT) AS dropped FROM tot" for c in _SCORES)}
"""


def curve_areas_sql(source: str, by: str) -> str:
    """AUROC and AUPR per ``by`` over ``source`` with columns (by, score, label)."""
    return f"""
WITH g AS (
  SELECT {by}, score, count(*) FILTER (WHERE label = 1.0) AS p, count(*) FILTER (WHERE label = 0.0) AS n
  FROM ({source}) s GROUP BY {by}, score
), c AS (
  SELECT *, sum(p) OVER w AS tp, sum(n) OVER w AS fp
  FROM g WINDOW w AS (PARTITION BY {by} ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), t AS (
  SELECT {by}, p, n,
         n * (tp - p / 2.0) AS roc_term,
         CASE WHEN p > 0 THEN p * (tp / (tp + fp)
              + CASE WHEN (tp - p) + (fp - n) = 0 THEN 1.0 ELSE (tp - p) / ((tp - p) + (fp - n)) END) / 2.0
              ELSE 0.0 END AS pr_term
  FROM c
)
SELECT {by},
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(roc_term) / (sum(p) * sum(n)) END AS auroc,
       CASE WHEN sum(p) > 0 THEN sum(pr_term) / sum(p) END AS aupr
FROM t GROUP BY {by}
"""


_SEVERITY_SOURCE = f"""
SELECT score_name, score, CASE WHEN expire_flag = 'Y' THEN 1.0 ELSE 0.0 END AS label
FROM (SELECT 'sapsi_first' AS score_name, sapsi_first AS score, expire_flag FROM ({COHORT_SQL}) a
      UNION ALL SELECT 'sofa_first', sofa_first, expire_flag FROM ({COHORT_SQL}) b) u
"""

SEVERITY_SCORE_DISCRIMINATION_SQL = f"""
SELECT a.score_name AS score, s.patients, s.deaths, a.auroc, a.aupr
FROM ({curve_areas_sql(_SEVERITY_SOURCE, 'score_name')}) a
JOIN (SELECT score_name, count(*) AS patients, count(*) FILTER (WHERE label = 1.0) AS deaths
      FROM ({_SEVERITY_SOURCE}) x GROUP BY score_name) s USING (score_name)
"""

# The stay export read back from its CSV stand-in: every column text, NULL as ''.
CSV_TABLE_SQL = """
SELECT coalesce(icustay_id, '') AS icustay_id, coalesce(subject_id, '') AS subject_id,
       coalesce(gender, '') AS gender, coalesce(hospital_expire_flg, '') AS hospital_expire_flg,
       coalesce(icustay_intime, '') AS icustay_intime, coalesce(icustay_outtime, '') AS icustay_outtime,
       coalesce(icustay_admit_age, '') AS icustay_admit_age, coalesce(sapsi_first, '') AS sapsi_first,
       coalesce(sapsi_min, '') AS sapsi_min, coalesce(sapsi_max, '') AS sapsi_max,
       coalesce(sofa_first, '') AS sofa_first, coalesce(sofa_min, '') AS sofa_min,
       coalesce(sofa_max, '') AS sofa_max
FROM icu_stays
"""

COHORT_STAY_LENGTH_EXACT_SQL = f"""
SELECT CASE WHEN expire_flag = 'Y' THEN 1.0 ELSE 0.0 END AS label, count(*) AS stays,
       avg(epoch(outtime) - epoch(intime)) / 3600.0 AS mean_hours,
       min(epoch(outtime) - epoch(intime)) / 3600.0 AS min_hours,
       max(epoch(outtime) - epoch(intime)) / 3600.0 AS max_hours
FROM ({COHORT_SQL}) c GROUP BY 1
"""

NOTE_PATIENT_LINKS_SQL = f"""
WITH p AS (SELECT coalesce(subject_id, '') AS patient_id, count(*) AS notes
           FROM note_events WHERE text IS NOT NULL AND text <> '' GROUP BY 1),
     l AS (SELECT p.*, c.patient_id IS NULL AS unlinked FROM p LEFT JOIN ({COHORT_SQL}) c USING (patient_id))
SELECT CAST(sum(notes) AS BIGINT) AS notes,
       CAST(coalesce(sum(notes) FILTER (WHERE unlinked), 0) AS BIGINT) AS notes_without_stay,
       coalesce(sum(notes) FILTER (WHERE unlinked), 0) / sum(notes) AS notes_without_stay_share,
       count(*) AS patients, count(*) FILTER (WHERE unlinked) AS patients_without_stay
FROM l
"""

FILTER_NONEMPTY_NOTES_SQL = """
SELECT note_id, subject_id, hadm_id, charttime, text FROM note_events WHERE text IS NOT NULL AND text <> ''
"""

COERCE_SCORES_SQL = f"""
SELECT coalesce(icustay_id, '') AS stay_id, {', '.join(_score(c) for c in _SCORES)} FROM icu_stays
"""

CAST_AGE_STRICT_SQL = f"""
SELECT stay_id, age FROM ({TYPED_STAYS_SQL}) t
"""

PARSE_STAY_TIMES_SQL = f"""
SELECT stay_id, intime, outtime FROM ({TYPED_STAYS_SQL}) t
"""

PARSE_NOTE_TIMES_SQL = f"""
SELECT note_id, charttime FROM ({TYPED_NOTES_SQL}) t
"""

ROW_COUNTS_SQL = f"SELECT notes, stays FROM ({COHORT_COUNTS_SQL}) c"
DISTINCT_PATIENTS_SQL = f"SELECT note_patients, stay_patients FROM ({COHORT_COUNTS_SQL}) c"

STAYS_BY_ADMISSION_YEAR_SQL = f"""
WITH t AS ({TYPED_STAYS_SQL}),
     a AS (SELECT year(intime) AS year, count(DISTINCT stay_id) AS stays FROM t GROUP BY 1),
     s AS (SELECT year(intime) AS year, count(DISTINCT stay_id) AS scored_stays FROM t
           WHERE sapsi_first <> -999999.0 AND sofa_first <> -999999.0 GROUP BY 1),
     c AS (SELECT year(intime) AS year, count(*) AS cohort_stays FROM ({COHORT_SQL}) x GROUP BY 1)
SELECT CAST(a.year AS INTEGER) AS year, a.stays, coalesce(s.scored_stays, 0) AS scored_stays,
       coalesce(c.cohort_stays, 0) AS cohort_stays
FROM a LEFT JOIN s USING (year) LEFT JOIN c USING (year)
"""

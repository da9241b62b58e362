"""Expected-result SQL (DuckDB dialect) for the note text jobs."""

from __future__ import annotations

from cohortml.plans.cohort_sql import COHORT_SQL, TYPED_NOTES_SQL

_DOCS = """
SELECT DISTINCT note_id AS doc_id, coalesce(subject_id, '') AS patient_id, text
FROM note_events WHERE text IS NOT NULL AND text <> ''
"""

_TERM_ARRAYS = f"""
SELECT doc_id, patient_id, regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+') AS t FROM ({_DOCS}) d
"""

TOKENIZE_NOTES_SQL = f"""
SELECT doc_id, CAST(pos AS INTEGER) AS pos, term FROM (
  SELECT doc_id, unnest(range(len(t))) AS pos, unnest(t) AS term FROM ({_TERM_ARRAYS}) a
) x
"""

_DOC_TERMS = f"""
SELECT doc_id, patient_id, term, count(*) AS cnt
FROM (SELECT doc_id, patient_id, unnest(t) AS term FROM ({_TERM_ARRAYS}) a) x
GROUP BY doc_id, patient_id, term
"""

TERM_INDEX_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY occurrences DESC, term) - 1 AS INTEGER) AS term_index, occurrences
FROM (SELECT term, CAST(sum(cnt) AS BIGINT) AS occurrences FROM ({_DOC_TERMS}) d GROUP BY term) f
"""

TERM_COUNTS_SQL = f"""
SELECT d.doc_id, i.term_index, CAST(d.cnt AS DOUBLE) AS cnt
FROM ({_DOC_TERMS}) d JOIN ({TERM_INDEX_SQL}) i USING (term)
"""

VOCABULARY_SIZE_SQL = f"""
SELECT CAST((SELECT count(*) FROM ({TERM_INDEX_SQL}) i) AS INTEGER) AS terms,
       (SELECT count(DISTINCT doc_id) FROM ({_DOC_TERMS}) d) AS documents
"""

TFIDF_WEIGHTS_SQL = f"""
WITH dt AS ({_DOC_TERMS}),
     nd AS (SELECT count(DISTINCT doc_id) AS d FROM dt),
     df AS (SELECT term, count(*) AS df FROM dt GROUP BY term),
     idx AS ({TERM_INDEX_SQL})
SELECT dt.doc_id, idx.term_index, CAST(dt.cnt AS DOUBLE) AS cnt,
       ln((nd.d + 1.0) / (df.df + 1.0)) AS idf,
       dt.cnt * ln((nd.d + 1.0) / (df.df + 1.0)) AS weight
FROM dt JOIN df USING (term) JOIN idx USING (term), nd
"""


def _vectors(entries: str, key: str, value: str) -> str:
    return f"""
SELECT {key}, CAST((SELECT count(*) FROM ({TERM_INDEX_SQL}) i) AS INTEGER) AS size,
       list(term_index ORDER BY term_index) AS indices,
       list(CAST({value} AS DOUBLE) ORDER BY term_index) AS "values"
FROM ({entries}) e GROUP BY {key}
"""


NOTE_TERM_VECTORS_SQL = _vectors(TERM_COUNTS_SQL, "doc_id", "cnt")
NOTE_TFIDF_VECTORS_SQL = _vectors(TFIDF_WEIGHTS_SQL, "doc_id", "weight")
PATIENT_NOTE_TERM_VECTORS_SQL = _vectors(
    f"""SELECT d.patient_id, i.term_index, sum(d.cnt) AS cnt
        FROM ({_DOC_TERMS}) d JOIN ({TERM_INDEX_SQL}) i USING (term) GROUP BY d.patient_id, i.term_index""",
    "patient_id",
    "cnt",
)

# Per-term occurrences and documents, the state the streaming term counts keep.
TERM_FREQUENCIES_SQL = f"""
SELECT term, CAST(sum(cnt) AS BIGINT) AS occurrences, count(*) AS documents
FROM ({_DOC_TERMS}) d GROUP BY term
"""
STREAM_NOTE_TERM_COUNTS_SQL = TERM_FREQUENCIES_SQL


def _note_length_sql() -> str:
    return f"""
WITH p AS (SELECT patient_id, count(*) AS notes, sum(len(t)) AS terms FROM ({_TERM_ARRAYS}) a GROUP BY patient_id),
     j AS (SELECT CASE WHEN c.expire_flag = 'Y' THEN 1.0 ELSE 0.0 END AS label, p.notes, p.terms
           FROM ({COHORT_SQL}) c LEFT JOIN p USING (patient_id))
SELECT label, count(*) AS patients, count(notes) AS patients_with_notes,
       CAST(coalesce(sum(notes), 0) AS BIGINT) AS notes, CAST(coalesce(sum(terms), 0) AS BIGINT) AS terms,
       coalesce(sum(notes), 0) / count(*) AS notes_per_patient,
       CASE WHEN coalesce(sum(notes), 0) > 0 THEN sum(terms) / sum(notes) END AS terms_per_note
FROM j GROUP BY label
"""


NOTE_LENGTH_BY_OUTCOME_SQL = _note_length_sql()

MORTALITY_TERMS_SQL = f"""
WITH e AS (
  SELECT DISTINCT patient_id, expire_flag = 'Y' AS died, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+')) AS term
  FROM ({TYPED_NOTES_SQL}) n JOIN ({COHORT_SQL}) c USING (patient_id)
  WHERE charttime <= intime + INTERVAL 24 HOUR
), t AS (
  SELECT count(DISTINCT patient_id) FILTER (WHERE died) AS d, count(DISTINCT patient_id) FILTER (WHERE NOT died) AS s FROM e
), k AS (
  SELECT term, count(*) FILTER (WHERE died) AS deaths, count(*) FILTER (WHERE NOT died) AS survivors FROM e GROUP BY term
), o AS (
  SELECT *, ln((deaths + 0.5) * (s - survivors + 0.5) / ((survivors + 0.5) * (d - deaths + 0.5))) AS log_odds FROM k, t
)
SELECT term, deaths, survivors, log_odds,
       log_odds / sqrt(1 / (deaths + 0.5) + 1 / (survivors + 0.5) + 1 / (d - deaths + 0.5) + 1 / (s - survivors + 0.5)) AS z
FROM o
"""

NOTE_VOCABULARY_DRIFT_SQL = f"""
WITH docs AS (SELECT DISTINCT note_id, admission_id, charttime, text FROM ({TYPED_NOTES_SQL}) n),
dated AS (
  SELECT text, CAST(year(CASE WHEN admission_id = '' THEN charttime
                         ELSE min(charttime) OVER (PARTITION BY admission_id) END) AS INTEGER) AS year FROM docs
), tokens AS (SELECT year, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+')) AS term FROM dated),
years AS (SELECT year, count(*) AS n FROM tokens GROUP BY year),
terms AS (SELECT term, count(*) AS occurrences FROM tokens GROUP BY term),
own AS (SELECT term, year, count(*) AS c FROM tokens GROUP BY term, year),
total AS (SELECT count(*) AS t FROM tokens),
gaps AS (
  SELECT term, occurrences, year, coalesce(c, 0) / n AS share, t,
         CAST(coalesce(c, 0) AS HUGEINT) * t - CAST(n AS HUGEINT) * occurrences AS above
  FROM terms CROSS JOIN years CROSS JOIN total LEFT JOIN own USING (term, year)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY above DESC, year) AS h,
         row_number() OVER (PARTITION BY term ORDER BY above, year) AS l FROM gaps
)
SELECT term, any_value(occurrences) AS occurrences, CAST(sum(abs(above)) AS DOUBLE) / any_value(t) / any_value(t) AS drift,
       max(year) FILTER (WHERE h = 1) AS high_year, max(share) FILTER (WHERE h = 1) AS high_share,
       max(year) FILTER (WHERE l = 1) AS low_year, max(share) FILTER (WHERE l = 1) AS low_share
FROM ranked GROUP BY term
"""

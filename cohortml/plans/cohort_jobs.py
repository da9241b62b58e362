"""Jobs over the raw stay and note exports: ingest, cohort and data-quality profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.functions.encoding import gender_code, outcome_label
from cohortml.functions.parsing import (
    MISSING_SCORE,
    decimal_or_marker,
    is_chart_time,
    is_decimal,
    is_stay_time,
    lenient_chart_time,
    lenient_stay_time,
    strict_decimal,
    text_or_empty,
)
from cohortml.operators import features as feat
from cohortml.operators.cleaning import (
    SCORE_COLUMNS,
    checked_stays,
    filter_scored_stays,
    is_scored,
    kept_notes,
    typed_notes,
    typed_stays,
)
from cohortml.operators.cohort import cohort, latest_stay
from cohortml.operators.metrics import curve_areas
from cohortml.plans._io import write_table
from cohortml.session import materialize, scratch_path
from cohortml.sources.tables import raw_notes, raw_stays


def stays_typed_ingest(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Type every raw stay and write the typed stays table.

    One row per input row, repeats included. An unreadable age or time fails
    the job before anything is committed (the write is one job), with an error
    naming the column.
    """
    return write_table(spark, typed_stays(raw_stays(spark, tables_dir)), "stays_typed", output)


def notes_typed_ingest(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Drop notes without text, type the rest and write the typed notes table."""
    return write_table(spark, typed_notes(raw_notes(spark, tables_dir)), "notes_typed", output)


def filter_scored_stays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed stays with both admission scores recorded."""
    return filter_scored_stays(typed_stays(raw_stays(spark, tables_dir)))


def latest_stay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort: each patient's latest scored stay, as a typed row."""
    return cohort(raw_stays(spark, tables_dir))


def feature_tuples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort stays melted into eight unscaled (patient, feature, value) tuples each."""
    return feat.feature_tuples(cohort(raw_stays(spark, tables_dir)))


def encode_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stay's gender text and its numeric code (exactly 'F' is 0.0, else 1.0)."""
    raw = raw_stays(spark, tables_dir)
    return raw.select(
        text_or_empty("icustay_id").alias("stay_id"),
        text_or_empty("gender").alias("gender"),
        gender_code("gender").alias("gender_code"),
    )


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stay's death flag text and its label (exactly 'Y' is 1.0, else 0.0)."""
    raw = raw_stays(spark, tables_dir)
    return raw.select(
        text_or_empty("icustay_id").alias("stay_id"),
        text_or_empty("hospital_expire_flg").alias("expire_flag"),
        outcome_label("hospital_expire_flg").alias("label"),
    )


def cohort_labeled_vectors(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One labelled, standardized eight-value vector per cohort patient, written as a table."""
    labeled = feat.standardized_cohort_vectors(cohort(raw_stays(spark, tables_dir)), keep=materialize)
    return write_table(spark, labeled, "cohort_labeled_vectors", output)


def _one_row(*parts: DataFrame) -> DataFrame:
    """Combine single-row aggregates with disjoint columns into one row, lazily."""
    columns = [c for p in parts for c in p.columns]
    padded = [
        p.select(*[F.col(c) if c in p.columns else F.lit(None).cast("long").alias(c) for c in columns])
        for p in parts
    ]
    union = padded[0]
    for p in padded[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.max(c).alias(c) for c in columns])


def cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept notes and their distinct patients; cohort stays and their distinct patients.

    Kept notes are typed too, so an unreadable chart time on one fails the job.
    """
    notes = typed_notes(raw_notes(spark, tables_dir)).agg(
        F.count("charttime").alias("notes"), F.count_distinct("patient_id").alias("note_patients")
    )
    stays = cohort(raw_stays(spark, tables_dir)).agg(
        F.count(F.lit(1)).alias("stays"), F.count_distinct("patient_id").alias("stay_patients")
    )
    return _one_row(notes, stays).select("notes", "note_patients", "stays", "stay_patients")


def cohort_summary_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recorded gender of the cohort: patients, deaths, death rate, mean admission scores."""
    c = cohort(raw_stays(spark, tables_dir))
    return c.groupBy("gender").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count(F.when(F.col("expire_flag") == "Y", F.lit(1))).alias("deaths"),
        F.avg("sapsi_first").alias("mean_sapsi_first"),
        F.avg("sofa_first").alias("mean_sofa_first"),
    ).select(
        "gender",
        "patients",
        "deaths",
        (F.col("deaths") / F.col("patients")).alias("death_rate"),
        "mean_sapsi_first",
        "mean_sofa_first",
    )


def score_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct stays lack each score, and how many the score filter drops.

    Repeated exports of a stay count once: rows are reduced to one flag set per
    stay id (a shuffle of ids and flags only, never whole rows).
    """
    typed = checked_stays(raw_stays(spark, tables_dir))
    flags = typed.groupBy("stay_id").agg(
        *[F.max((F.col(c) == MISSING_SCORE).cast("int")).alias(c) for c in SCORE_COLUMNS],
        F.max((~is_scored()).cast("int")).alias("_dropped"),
    )
    totals = flags.agg(
        F.count(F.lit(1)).alias("stays"),
        *[F.sum(c).cast("long").alias(c) for c in SCORE_COLUMNS],
        F.sum("_dropped").cast("long").alias("dropped"),
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("score"), F.col(c).alias("missing")) for c in SCORE_COLUMNS])
    ).alias("r")
    return totals.select("stays", "dropped", rows).select(
        F.col("r.score").alias("score"),
        "stays",
        F.col("r.missing").alias("missing"),
        (F.col("r.missing") / F.col("stays")).alias("missing_share"),
        "dropped",
    )


def cohort_feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation and marker count of each unscaled cohort feature."""
    vectors = feat.cohort_vectors(cohort(raw_stays(spark, tables_dir)))
    aggs = [F.count(F.lit(1)).alias("n")]
    for k in range(len(feat.FEATURE_NAMES)):
        x = F.col("features").getItem(k)
        aggs += [
            F.avg(x).alias(f"m{k}"),
            F.stddev_samp(x).alias(f"s{k}"),
            F.count(F.when(x == MISSING_SCORE, F.lit(1))).alias(f"k{k}"),
        ]
    stats = vectors.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("position"),
                    F.lit(name).alias("feature"),
                    F.col(f"m{k}").alias("mean"),
                    F.when(F.col("n") > 1, F.col(f"s{k}")).alias("std"),
                    F.col(f"k{k}").alias("markers"),
                )
                for k, name in enumerate(feat.FEATURE_NAMES)
            ]
        )
    ).alias("r")
    return stats.select("n", rows).select(
        F.col("r.position").alias("position"),
        F.col("r.feature").alias("feature"),
        "n",
        F.col("r.mean").alias("mean"),
        F.col("r.std").alias("std"),
        F.col("r.markers").alias("markers"),
    )


def severity_score_discrimination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUROC and AUPR of each raw admission score used alone to rank cohort deaths."""
    c = cohort(raw_stays(spark, tables_dir)).select(
        outcome_label("expire_flag").alias("label"), "sapsi_first", "sofa_first"
    )
    long = c.unpivot("label", ["sapsi_first", "sofa_first"], "score_name", "score")
    areas = curve_areas(long, by=("score_name",))
    sizes = long.groupBy("score_name").agg(
        F.count(F.lit(1)).alias("patients"), F.count(F.when(F.col("label") == 1.0, F.lit(1))).alias("deaths")
    )
    return sizes.join(areas, "score_name", "left").select(
        F.col("score_name").alias("score"), "patients", "deaths", "auroc", "aupr"
    )


def approx_distinct_patients(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct patients with notes and with scored stays.

    One pass each, no shuffle of ids; ``rsd`` is the target relative error.
    """
    notes = kept_notes(raw_notes(spark, tables_dir)).agg(
        F.approx_count_distinct("subject_id", rsd).alias("note_patients")
    )
    stays = raw_stays(spark, tables_dir)
    scored = stays.where(
        (decimal_or_marker("sapsi_first") != MISSING_SCORE) & (decimal_or_marker("sofa_first") != MISSING_SCORE)
    ).agg(F.approx_count_distinct(text_or_empty("subject_id"), rsd).alias("stay_patients"))
    return _one_row(notes, scored).select("note_patients", "stay_patients")


__all__ = [
    "approx_distinct_patients",
    "cast_age_strict",
    "coerce_scores",
    "cohort_stay_length",
    "distinct_patients",
    "filter_nonempty_notes",
    "note_patient_links",
    "parse_note_times",
    "parse_stay_times",
    "row_counts",
    "cohort_counts",
    "cohort_feature_stats",
    "cohort_labeled_vectors",
    "cohort_summary_by_gender",
    "encode_gender",
    "encode_label",
    "feature_tuples_job",
    "filter_scored_stays_job",
    "latest_stay",
    "latest_stay_job",
    "notes_typed_ingest",
    "score_missing_profile",
    "severity_score_discrimination",
    "stays_by_admission_year",
    "stays_typed_ingest",
]


def cohort_stay_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ICU length of stay, in hours, of cohort stays by outcome label.

    Per label: stays, mean, minimum and maximum hours, and an approximate
    median (a bounded-memory quantile sketch, so no outcome group is ever
    gathered in one task).
    """
    c = cohort(raw_stays(spark, tables_dir))
    # Wall-clock difference of the zone-less times; no session time zone is involved.
    hours = F.timestamp_diff("SECOND", F.col("intime"), F.col("outtime")) / F.lit(3600.0)
    return (
        c.select(outcome_label("expire_flag").alias("label"), hours.alias("hours"))
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.avg("hours").alias("mean_hours"),
            F.min("hours").alias("min_hours"),
            F.max("hours").alias("max_hours"),
            F.percentile_approx("hours", 0.5, 10000).alias("approx_median_hours"),
        )
    )


def note_patient_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many kept notes, and how many patients with notes, have no cohort stay.

    Notes are first reduced to one row per patient (partial aggregation, so a
    patient with a tenth of all notes is split over tasks), and only that
    table is joined to the cohort's patients.
    """
    per_patient = (
        kept_notes(raw_notes(spark, tables_dir))
        .groupBy(F.coalesce(F.col("subject_id"), F.lit("")).alias("patient_id"))
        .agg(F.count(F.lit(1)).alias("notes"))
    )
    in_cohort = cohort(raw_stays(spark, tables_dir)).select("patient_id", F.lit(True).alias("_stay"))
    linked = per_patient.join(in_cohort, "patient_id", "left")
    unlinked = F.col("_stay").isNull()
    return linked.agg(
        F.sum("notes").alias("notes"),
        F.coalesce(F.sum(F.when(unlinked, F.col("notes"))), F.lit(0)).cast("long").alias("notes_without_stay"),
        F.count(F.lit(1)).alias("patients"),
        F.count(F.when(unlinked, F.lit(1))).alias("patients_without_stay"),
    ).select(
        "notes",
        "notes_without_stay",
        (F.col("notes_without_stay") / F.col("notes")).alias("notes_without_stay_share"),
        "patients",
        "patients_without_stay",
    )


def filter_nonempty_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw notes whose text is neither NULL nor ''; whitespace-only text stays."""
    return kept_notes(raw_notes(spark, tables_dir))


def coerce_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stay's six severity scores as doubles, unreadable text as the missing marker."""
    raw = raw_stays(spark, tables_dir)
    return raw.select(
        text_or_empty("icustay_id").alias("stay_id"), *[decimal_or_marker(c).alias(c) for c in SCORE_COLUMNS]
    )


def cast_age_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stay's age as a double; an unreadable age fails the job naming the column."""
    raw = raw_stays(spark, tables_dir)
    return raw.select(
        text_or_empty("icustay_id").alias("stay_id"),
        strict_decimal("icustay_admit_age", "icustay_admit_age").alias("age"),
    )


def parse_stay_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stay's admission and discharge times, read leniently; unreadable times fail the job."""
    raw = raw_stays(spark, tables_dir)
    return raw.select(
        text_or_empty("icustay_id").alias("stay_id"),
        lenient_stay_time("icustay_intime", "icustay_intime").alias("intime"),
        lenient_stay_time("icustay_outtime", "icustay_outtime").alias("outtime"),
    )


def parse_note_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart times of kept notes, read leniently; an unreadable one fails the job."""
    notes = kept_notes(raw_notes(spark, tables_dir))
    return notes.select("note_id", lenient_chart_time("charttime", "charttime").alias("charttime"))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept notes and cohort stays."""
    return cohort_counts(spark, tables_dir).select("notes", "stays")


def distinct_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients among kept notes and in the cohort."""
    return cohort_counts(spark, tables_dir).select("note_patients", "stay_patients")


def stays_by_admission_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed stays, scored stays and cohort stays per admission year.

    Shows the de-identification shift: a share of stays sits centuries ahead
    of the rest. One aggregation by year counts typed and scored stays, each stay id once; the
    cohort is counted by year separately; both results hold one row per year.
    """
    typed = checked_stays(raw_stays(spark, tables_dir))
    all_years = typed.groupBy(F.year("intime").alias("year")).agg(
        F.count_distinct("stay_id").alias("stays"), F.count_distinct(F.when(is_scored(), F.col("stay_id"))).alias("scored_stays")
    )
    in_cohort = cohort(raw_stays(spark, tables_dir)).groupBy(F.year("intime").alias("year")).agg(
        F.count(F.lit(1)).alias("cohort_stays")
    )
    return (
        all_years.join(in_cohort, "year", "left")
        .select(
            F.col("year").cast("int").alias("year"),
            "stays",
            F.coalesce("scored_stays", F.lit(0)).alias("scored_stays"),
            F.coalesce("cohort_stays", F.lit(0)).alias("cohort_stays"),
        )
    )


def _unreadable(checks: dict[str, Column]) -> Column:
    """The names of a row's columns that fail their check."""
    names = F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks.items()])
    return F.filter(names, lambda n: n.isNotNull()).alias("unreadable")


def quarantine_ingest(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Type both exports, setting rows with an unreadable age or time aside instead of failing.

    ``(source, rows_read, dropped, typed, set_aside)``, one row per export. Writes the
    folders ``stays_typed``, ``notes_typed``, ``stays_set_aside`` and ``notes_set_aside``
    under ``output``; rows set aside keep their text and name their ``unreadable``
    columns. Notes without text are dropped first.
    """
    folder = output or scratch_path(spark, "quarantine_ingest")
    stay_checks = {c: is_stay_time(c) for c in ("icustay_intime", "icustay_outtime")}
    exports = (
        ("icu_stays", "stays", raw_stays(spark, tables_dir), lambda raw: raw, typed_stays, stay_checks | {"icustay_admit_age": is_decimal("icustay_admit_age")}),
        ("note_events", "notes", raw_notes(spark, tables_dir), kept_notes, typed_notes, {"charttime": is_chart_time("charttime")}),
    )
    rows = []
    for source, name, raw, kept, typed, checks in exports:
        checked = kept(raw).select("*", _unreadable(checks))
        good = write_table(spark, typed(checked.where(F.size("unreadable") == 0)), name, f"{folder}/{name}_typed").count()
        bad = write_table(spark, checked.where(F.size("unreadable") > 0), name, f"{folder}/{name}_set_aside").count()
        read = raw.count()
        rows.append((source, read, read - good - bad, good, bad))
    return spark.createDataFrame(rows, "source string, rows_read long, dropped long, typed long, set_aside long")


def notes_by_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each note with the stay that it follows: ``(note_id, patient_id, stay_id, hours, during_stay)``.

    That is the patient's last stay that had begun when the note was charted; without
    one the last three columns are NULL. A patient's stays, few and short rows, are
    gathered and meet the notes in one join; texts are left behind before it.
    """
    notes = typed_notes(raw_notes(spark, tables_dir)).select("note_id", "patient_id", "charttime").dropDuplicates(["note_id"])
    stay = F.struct("intime", "stay_id", "outtime")
    stays = checked_stays(raw_stays(spark, tables_dir)).groupBy("patient_id").agg(F.array_sort(F.collect_set(stay)).alias("stays"))
    begun = F.filter("stays", lambda s: s["intime"] <= F.col("charttime"))
    linked = notes.join(stays, "patient_id", "left").withColumn("stay", F.try_element_at(begun, F.lit(-1)))
    return linked.select(
        "note_id",
        "patient_id",
        "stay.stay_id",
        (F.timestamp_diff("SECOND", F.col("stay.intime"), F.col("charttime")) / 3600.0).alias("hours"),
        (F.col("charttime") <= F.col("stay.outtime")).alias("during_stay"),
    )

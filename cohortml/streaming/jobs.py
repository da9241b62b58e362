"""Streaming jobs over the raw stay and note exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.operators.cleaning import filter_scored_stays, kept_notes, typed_notes, typed_stays
from cohortml.operators.cohort import latest_stay
from cohortml.operators.risk import death_risk, load_risk_model
from cohortml.operators.text import document_term_counts, term_frequencies
from cohortml.session import scratch_path
from cohortml.streaming.changes import ChangeTable


def stream_source(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder, a glob or a single file).

    Files are taken oldest first, rows in file order; the schema comes from
    the files already present, as a stream cannot infer it.
    """
    schema = spark.read.parquet(path).schema
    source_path = path
    if "://" not in path and os.path.isfile(path):
        # A stream source lists a folder; a one-character glob selects a single file.
        source_path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_path)


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()


def _run_into(table: ChangeTable, changes: DataFrame, checkpoint: str, fold_every: int | None = None) -> None:
    """Add a stream's changes to a table; with ``fold_every``, fold it as well at the end."""
    last = []
    write = table.writer(fold_every)

    def add(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        last[:] = [batch_id]

    _run(changes.writeStream.outputMode("update").foreachBatch(add), checkpoint)
    if fold_every and last:
        table.fold(last[0])


class StreamPaths:
    """Output and checkpoint folders of one streaming job."""

    def __init__(self, spark: SparkSession, name: str, output: str | None, checkpoint: str | None):
        base = scratch_path(spark, name) if (output is None or checkpoint is None) else None
        self.output = output or f"{base}/table"
        self.checkpoint = checkpoint or f"{base}/checkpoint"


def stream_notes_typed(
    spark: SparkSession,
    notes_path: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append typed notes to a Parquet table, exactly once across restarts.

    The file sink commits each micro-batch through its own log, so a retried
    batch is never appended twice. An unreadable chart time on a kept note
    stops the stream with an error naming ``charttime``.
    """
    paths = StreamPaths(spark, "stream_notes_typed", output, checkpoint)
    typed = typed_notes(stream_source(spark, notes_path, max_files_per_trigger))
    _run(typed.writeStream.format("parquet").outputMode("append").option("path", paths.output), paths.checkpoint)
    return spark.read.parquet(paths.output)


_COHORT_SCHEMA = (
    "patient_id string, stay_id string, gender string, expire_flag string, intime timestamp_ntz, "
    "outtime timestamp_ntz, age double, sapsi_first double, sapsi_min double, sapsi_max double, "
    "sofa_first double, sofa_min double, sofa_max double"
)


def cohort_table(spark: SparkSession, path: str) -> ChangeTable:
    """The streamed cohort: each patient's latest scored stay."""
    return ChangeTable(spark, path, _COHORT_SCHEMA, latest_stay)


def run_cohort_stream(
    spark: SparkSession,
    stays_path: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    fold_every: int | None = None,
) -> None:
    """Maintain each patient's latest scored stay as stays stream in.

    A streaming ``max(struct(intime, stay_id, ...))`` per patient: a late stay
    with an earlier time never replaces a later one, and an unscored stay is
    filtered before it can replace anything.
    """
    stays = stream_source(spark, stays_path, max_files_per_trigger)
    _run_into(cohort_table(spark, table), latest_stay(filter_scored_stays(typed_stays(stays))), checkpoint, fold_every)


def stream_latest_scored_stay(
    spark: SparkSession,
    stays_path: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    fold_every: int | None = None,
) -> DataFrame:
    """Stream stays into the cohort table and return its current state.

    ``fold_every`` folds the table's stored batches after so many of them and at the end.
    """
    paths = StreamPaths(spark, "stream_latest_scored_stay", output, checkpoint)
    run_cohort_stream(spark, stays_path, paths.output, paths.checkpoint, max_files_per_trigger, fold_every)
    return cohort_table(spark, paths.output).read().select(
        "stay_id", "patient_id", "gender", "expire_flag", "intime", "outtime", "age",
        "sapsi_first", "sapsi_min", "sapsi_max", "sofa_first", "sofa_min", "sofa_max",
    )


def _patient_notes(spark: SparkSession, path: str) -> ChangeTable:
    most = lambda rows: rows.groupBy("patient_id").agg(F.max("notes").alias("notes"))
    return ChangeTable(spark, path, "patient_id string, notes long", most)


def run_note_patient_stream(
    spark: SparkSession, notes_path: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep the number of kept notes of every patient current.

    Kept notes are typed, so an unreadable chart time stops the stream.
    """
    notes = typed_notes(stream_source(spark, notes_path, max_files_per_trigger))
    per_patient = notes.groupBy("patient_id").agg(F.count("charttime").alias("notes"))
    _run_into(_patient_notes(spark, table), per_patient, checkpoint)


def stream_cohort_counts(
    spark: SparkSession,
    stays_path: str,
    notes_path: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Kept notes, their patients, cohort stays and their patients, kept current by two streams.

    Every run adds its counts, with the time, as a row to ``counts`` in the output folder.
    """
    paths = StreamPaths(spark, "stream_cohort_counts", output, checkpoint)
    run_note_patient_stream(
        spark, notes_path, f"{paths.output}/note_patients", f"{paths.checkpoint}/notes", max_files_per_trigger
    )
    run_cohort_stream(spark, stays_path, f"{paths.output}/cohort", f"{paths.checkpoint}/stays", max_files_per_trigger)
    notes = _patient_notes(spark, f"{paths.output}/note_patients").read().agg(
        F.coalesce(F.sum("notes"), F.lit(0)).cast("long").alias("notes"),
        F.count(F.lit(1)).alias("note_patients"),
    )
    stays = cohort_table(spark, f"{paths.output}/cohort").read().agg(
        F.count(F.lit(1)).alias("stays"), F.count_distinct("patient_id").alias("stay_patients")
    )
    both = notes.select("notes", "note_patients", F.lit(None).cast("long").alias("stays"),
                        F.lit(None).cast("long").alias("stay_patients")).unionByName(
        stays.select(F.lit(None).cast("long").alias("notes"), F.lit(None).cast("long").alias("note_patients"),
                     "stays", "stay_patients"))
    names = ("notes", "note_patients", "stays", "stay_patients")
    counts = both.agg(*[F.max(c).alias(c) for c in names], F.current_timestamp().alias("counted_at"))
    counts.write.mode("append").parquet(f"{paths.output}/counts")
    return spark.read.parquet(f"{paths.output}/counts").orderBy(F.desc("counted_at")).limit(1).select(*names)


def term_count_table(spark: SparkSession, path: str) -> ChangeTable:
    """The streamed term counts, which only grow."""
    most = [F.max(c).alias(c) for c in ("occurrences", "documents")]
    return ChangeTable(spark, path, "term string, occurrences long, documents long", lambda rows: rows.groupBy("term").agg(*most))


def stream_note_term_counts(
    spark: SparkSession,
    notes_path: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    fold_every: int | None = None,
) -> DataFrame:
    """Per-term occurrences and document counts over a note stream.

    Note ids already seen are dropped by streaming deduplication (its state
    holds the ids). Terms are counted within each note, so one streaming aggregation
    by term takes a row per note and distinct term. ``fold_every`` folds the table's
    stored batches after so many of them and at the end.
    """
    paths = StreamPaths(spark, "stream_note_term_counts", output, checkpoint)
    notes = kept_notes(stream_source(spark, notes_path, max_files_per_trigger)).select(F.col("note_id").alias("doc_id"), "text")
    counts = term_frequencies(document_term_counts(notes.dropDuplicates(["doc_id"])))
    table = term_count_table(spark, paths.output)
    _run_into(table, counts, paths.checkpoint, fold_every)
    return table.read()


def stream_mortality_risk(
    spark: SparkSession,
    stays_path: str,
    model_path: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the risk of death of every scored stay to a table as stays stream in.

    The model is one that ``save_risk_model`` wrote. A stay is scored once: its id stays
    in the checkpointed state, so a row that comes again, however late, adds nothing,
    and the file sink's log keeps retried batches out. An unreadable age or time stops
    the stream with an error naming the column.
    """
    paths = StreamPaths(spark, "stream_mortality_risk", output, checkpoint)
    stays = filter_scored_stays(typed_stays(stream_source(spark, stays_path, max_files_per_trigger)))
    risks = death_risk(stays, load_risk_model(spark, model_path)).dropDuplicates(["stay_id"])
    _run(risks.writeStream.format("parquet").outputMode("append").option("path", paths.output), paths.checkpoint)
    return spark.read.schema("stay_id string, patient_id string, risk double").parquet(paths.output)

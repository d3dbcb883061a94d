"""The audit and the leave check, continuously, while time-clock lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.plans import audit as A
from rollcall.plans import clean as C
from rollcall.plans import leaves as L
from rollcall.plans import sectors as S
from rollcall.schemas import ABSENCE_KEYS, ANNOTATED_COLUMNS, POSTINGS_COLUMNS, REPORT_COLUMNS, \
    REPORT_KEY, TIMECLOCK_COLUMNS
from rollcall.sources.tables import as_text
from rollcall.streaming.upsert import BucketedTable, run_batches


def _report_of_lines(lines: DataFrame, posted: DataFrame, dimension: DataFrame, start, end,
                     withdraw_posted: bool) -> DataFrame:
    unjustified = A.unjustified_in_period(C.clean_timeclock(as_text(lines.select(*TIMECLOCK_COLUMNS))), start, end)
    candidates = A.unposted_absences(unjustified, posted) if withdraw_posted else unjustified
    return A.audit_report(A.place_absences(candidates, dimension))


def _still_unposted(candidates: DataFrame, posted: DataFrame) -> DataFrame:
    """Candidates without a posting. The postings so far join by a shuffle: as files they look small enough to broadcast."""
    return candidates.join(posted.hint("merge"), [*ABSENCE_KEYS, "bucket"], "left_anti")


def start_audit_stream(spark: SparkSession, lines: DataFrame, postings: DataFrame, org_units: DataFrame,
                       leaves: DataFrame, start, end, output: str, checkpoint: str, available_now: bool = True):
    """Keep ``output`` equal to the leave-checked audit report of all lines seen so far.

    ``lines`` is a stream of raw time-clock lines in any order; the other
    exports are static.  Each batch's report rows are labelled, staged
    under the batch id and merged into the buckets they touch, so copies of
    a line arriving in different batches count once.  Returns the query.
    """
    posted = C.posted_absences(as_text(postings.select(*POSTINGS_COLUMNS)))
    dimension = S.sector_dimension(S.unit_code_candidates(as_text(org_units)))
    clean_leaves = C.clean_leaves(as_text(leaves))
    table = BucketedTable(spark, output, REPORT_KEY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        report = _report_of_lines(batch, posted, dimension, start, end, withdraw_posted=True)
        checked = L.leave_check(report, clean_leaves)
        staged_schema = checked.schema
        table.stage("rows", checked, batch_id)
        buckets = table.touched(table.state("rows", staged_schema, list(range(table.buckets)))
                                .where(F.col("batch_id") == batch_id))
        merged = table.state("rows", staged_schema, buckets).select(*ANNOTATED_COLUMNS, "bucket").distinct()
        table.publish(merged, buckets)

    return run_batches(lines, handle, checkpoint, available_now)


def start_reconciliation_stream(spark: SparkSession, lines: DataFrame, postings: DataFrame, org_units: DataFrame,
                                start, end, output: str, checkpoint: str, available_now: bool = True):
    """Keep ``output`` equal to the audit report while lines and postings both stream in.

    Both streams are read as one union stream.  A batch stages its report
    candidates (placed absences, before any posting) and its posted keys;
    each bucket touched by either is then recomputed as its candidates
    minus the keys posted so far, so a row disappears once its posting
    arrives, however late.  Returns the query.
    """
    dimension = S.sector_dimension(S.unit_code_candidates(as_text(org_units)))
    table = BucketedTable(spark, output, ABSENCE_KEYS)
    line_cols = TIMECLOCK_COLUMNS
    post_cols = [c for c in POSTINGS_COLUMNS if c != "source_order"]
    tagged = (lines.select(F.lit("line").alias("_source"), *[F.col(c).cast("string").alias(c) for c in line_cols])
              .unionByName(postings.select(F.lit("posting").alias("_source"),
                                           F.col("source_order").cast("string").alias("source_order"),
                                           *[F.col(c).cast("string").alias(c) for c in post_cols]),
                           allowMissingColumns=True))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_lines = batch.where(F.col("_source") == "line").select(
            F.col("source_order").cast("bigint").alias("source_order"), *line_cols[1:])
        batch_posts = batch.where(F.col("_source") == "posting").select(
            F.col("source_order").cast("bigint").alias("source_order"), *post_cols)
        candidates = _report_of_lines(batch_lines, None, dimension, start, end, withdraw_posted=False)
        keys = C.posted_absences(batch_posts).select(*ABSENCE_KEYS).where(F.col("data_frequencia").isNotNull())
        table.stage("candidates", candidates, batch_id)
        table.stage("posted", keys, batch_id)
        every = list(range(table.buckets))
        new_candidates = table.state("candidates", candidates.schema, every).where(F.col("batch_id") == batch_id)
        new_keys = table.state("posted", keys.schema, every).where(F.col("batch_id") == batch_id)
        buckets = table.touched(new_candidates, new_keys)
        rows = table.state("candidates", candidates.schema, buckets).select(*REPORT_COLUMNS, "bucket").distinct()
        posted_keys = table.state("posted", keys.schema, buckets).select(*ABSENCE_KEYS, "bucket")
        table.publish(_still_unposted(rows, posted_keys), buckets)

    return run_batches(tagged, handle, checkpoint, available_now)

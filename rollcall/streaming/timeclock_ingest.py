"""Continuous cleaning of arriving time-clock lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollcall.plans.clean import clean_timeclock
from rollcall.schemas import TIMECLOCK_COLUMNS
from rollcall.sources.tables import as_text


def start_timeclock_ingest(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Clean a stream of raw time-clock lines into a Parquet table, each line once.

    The file source records the files it has read and the file sink records
    the files of each committed batch in the checkpoint and the table's
    metadata log, so a restart neither loses nor repeats lines; readers of
    ``output`` see committed batches only.
    """
    cleaned = clean_timeclock(as_text(lines.select(*TIMECLOCK_COLUMNS)))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

"""Attendance reconciliation on Spark.

The library audits staff absences: it cleans time-clock, posting, workplace
and leave exports, finds the unjustified absences that were never posted,
assigns each to a regional office, labels those covered by a leave and
writes a report partitioned by sheet.  Every job is a lazy DataFrame plan;
see ``rollcall.catalog`` for one entry point per job.
"""

__all__ = ["catalog", "functions", "operators", "plans", "sources", "streaming"]

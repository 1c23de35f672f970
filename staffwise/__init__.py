"""staffwise: workforce analytics as Spark DataFrame jobs.

The package turns HR and staffing exports (pay history, title and org-unit
change logs, pay-band sheets, time bookings, leave records, deal schedules and
working calendars) into effective-dated pay history, reconciliation reports,
capacity and leave summaries, data-quality checks and privacy-minded exports.

Layout:
    functions  column expressions shared by every job (normalisation, parsing)
    operators  generic DataFrame operators (as-of, interval, month expansion,
               latest version, overlap pairs, range merging)
    sources    reading tables and writing exports
    plans      the jobs themselves, one function per report
    streaming  incremental versions of the booking and leave jobs
"""

__version__ = "0.1.0"

"""The jobs: one function per report, each taking (spark, data_dir).

Modules: titles, org, bands, pay (pay history); bookings, capacity, calendar,
deals (staffing); leave; privacy; roster (defaults, samples, export bundles).
"""

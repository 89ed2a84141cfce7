"""Freight dispatch analytics on Spark.

Scores dispatchers ("reps") on the on-time and tracking record of their recent
deliveries, decides who qualifies and is in the office, shares unassigned
("pool") loads among them least recently used first, and publishes the rep
table, load updates and notification messages.  Everything is expressed as
DataFrame transformations so Catalyst plans it and the work scales with the
cluster.

Layout:

* ``freightdesk.sources``   - readers with declared schemas, payload
  normalisation, and versioned writers (snapshots, outbox, rejects).
* ``freightdesk.functions`` - column expressions (time parsing, percentages,
  message text).
* ``freightdesk.operators`` - DataFrame -> DataFrame building blocks.
* ``freightdesk.plans``     - the jobs and reports, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
* ``freightdesk.streaming`` - Structured Streaming forms of the continuous jobs.
"""

__version__ = "0.1.0"

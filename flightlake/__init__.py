"""flightlake: flight telemetry on Spark.

State vectors and snapshot payloads are decoded, cleaned and tagged with
airline codes, matched to watch boxes around sites and airports, and merged
into a date-partitioned history, in batch or with Structured Streaming. See
`flightlake.plans.jobs` for ready jobs over a folder of landed tables.
"""

"""eventlens: per-entity event analytics on Spark.

Deterministic DataFrame -> DataFrame operators for event feeds (orders,
payments, meter bills, vitals, clicks, ledgers) and the jobs built from them.

Layout:
    functions/  Column builders: strict date parsing, rounding, labels.
    sources/    Declared schemas, readers and writers for the raw feeds.
    operators/  Reusable operators: cadence, ranking, sequences, history,
                quality, joins, sketches and hot-key splitting.
    plans/      Jobs: one function per report, taking (spark, data_dir).
    streaming/  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

"""seqstats: text, log, item-sequence and measurement analytics as Spark DataFrame jobs.

Sub-packages:

- ``functions``: column expressions (tokenizers, log-field parsers, quarter labels,
  seeded hash draws, report renderers).
- ``sources``: readers and writers for line tables, delimited text and key/value text.
- ``operators``: DataFrame -> DataFrame building blocks (word counts, keyed means,
  co-occurrence windows, pairs and stripes, grouped moments, sampling and bootstrap).
- ``plans``: whole jobs over the raw tables, incremental (upsert) jobs, and one
  ``(spark, base_dir)`` entry point per named query.
- ``streaming``: Structured Streaming versions of the running jobs.
"""

__version__ = "0.1.0"

"""contrail: flight-delay and text analytics as Spark DataFrame and Structured Streaming jobs.

Sub-packages:

* ``sources``   - declared schemas, table readers, CSV and line-feed readers and writers.
* ``functions`` - column expressions (delay, age class, tokenizers, leg arrays, line formats).
* ``operators`` - DataFrame -> DataFrame building blocks (enrichment, aggregates, cascades, ...).
* ``plans``     - whole jobs that read a folder of tables and return a result DataFrame.
* ``streaming`` - Structured Streaming versions of the jobs, with checkpoints and sinks.
"""

__all__ = ["session"]

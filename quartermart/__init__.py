"""quartermart: a PySpark mart for periodic snapshot data.

The library validates landed CSV snapshots, loads them into an all-text bronze layer,
types and deduplicates them into silver tables, builds a star schema with type-2
history, and answers market questions about short-stay rentals.

Sub-packages:

* ``functions``  - Column expressions (parsers, normalisers, surrogate keys).
* ``operators``  - General DataFrame-to-DataFrame operators (dedupe, windows, SCD2, profiles, layout).
* ``sources``    - Landing-area checks, CSV readers, table readers and writers.
* ``plans``      - The rental mart assembled from the operators.
* ``streaming``  - Structured Streaming jobs that keep mart tables current.
"""

__version__ = "0.1.0"

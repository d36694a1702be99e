"""Spark-native analytics over retail sales, card-customer and stroke-patient tables.

The package is organised by layer:

* ``sources``   – readers and sinks (Parquet tables, delimited text, JSON, JDBC, keyed text).
* ``functions`` – column-expression helpers (text normalisation, bands, codebooks,
  repeatable hash-based randomness, timestamp parsing).
* ``operators`` – general DataFrame operators (top per group, shares, statistics,
  connected components, model training and evaluation helpers).
* ``plans``     – the named analyses over the domain tables, written as DataFrame plans.
* ``streaming`` – Structured Streaming jobs over the patient line feed.
* ``jobs``      – one ``(spark, base_dir)`` entry point per named analysis.
"""

__all__ = ["jobs"]

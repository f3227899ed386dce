"""Spark-native analytics over Q&A community dump files.

Typed scans of the dump line tables, the per-answer feature table, reports,
the answer-acceptance model, batch jobs and streams. ``answerlens.queries``
holds one ``(spark, tables_dir)`` function per named query.
"""

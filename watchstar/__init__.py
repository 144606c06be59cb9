"""Viewing analytics for a video service, as PySpark jobs over a star schema.

``watchstar.plans.jobs`` has one runnable job per query, each taking
``(spark, star_dir)``; the operators it builds on live in
``watchstar.operators`` and take the five star tables as a ``Star``.
"""

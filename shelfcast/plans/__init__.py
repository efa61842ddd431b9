"""Batch jobs and reports.

Each module defines DataFrame transforms, followed by entry points of the form
``(spark, data_dir) -> DataFrame`` that apply them to a landing area. Entry points that publish
tables write to the given ``database``, or by default to a new one under the session's checkpoint
directory. Drills always use a new database.
"""

"""Spark jobs, grouped by topic.

In each subpackage, ``queries`` defines one ``(spark, data_dir)`` entry point per job, the other
modules implement the DataFrame transformations, and a ``.sql`` file holds a job's reference query
for the tests. Jobs that write tables also take an ``output`` directory, which defaults to a scratch
directory.
"""

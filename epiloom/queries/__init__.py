"""Built-in queries: functions of ``(spark, data_dir)`` that return a DataFrame.

Each applies operators or a job to the source tables in a data directory. Queries that persist output write to a
new subdirectory of the cluster's shared directory; call the job in ``epiloom.plans`` to choose the output path.
Queries expressible in plain SQL have a reference version in ``sql/<module>/<query>.sql``, and the tests compare
the two.
"""

"""Jobs: read the stored tables from a folder, run the operators, write results.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
production defaults, and returns a DataFrame of its result. Jobs that
maintain a table write it under the session's table root
(``spark.tagweave.tableRoot``, else the warehouse folder).
"""

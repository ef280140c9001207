"""Standard queries that run the jobs and operators with the shop's parameters on a directory of its tables.

Every query is a function of ``(spark, data_dir)``. A query backed by a streaming job runs it to the end of the
input under the session's checkpoint directory and returns its output table. A ``*_SQL`` constant next to a
query holds the equivalent DuckDB SQL, and the tests compare the two results.
"""

"""Reports and analyses.

Most consist of two functions. The transformation takes DataFrames and threshold arguments and
returns a DataFrame. The *job* takes ``(spark, data_dir)``, reads the standard tables from that
directory, and writes its result where applicable.

Where a job's result can be expressed in plain SQL, ``sql/<job>.sql`` next to its module holds a
DuckDB reference query, and the tests compare the two. These build on ``sql/shared_terms.sql``.
"""

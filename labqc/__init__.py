"""Error reporting and quality analytics for laboratory analysers, on Apache Spark.

* ``functions``: column expressions for record ids, code lists, dates and cells.
* ``operators``: reusable DataFrame transforms such as lookups, running totals and graph components.
* ``sources``: CSV, Parquet and JDBC I/O, the report archive and stored tables.
* ``plans``: reports and analyses, and the jobs that save and publish them.
* ``streaming``: jobs that incrementally update stored results as rows arrive.
"""

__version__ = "0.1.0"

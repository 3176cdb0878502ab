"""userlake: user-registration analytics on Spark.

The package turns raw registration records, saved user-API responses and the
output of a daily user-export task into clean tables and reports, using only
built-in DataFrame and Spark SQL operations so that every step is planned by
Catalyst and runs distributed.

Layout:

* ``userlake.functions``  column expressions (parsing, cleaning, bands, formats)
* ``userlake.sources``    table readers, JSON payload ingestion, generators
* ``userlake.operators``  DataFrame -> DataFrame transformations and reports
* ``userlake.sinks``      CSV, stage-table and catalog writers
* ``userlake.plans``      end-to-end batch jobs over a folder of tables
* ``userlake.streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"

"""basketry: Spark jobs for a keyed store of users with nested purchase lists.

The package is organised the way the work flows:

* ``sources``   – reading, binding, writing and generating tables;
* ``functions`` – column expressions (totals, hashes, classifications, checks);
* ``operators`` – DataFrame-to-DataFrame building blocks (filters, joins,
  aggregates, ranking, sampling, change merging);
* ``plans``     – end-to-end jobs that read a folder of tables and return a
  result DataFrame;
* ``streaming`` – Structured Streaming versions of the change-feed jobs.

Every job is expressed with the DataFrame API so that Catalyst prunes columns,
pushes filters into the Parquet scan and plans partial aggregation.
"""

__version__ = "0.1.0"

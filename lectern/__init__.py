"""Course-enrollment analytics on Spark.

An online academy keeps four tables: teachers give courses and students
enroll in them.  This package turns the academy's reports, searches, batch
writes, integrity rules, CSV import and export, and test-data generation into
DataFrame jobs that scale with the tables.

Entry points:

* :func:`lectern.academy.read_academy` loads the four tables into an
  :class:`~lectern.academy.Academy` bundle.
* :mod:`lectern.operators` holds the reports, integrity checks, writes and
  generators as functions over that bundle.
* :mod:`lectern.sources` reads and writes CSV, creates the catalog tables and
  runs caller SQL.
* :mod:`lectern.streaming` runs the writes continuously over arriving input.
* :mod:`lectern.plans.jobs` wraps every job as ``job(spark, path, **params)``
  over a folder of Parquet tables; :mod:`lectern.cli` runs them from a shell.
"""

from lectern.academy import Academy, read_academy

__all__ = ["Academy", "read_academy"]

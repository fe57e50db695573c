"""lendwatch: loan-portfolio risk and complaint analytics on Apache Spark.

The package turns a raw loan book, a public complaint feed and three
macroeconomic series into cleaned tables, a star schema, reporting views and
dashboard datasets. Every step is a DataFrame transformation built from
Spark's own functions, so Catalyst plans it and the work scales with the
cluster.

Layout:

* ``functions`` -- Column -> Column helpers (dates, text, risk rules, rounding).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks.
* ``sources``   -- reading raw inputs and writing tables and CSV exports.
* ``plans``     -- the jobs: ETL tables, views, reports and dashboards.
* ``streaming`` -- Structured Streaming versions of the complaint jobs.
"""

__version__ = "0.1.0"

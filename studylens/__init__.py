"""studylens: Spark jobs for clinical study-registry data.

Landed flat study batches and raw registry API pages become a keyed study
table, typed models, marts, explorer panels, quality reports and live landing
monitors.  Start from :mod:`studylens.queries` (one function per job, each
taking ``(spark, data_dir)``) or compose the DataFrame operators underneath.
"""

__version__ = "0.1.0"

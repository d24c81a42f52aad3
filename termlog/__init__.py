"""termlog: TF-IDF, word counts and web access-log analytics as Spark jobs.

The package is a set of DataFrame-to-DataFrame operators (``termlog.operators``),
readers and writers for the text layouts the jobs exchange (``termlog.sources``),
column expressions shared by them (``termlog.functions``), ready-made reports and
batch jobs over a folder of tables (``termlog.plans``) and continuous jobs
(``termlog.streaming``).
"""

__version__ = "0.1.0"

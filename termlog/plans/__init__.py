"""Reports and jobs over a data folder holding the input tables.

Every public function here takes ``(spark, root)``, where ``root`` is the folder
with ``corpus_lines``, ``corpus_entries``, ``access_log``, ``stage_lines`` and
``documents`` stored as Parquet, and returns a lazy DataFrame.
"""

"""Plan shape: filters and columns reach the scan, and no row-at-a-time Python runs."""

from termlog.plans import corpus_reports, log_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hidden_names_are_pushed_into_the_scan(spark, small_root):
    plan = _plan(corpus_reports.tfidf_by_corpus(spark, small_root))
    assert "StringStartsWith(file_name,_)" in plan
    assert "line_id" not in plan and "ingested_at" not in plan


def test_no_python_evaluation_in_report_plans(spark, small_root):
    for df in (corpus_reports.tfidf_by_corpus(spark, small_root), log_reports.client_sessions(spark, small_root),
               corpus_reports.top_terms_per_document(spark, small_root)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_text_is_not_shuffled_to_select_versions_or_sorted_for_frequencies(spark, small_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        assert "SortMergeJoin" not in _plan(corpus_reports.postings(spark, small_root))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

"""The study's stored reports equal the same reports built from the raw feeds."""

from compare import normalised_rows, spark_rows
from rentwatch.plans import jobs, reports
from rentwatch.plans.pipeline import Pipeline
from rentwatch.sources.sinks import read_table
from rentwatch.sources.tables import Workspace


def test_stored_reports_equal_direct_ones_and_are_replaced_by_a_rerun(spark, sf0001):
    ws = Workspace.fresh(spark)
    counts = {r.report: r.row_count for r in jobs.publish_study_reports(Pipeline(spark, sf0001), ws).collect()}
    assert len(counts) == 19
    direct = Pipeline(spark, sf0001)
    for report in reports.STUDY:
        name, want = report.__name__, report(direct)
        stored = read_table(spark, ws.path(f"reports/{name}"))
        assert stored.columns == want.columns, name
        rows = spark_rows(want)
        assert normalised_rows(spark_rows(stored)) == normalised_rows(rows), name
        assert counts[name] == len(rows)
    again = {r.report: r.row_count for r in jobs.publish_study_reports(Pipeline(spark, sf0001), ws).collect()}
    assert again == counts


def test_reports_read_stored_models_only(spark, sf0001):
    ws = Workspace.fresh(spark)
    jobs.publish_study_models(Pipeline(spark, sf0001), ws)
    stored = Pipeline(spark, sf0001).use_stored_models(ws)
    for report in reports.STUDY:
        assert all(ws.root in f for f in report(stored).inputFiles() if f.endswith(".parquet")), report.__name__

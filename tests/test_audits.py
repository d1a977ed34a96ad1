"""Test audits on tables that violate the constraints all other jobs may rely on."""

from hearthwatt.model import GENERATORS, REGISTRY_TABLES
from hearthwatt.plans.audits import registry_constraint_report
from hearthwatt.plans.audits_sql import REGISTRY_CONSTRAINT_REPORT
from tests.support.compare import assert_results_equal, to_sorted_rows, run_sql
from tests.support.tables import write_tables


def test_reports_registry_constraint_violations(spark, tmp_path):
    rows = [
        ("G1", "A", 1.0),
        ("G1", "B", None),
        ("G2", "B", 1.0),
        ("G3", "B", 1.0),
        (None, None, 1.0),
    ] * 2
    generators = [dict(zip(GENERATORS.schema.names, row)) for row in rows]
    source = write_tables(
        tmp_path, dict.fromkeys(REGISTRY_TABLES, ()) | {GENERATORS: generators}
    )
    report_df = registry_constraint_report(spark, source)
    assert_results_equal(report_df, run_sql(source, REGISTRY_CONSTRAINT_REPORT))
    assert to_sorted_rows(report_df.filter("violations > 0")) == [
        ("generators", "natural_key", "home_id", 8, 6),
        ("generators", "not_null", "generator_id", 10, 2),
        ("generators", "not_null", "home_id", 10, 2),
        ("generators", "not_null", "max_power", 10, 2),
        ("generators", "primary_key", "generator_id", 8, 5),
    ]

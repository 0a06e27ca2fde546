"""Work on large tables is dealt out in small parts before anything is grouped."""

from __future__ import annotations

from tillroll.plans.products import top10_products_revenue, totals_of_all_lines
from tillroll.plans.profiling import duplicate_lines_report
from tillroll.plans.returns import returned_units_by_purchase
from tillroll.sources import storage


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def before_first_shuffle(df) -> str:
    """The steps that run in the tasks reading the table."""
    return plan_of(df).rsplit("Exchange", 1)[1]


def test_parts_follow_the_size_of_the_table(spark, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 10)
    rows = spark.range(1000)
    dealt = storage.dealt_out(rows, rows.where("id % 2 = 0"), "id")
    assert dealt.rdd.getNumPartitions() == 100
    assert dealt.count() == 500


def test_lines_are_not_grouped_while_read(spark, sf0001):
    assert "Aggregate" not in before_first_shuffle(duplicate_lines_report(spark, sf0001))


def test_returned_units_need_one_shuffle(spark, sf0001):
    assert plan_of(returned_units_by_purchase(spark, sf0001)).count("Exchange") == 1


def test_invoices_of_products_are_not_grouped_while_read(spark, sf0001):
    assert "Aggregate" not in before_first_shuffle(totals_of_all_lines(spark, sf0001))


def test_best_sellers_are_not_grouped_while_read(spark, sf0001):
    assert "Aggregate" not in before_first_shuffle(top10_products_revenue(spark, sf0001))

"""Monthly returns and basket sizes against their SQL statements; returned units against a queue."""

import random

import duckdb
import pytest

from compare import same_rows
from helpers import LINES_SCHEMA, ts
from tillroll.plans import products
from tillroll.plans.cleaning import product_lines
from tillroll.plans.returns import return_purchase_match, returned_units_by_purchase, settle_returns


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (products.product_monthly_returns, products.PRODUCT_MONTHLY_RETURNS_SQL),
        (products.basket_size_distribution, products.BASKET_SIZE_DISTRIBUTION_SQL),
    ],
)
def test_jobs_equal_their_statements(spark, sf001, job, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW retail_lines AS SELECT * FROM '{sf001}/retail_lines.parquet'")
    assert same_rows(job(spark, sf001).toPandas(), con.execute(sql).fetchdf()) is None


def settled_by_queue(events):
    """Returned units taken from a plain queue of purchases, for one customer and product."""
    queue, rows = [], []
    for at, kind, invoice, units, amount in sorted(events, key=lambda e: (e[0], e[1] != "return", e[2])):
        if kind == "purchase":
            queue.append([invoice, units, units, amount])
            continue
        while units and queue:
            first = queue[0]
            taken = min(units, first[1])
            rows.append((invoice, first[0], taken, round(first[3] * taken / first[2], 6)))
            units, first[1] = units - taken, first[1] - taken
            if not first[1]:
                queue.pop(0)
        if units:
            rows.append((invoice, None, units, None))
    return rows


def test_returned_units_equal_a_queue(spark):
    rng = random.Random(8)
    lines, want = [], []
    for customer in range(1, 60):
        events = []
        for i in range(rng.randint(1, 12)):
            kind, units = rng.choice(["return", "purchase"]), rng.randint(1, 6)
            invoice, minute = f"{'C' if kind == 'return' else ''}{customer * 100 + i}", rng.randint(0, 9)
            events.append((minute, kind, invoice, units, units * 1.5))
            sign = -1 if kind == "return" else 1
            day = ts(f"2023-01-01 10:0{minute}:00")
            lines.append((invoice, "22041", "X", sign * units, day, 1.5, customer, "France", "f", day))
        want += [(customer, *row) for row in settled_by_queue(events)]
    lines.append(("C1", "22041", "X", -1, ts("2023-01-01 10:00:00"), 1.5, None, "France", "f", None))
    products = product_lines(spark.createDataFrame(lines, LINES_SCHEMA), keep=["customer_id"])
    rows = settle_returns(products).collect()
    got = [(r.customer_id, r.invoice, r.purchase_invoice, r.units, r.paid_amount and round(r.paid_amount, 6)) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_returned_units_add_up(spark, sf0001):
    rows = returned_units_by_purchase(spark, sf0001)
    matched = return_purchase_match(spark, sf0001).where("customer_id IS NOT NULL AND returned_units > 0")
    assert rows.agg({"units": "sum"}).first()[0] == matched.agg({"returned_units": "sum"}).first()[0]

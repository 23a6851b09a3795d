"""Column expressions on hand-built rows, including awkward ones."""

import datetime as dt
from decimal import Decimal


from tessera.functions import (email_problem, exact_mean, exact_ratio, iso_date, line_revenue, order_date_form,
                               order_timestamp, parse_decimal, parse_int, title_case_runs)


def test_title_case_runs(spark):
    rows = [("  YO-YO 370  ",), ("PoWeR BaNk 941",), ("café planner 120",), ("\tgel pen 7\n",),
            ("  T-SHIRT 370  ",), ("ScI-Fi bOoK 941",), ("",), (None,), ("a  b",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(title_case_runs("s")).collect()]
    assert got == ["Yo-Yo 370", "Power Bank 941", "Café Planner 120", "Gel Pen 7", "T-Shirt 370",
                   "Sci-Fi Book 941", "", None, "A  B"]


def test_title_case_is_idempotent(spark):
    df = spark.createDataFrame([(" éLAN-vital 1 ",), ("x9y",)], "s string")
    once = df.select(title_case_runs("s").alias("s"))
    assert once.collect() == once.select(title_case_runs("s").alias("s")).collect()


def test_email_rules(spark):
    # Made-up addresses for the test.
    rows = [("a.example.com",), ("a@",), ("a@@b",), (None,), ("a@b",), ("@b",), (" A.B@Example.COM ",), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "e string").select(email_problem("e")).collect()]
    assert got == ["Missing @ symbol", "Missing domain", "Missing domain", "Missing @ symbol", None, None, None,
                   "Missing @ symbol"]


def test_order_dates(spark):
    rows = [("05-03-2024",), ("  2026-02-07 11:37:41 ",), ("2026-04-01T13:33:47",), ("2025-02-03",),
            ("31-02-2025",), ("unknown",), (None,), ("   ",), ("2025-2-3",), ("2025-02-03 10:11:12.5",)]
    df = spark.createDataFrame(rows, "s string").select(order_timestamp("s").alias("t"),
                                                        order_date_form("s").alias("f"))
    got = [(r.t, r.f) for r in df.collect()]
    assert got == [
        (dt.datetime(2024, 3, 5), "day_first"), (dt.datetime(2026, 2, 7, 11, 37, 41), "generic"),
        (dt.datetime(2026, 4, 1, 13, 33, 47), "generic"), (dt.datetime(2025, 2, 3), "generic"),
        (None, "unparsable"), (None, "unparsable"), (None, "missing"), (None, "missing"), (None, "unparsable"),
        (dt.datetime(2025, 2, 3, 10, 11, 12, 500000), "generic")]


def test_text_to_numbers_and_dates(spark):
    rows = [(" 45 ", "88.5", "2024-02-29"), ("n/a", "88,5", "29/02/2024"), ("45%", "absent", "2023-02-29"),
            ("NaN", "", None), ("-3", " 7 ", "2024-1-05")]
    df = spark.createDataFrame(rows, "i string, d string, t string")
    got = df.select(parse_int("i"), parse_decimal("d", 5, 2), iso_date("t")).collect()
    assert [tuple(r) for r in got] == [
        (45, Decimal("88.50"), dt.date(2024, 2, 29)), (None, None, None), (None, None, None), (None, None, None),
        (-3, Decimal("7.00"), None)]


def test_exact_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (0, 5), (1, 0), (5, 1000)], "n long, d long")
    got = [r[0] for r in df.select(exact_ratio("n", "d")).collect()]
    assert got == [12.5, 66.67, 0.0, None, 0.5]
    # 0.125 and 0.135 sit exactly on a half and round away from zero.
    means = spark.createDataFrame([(Decimal("0.25"), 2), (Decimal("0.27"), 2), (Decimal("-0.25"), 2)],
                                  "s decimal(10,2), n long")
    assert [r[0] for r in means.select(exact_mean("s", "n")).collect()] == [0.13, 0.14, -0.13]


def test_line_revenue_is_exact(spark):
    df = spark.createDataFrame([(3, Decimal("19.99"), Decimal("12.50")), (-2, Decimal("5.05"), Decimal("0.00"))],
                               "q int, p decimal(12,2), d decimal(5,2)")
    got = [r[0] for r in df.select(line_revenue("q", "p", "d")).collect()]
    assert got == [Decimal("52.473750"), Decimal("-10.100000")]
    assert df.select(line_revenue("q", "p", "d")).schema[0].dataType.simpleString().startswith("decimal")

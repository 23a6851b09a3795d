"""Shop jobs: cleaning, checked load, analyses, reports and the end-to-end run."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.commerce import analytics, approximate, checks, cleaning, identities, period_batch, reports
from tessera.plans.commerce import sales_cube as cube
from tessera.plans.commerce.loading import LoadResult, load_checked
from tessera.plans.commerce.model import KEYS, TABLE_NAMES, ShopTables
from tessera.runtime import job_dir
from tessera.sources import write_table, write_tables
from tessera.sources.layers import input_fingerprint, stored_layer

log = logging.getLogger(__name__)

AS_OF = "2026-07-01"
LOADED_VERSION = 2  # raise it when the rules that build the stored loaded shop change
PERIOD_START, PERIOD_END = "2026-01-01", "2026-03-31"
BATCH_START, BATCH_END = dt.date(2024, 7, 1), dt.date(2026, 6, 30)


def raw_tables(spark: SparkSession, root: str) -> ShopTables:
    """The four raw shop exports under ``root``."""
    return ShopTables.read_raw(spark, root)


def storing_into(spark: SparkSession, folder: str):
    """A ``store`` hook for :func:`load_checked` that writes under ``folder``.

    Orders are range-partitioned and sorted by order_date before writing, so each file
    and row group covers a narrow time span and date-range filters (period reports,
    monthly windows) skip most of them through Parquet min/max statistics."""
    def store(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        outputs = {}
        for name, df in frames.items():
            if name == "orders":
                df = df.repartitionByRange("order_date").sortWithinPartitions("order_date")
            outputs[f"{folder}/{name}"] = df
        write_tables(outputs)
        return {name: spark.read.parquet(f"{folder}/{name}") for name in frames}
    return store


def checked_shop(spark: SparkSession, root: str) -> LoadResult:
    """The stored checked load of the shop tables, built once per input state and version
    of the rules and read back as Parquet."""
    paths = [f"{root.rstrip('/')}/{n}.parquet" for n in TABLE_NAMES]
    tag = input_fingerprint(spark, paths, LOADED_VERSION)

    def build(folder: str) -> dict:
        load_checked(cleaning.clean_shop(raw_tables(spark, root))[0], storing_into(spark, folder))
        return {}  # the load has written all tables

    return LoadResult(stored_layer(spark, f"{job_dir(spark, 'loaded_shop', root)}/{tag}", list(KEYS), build))


def loaded_tables(spark: SparkSession, root: str) -> ShopTables:
    """The loaded shop tables every analysis reads, from the stored checked load."""
    return checked_shop(spark, root).tables


# --- cleaning -----------------------------------------------------------------------

def normalize_order_dates(spark, root):
    """Order dates parsed to zoneless timestamps, with how each text was read."""
    return cleaning.normalize_order_dates(raw_tables(spark, root).orders)


def normalize_product_names(spark, root):
    """Product names title-cased by letter runs, flagged when changed."""
    return cleaning.normalize_product_names(raw_tables(spark, root).products)


def invalid_emails(spark, root):
    """Customers whose email lacks an at sign or a domain, with the reason."""
    return cleaning.invalid_emails(raw_tables(spark, root).customers)


def split_orphan_items(spark, root):
    """Writes valid and orphan lines apart; returns the orphans."""
    raw = raw_tables(spark, root)
    valid, orphans = cleaning.split_orphan_items(raw.items, raw.orders)
    out = job_dir(spark, "split_orphan_items", root)
    valid.write.mode("overwrite").parquet(f"{out}/valid_items")
    orphans.write.mode("overwrite").parquet(f"{out}/orphan_items")
    return spark.read.parquet(f"{out}/orphan_items")


def commerce_quality_report(spark, root):
    """Counts of shop data defects found and repaired during cleaning; the invalid emails
    and orphan lines themselves are written as lists."""
    raw, out = raw_tables(spark, root), job_dir(spark, "commerce_quality_report", root)
    write_tables({f"{out}/invalid_emails": cleaning.invalid_emails(raw.customers),
                  f"{out}/orphan_items": cleaning.split_orphan_items(raw.items, raw.orders)[1]})
    return cleaning.quality_report(raw)


def write_clean(spark: SparkSession, root: str, out: str) -> ShopTables:
    """Write cleaned tables, orphans, invalid emails and the quality report under ``out``."""
    raw = raw_tables(spark, root)
    cleaned, orphans = cleaning.clean_shop(raw)
    outputs = {f"{out}/cleaned/{name}": df for name, df in cleaned.as_dict().items()}
    outputs.update({f"{out}/orphan_items": orphans,
                    f"{out}/invalid_emails": cleaning.invalid_emails(raw.customers),
                    f"{out}/quality_report": cleaning.quality_report(raw)})
    write_tables(outputs)
    return ShopTables.read_stored(spark, f"{out}/cleaned")


def clean_commerce(spark, root):
    """Cleans the four shop tables and writes them; returns the cleaned orders."""
    out = job_dir(spark, "clean_commerce", root)
    return write_clean(spark, root, out).orders


def write_loaded(spark: SparkSession, cleaned: ShopTables, out: str) -> tuple[ShopTables, DataFrame]:
    """Checked load of ``cleaned`` written under ``out`` (loaded tables, quarantine and
    summary); returns the stored loaded tables and the summary."""
    result = load_checked(cleaned, storing_into(spark, f"{out}/checked"))
    outputs = {f"{out}/loaded/{name}": df for name, df in result.tables.as_dict().items()}
    outputs |= {f"{out}/quarantine/{name}": df for name, df in result.quarantine.items()}
    outputs[f"{out}/load_summary"] = result.summary
    write_tables(outputs)
    return ShopTables.read_stored(spark, f"{out}/loaded"), spark.read.parquet(f"{out}/load_summary")


def commerce_load_checked(spark, root):
    """Cleans, then loads with declared types and key checks; returns rows in, loaded
    and quarantined per table."""
    out = job_dir(spark, "commerce_load_checked", root)
    cleaned = write_clean(spark, root, out)
    return write_loaded(spark, cleaned, out)[1]


def duplicate_primary_keys(spark, root):
    """Key values repeated in each raw shop table, with copies and identity."""
    return checks.duplicate_primary_keys(raw_tables(spark, root))


def item_rule_violations(spark, root):
    """Order lines with bad discounts or zero quantity, and future-dated orders."""
    raw = raw_tables(spark, root)
    return checks.item_rule_violations(raw.items, raw.orders, f"{AS_OF} 00:00:00")


def checked_item_append(spark, root):
    """Tries to append every raw order line to a fresh, empty items table; returns the
    violations (the append happens only when there are none)."""
    out = job_dir(spark, "checked_item_append", root)
    raw = raw_tables(spark, root)
    target = f"{out}/target_items"
    loaded = loaded_tables(spark, root)
    loaded.items.limit(0).write.mode("overwrite").parquet(target)
    violations = checks.checked_append(raw.items, target, loaded)
    violations.write.mode("overwrite").parquet(f"{out}/violations")
    return spark.read.parquet(f"{out}/violations")


# --- analyses -------------------------------------------------------------------------

def revenue_by_category(spark, root):
    """Total line revenue per product category over the loaded shop tables."""
    return analytics.revenue_by_category(loaded_tables(spark, root))


def top_customers(spark, root):
    """The ten registered customers with the highest total line revenue."""
    return analytics.top_customers(loaded_tables(spark, root))


def monthly_orders(spark, root):
    """Orders per month from twelve months before the as-of date onward."""
    return analytics.monthly_orders(loaded_tables(spark, root).orders, AS_OF)


def never_delivered_customers(spark, root):
    """Registered customers with orders but none delivered."""
    return analytics.never_delivered_customers(loaded_tables(spark, root))


def net_returned_products(spark, root):
    """Products more returned than sold (negative summed quantity)."""
    return analytics.net_returned_products(loaded_tables(spark, root))


def return_rate_by_category(spark, root):
    """Returned units as a share of all units moved, per category."""
    return analytics.return_rate_by_category(loaded_tables(spark, root))


def regional_running_revenue(spark, root):
    """Daily revenue per region with its running total."""
    return analytics.regional_running_revenue(loaded_tables(spark, root))


def product_rank_in_category(spark, root):
    """Revenue per product name, dense-ranked within its category."""
    return analytics.product_rank_in_category(loaded_tables(spark, root))


def order_gaps(spark, root):
    """Days between a customer's consecutive orders, with an at-risk flag."""
    return analytics.order_gaps(loaded_tables(spark, root).orders)


def monthly_spend_segments(spark, root):
    """Customers per month in High, Medium and Low spend bands."""
    return analytics.monthly_spend_segments(loaded_tables(spark, root))


def ltv_quartiles(spark, root):
    """Customers in four near-equal lifetime-value quartiles, Platinum to Bronze."""
    return analytics.ltv_quartiles(loaded_tables(spark, root))


def yoy_revenue(spark, root):
    """Monthly revenue beside the same month a year earlier, with growth."""
    return analytics.yoy_revenue(loaded_tables(spark, root))


def category_shift(spark, root):
    """Each customer's first and last purchased category and whether it changed."""
    return analytics.category_shift(loaded_tables(spark, root))


def revenue_pareto(spark, root):
    """Customers by revenue with cumulative revenue and cumulative share."""
    return analytics.revenue_pareto(loaded_tables(spark, root))


def cohort_retention(spark, root):
    """Registration-month cohorts ordering 0 to 3 months after registering."""
    return analytics.cohort_retention(loaded_tables(spark, root))


def bought_together(spark, root):
    """Product pairs bought in the same order, counted over line pairs."""
    return analytics.bought_together(loaded_tables(spark, root))


def ltv_quartiles_approx(spark, root):
    """Lifetime-value quartiles from approximate cut points, without a global sort."""
    return approximate.ltv_quartiles_approx(loaded_tables(spark, root))


def monthly_active_customers_approx(spark, root):
    """Approximate distinct known customers ordering in each month."""
    return approximate.monthly_active_customers_approx(loaded_tables(spark, root).orders)


def period_kpis(spark, root):
    """Orders, customers and revenue of non-cancelled orders in the report period."""
    return reports.period_kpis(loaded_tables(spark, root), PERIOD_START, PERIOD_END)


def period_top_products(spark, root):
    """The three products with the most revenue in the report period."""
    return reports.period_top_products(loaded_tables(spark, root), PERIOD_START, PERIOD_END)


def period_comparison(spark, root):
    """Period KPIs against the previous equal-length period, with change in percent."""
    return reports.period_comparison(loaded_tables(spark, root), PERIOD_START, PERIOD_END)


def period_report_batch(spark, root):
    """KPIs of every month and quarter of the reporting span against the range before it;
    the three best products of each are written beside them."""
    periods = period_batch.months_and_quarters(BATCH_START, BATCH_END)
    found = period_batch.period_reports(loaded_tables(spark, root), period_batch.requested_periods(spark, periods))
    write_table(found.top_products, f"{job_dir(spark, 'period_report_batch', root)}/top_products")
    return found.reports


def customer_identities(spark, root):
    """Shop accounts grouped by person through shared email addresses."""
    return identities.customer_identities(raw_tables(spark, root).customers)


def order_gap_distribution(spark, root):
    """Exact quantiles of the days between customers' consecutive orders, per customer type."""
    return analytics.order_gap_distribution(loaded_tables(spark, root))


def sales_cube(spark, root):
    """Sales by month, region, category and customer type with every subtotal, as one table."""
    out = f"{job_dir(spark, 'sales_cube', root)}/sales_cube"
    write_table(cube.sales_cube(loaded_tables(spark, root)), out)
    return spark.read.parquet(out)


ANALYSES = {
    "revenue_by_category": lambda t: analytics.revenue_by_category(t),
    "top_customers": lambda t: analytics.top_customers(t),
    "monthly_orders": lambda t: analytics.monthly_orders(t.orders, AS_OF),
    "never_delivered_customers": analytics.never_delivered_customers,
    "net_returned_products": analytics.net_returned_products,
    "return_rate_by_category": analytics.return_rate_by_category,
    "regional_running_revenue": analytics.regional_running_revenue,
    "product_rank_in_category": analytics.product_rank_in_category,
    "order_gaps": lambda t: analytics.order_gaps(t.orders),
    "monthly_spend_segments": lambda t: analytics.monthly_spend_segments(t),
    "ltv_quartiles": analytics.ltv_quartiles,
    "yoy_revenue": analytics.yoy_revenue,
    "category_shift": analytics.category_shift,
    "revenue_pareto": analytics.revenue_pareto,
    "cohort_retention": lambda t: analytics.cohort_retention(t),
    "bought_together": analytics.bought_together,
    "period_comparison": lambda t: reports.period_comparison(t, PERIOD_START, PERIOD_END),
    "period_top_products": lambda t: reports.period_top_products(t, PERIOD_START, PERIOD_END),
}


def run_shop_flow(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Clean, load, then every analysis and the period report, each written whole under
    ``out``. Steps read the stored tables of earlier steps, so each plan stays short
    and a rerun after a stop recomputes from stored inputs. A failing step is recorded
    (row_count null, message in ``<out>/failures``) and the others still run."""
    rows, failures = [], []

    def step(name: str, produce) -> None:
        try:
            path = produce()
            rows.append((name, spark.read.parquet(path).count()))
        except Exception as exc:  # a failed step must not stop the run
            log.warning("step %s failed: %s", name, exc)
            rows.append((name, None))
            failures.append((name, str(exc)))

    state: dict = {}

    def clean():
        state["cleaned"] = write_clean(spark, root, out)
        return f"{out}/cleaned/orders"

    def load():
        state["loaded"] = write_loaded(spark, state["cleaned"], out)[0]
        return f"{out}/load_summary"

    step("clean_commerce", clean)
    step("commerce_load_checked", load)

    def produce(name: str, fn) -> str:
        path = f"{out}/results/{name}"
        fn(state["loaded"]).write.mode("overwrite").parquet(path)
        return path

    # The analyses only read the stored loaded tables, so they run as concurrent jobs.
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda item: step(item[0], lambda: produce(*item)), ANALYSES.items()))
    order = {name: i for i, name in enumerate(["clean_commerce", "commerce_load_checked", *ANALYSES])}
    rows.sort(key=lambda r: order[r[0]])
    spark.createDataFrame(failures, "step string, error string").write.mode("overwrite").parquet(f"{out}/failures")
    return spark.createDataFrame(rows, "output string, row_count bigint")


def commerce_full_run(spark, root):
    """The whole shop flow (clean, load, analyses, period report), each result written; returns rows per output."""
    return run_shop_flow(spark, root, job_dir(spark, "commerce_full_run", root))


def shop_quarantine(spark, root):
    """Rows the checked load set aside, one row per distinct rejected version: table,
    key, reason and how many raw rows it stands for."""
    parts = [df.selectExpr(f"'{name}' AS table_name", f"{KEYS[name]} AS key_value", "reason", "CAST(copies AS BIGINT) AS copies")
             for name, df in checked_shop(spark, root).quarantine.items()]
    return reduce(DataFrame.unionByName, parts)


def order_cadence(spark, root):
    """Per customer type: gap count, mean gap and approximate median and 90th percentile
    days between a customer's consecutive orders."""
    return approximate.order_cadence(loaded_tables(spark, root))

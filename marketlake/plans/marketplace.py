"""The marketplace batch pipeline: raw tables -> silver -> gold, and the jobs that store them.

`Marketplace` wires the pure build steps to one folder of raw tables; each property is a lazy
DataFrame. The `run_*` functions run one step over the whole input and store its table under the
session's shared work folder. `run_marketplace_batch_build` runs the whole chain layer by layer,
reading each layer back from storage before building the next.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import inspect
import warnings
from concurrent.futures import ThreadPoolExecutor
from functools import cache, cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import numeric, text, time
from marketlake.operators import relational, transforms
from marketlake.plans import gold, silver
from marketlake.plans.quality import enforce_check
from marketlake.sources.raw import MARKETPLACE_TABLES, input_state, read_raw
from marketlake.sources.store import TableStore, input_store


def default_store(spark: SparkSession, folder: str) -> TableStore:
    """The silver and gold tables of one input folder."""
    return input_store(spark, "tables", folder)


class Marketplace:
    """Lazy silver and gold tables over one set of bronze inputs.

    `bronze` maps each of the nine input names to a DataFrame; by default they are read from a
    folder of raw Parquet tables. `tables` supplies already-built steps by name (for example the
    stored silver tables), which later steps then read instead of rebuilding them.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, bronze: dict[str, DataFrame] | None = None,
                 now: _dt.datetime | None = None, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._bronze = dict(bronze or {})
        self.now = now
        for name, df in (tables or {}).items():
            self.__dict__[name] = df  # a cached property reads a value already in the instance

    def bronze(self, name: str) -> DataFrame:
        if name not in self._bronze:
            self._bronze[name] = read_raw(self.spark, self.folder, name)
        return self._bronze[name]

    # silver
    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.build_silver_orders(self.bronze("order_headers"))

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return silver.build_silver_order_items(self.bronze("order_items"))

    @cached_property
    def silver_payments(self) -> DataFrame:
        return silver.build_silver_payments(self.bronze("order_payments"))

    @cached_property
    def staged_reviews(self) -> DataFrame:
        return silver.build_staged_reviews(self.bronze("order_reviews"))

    @cached_property
    def silver_reviews(self) -> DataFrame:
        return silver.build_silver_reviews(self.staged_reviews)

    @cached_property
    def review_quarantine(self) -> DataFrame:
        return silver.build_review_quarantine(self.staged_reviews)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.build_silver_customers(self.bronze("customers"))

    @cached_property
    def silver_sellers(self) -> DataFrame:
        return silver.build_silver_sellers(self.bronze("sellers"))

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.build_silver_products(self.bronze("products"), now=self.now)

    @cached_property
    def silver_geolocation(self) -> DataFrame:
        return silver.build_silver_geolocation(self.bronze("geolocation"))

    @cached_property
    def category_lookup(self) -> DataFrame:
        return silver.build_category_lookup(self.bronze("category_translation"))

    # gold
    @cached_property
    def order_performance(self) -> DataFrame:
        return gold.build_order_performance(self.silver_orders, self.silver_order_items, self.silver_payments,
                                            self.silver_reviews)

    @cached_property
    def placed_orders(self) -> DataFrame:
        return gold.build_placed_orders(self.order_performance, self.silver_orders, self.silver_customers)

    @cached_property
    def product_category_summary(self) -> DataFrame:
        return gold.build_product_category_summary(self.silver_products)

    @cached_property
    def translated_category_summary(self) -> DataFrame:
        return gold.build_translated_category_summary(self.product_category_summary, self.category_lookup)


# Silver tables and the property that builds each.
SILVER_TABLES = ("silver_customers", "silver_sellers", "silver_products", "silver_orders", "silver_order_items",
                 "silver_payments", "silver_reviews", "review_quarantine", "silver_geolocation", "category_lookup")
GOLD_TABLES = ("order_performance", "product_category_summary", "translated_category_summary")


def store_silver_reviews(store: TableStore, reviews: DataFrame) -> DataFrame:
    """Write silver reviews only when every score lies in 1-5 (the table's check constraint)."""
    return store.replace(reviews, "silver_reviews", check=lambda written: enforce_check(
        written, "review_score_1_to_5", F.col("review_score").between(1, 5)))


# Raw tables from which the tables that analytics read from storage are built.
STORED_TABLE_INPUTS = {
    "order_performance": ("order_headers", "order_items", "order_payments", "order_reviews"),
    "placed_orders": ("order_headers", "order_items", "order_payments", "order_reviews", "customers"),
    "silver_orders": ("order_headers",),
    "silver_order_items": ("order_items",),
    "silver_customers": ("customers",),
    "silver_sellers": ("sellers",),
    "silver_geolocation": ("geolocation",),
}


@cache
def rules_state() -> str:
    """A short text that changes with the code that says how silver and gold tables are built."""
    rules = (silver, gold, numeric, text, time, relational, transforms)
    return hashlib.sha1("".join(map(inspect.getsource, rules)).encode()).hexdigest()[:8]


def current_store(spark: SparkSession, folder: str, name: str) -> TableStore:
    """Where a table is kept that was built from the input's present files by the present rules."""
    state = input_state(spark, folder, STORED_TABLE_INPUTS[name])
    return TableStore(spark, f"{default_store(spark, folder).root}/{state}-{rules_state()}")


def stored_table(spark: SparkSession, folder: str, name: str, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """A stored silver or gold table; built first, from `tables` where it can, if there is none for the present files and rules."""
    store = current_store(spark, folder, name)
    if store.exists(name):
        return store.read(name)
    return store.replace(getattr(Marketplace(spark, folder, tables=tables), name), name)


def with_stored_tables(spark: SparkSession, folder: str, *names: str) -> Marketplace:
    """The marketplace tables, with those named read from storage. Each is built from the ones named before it."""
    tables: dict[str, DataFrame] = {}
    for name in names:
        tables[name] = stored_table(spark, folder, name, tables)
    return Marketplace(spark, folder, tables=tables)


def with_stored_orders(spark: SparkSession, folder: str) -> Marketplace:
    """The marketplace tables, with the gold order table read from storage."""
    return with_stored_tables(spark, folder, "order_performance")


def _run(spark: SparkSession, folder: str, name: str) -> DataFrame:
    store = current_store(spark, folder, name) if name == "order_performance" else default_store(spark, folder)
    df = getattr(Marketplace(spark, folder), name)
    if name == "silver_reviews":
        return store_silver_reviews(store, df)
    return store.replace(df, name)


def run_silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched orders, one row per raw order row, stored as `silver_orders`."""
    return _run(spark, folder, "silver_orders")


def run_silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, flagged order lines, stored as `silver_order_items`."""
    return _run(spark, folder, "silver_order_items")


def run_silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised payments with decimal money, stored as `silver_payments`."""
    return _run(spark, folder, "silver_payments")


def run_staged_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reviews typed safely (not stored: it feeds the clean and quarantine outputs)."""
    return Marketplace(spark, folder).staged_reviews


def run_silver_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, deduplicated reviews, stored as `silver_reviews` behind the score check."""
    return _run(spark, folder, "silver_reviews")


def run_review_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Staged reviews failing the id, score or time tests, stored as `review_quarantine`."""
    return _run(spark, folder, "review_quarantine")


def run_silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers without NULL ids or exact duplicates, stored as `silver_customers`."""
    return _run(spark, folder, "silver_customers")


def run_silver_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per seller, stored as `silver_sellers`."""
    return _run(spark, folder, "silver_sellers")


def run_silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Plausible products with imputed lengths, volume and density, stored as `silver_products`."""
    return _run(spark, folder, "silver_products")


def run_silver_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """One consolidated point per zip prefix, stored as `silver_geolocation`."""
    return _run(spark, folder, "silver_geolocation")


def run_category_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The category translation with short names, stored as `category_lookup`."""
    return _run(spark, folder, "category_lookup")


def run_order_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship per-order gold table, stored as `order_performance`."""
    return _run(spark, folder, "order_performance")


def run_product_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-category product measures, stored as `product_category_summary`."""
    return _run(spark, folder, "product_category_summary")


def run_translated_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The category summary with English names, stored as `translated_category_summary`."""
    return _run(spark, folder, "translated_category_summary")


def run_delivery_speed_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed orders per delivery-speed band: do slower deliveries get worse reviews?"""
    return gold.build_delivery_speed_satisfaction(stored_table(spark, folder, "order_performance"))


GOLD_SCHEMA = "marketlake_gold"

# Catalog descriptions of the stored tables.
TABLE_COMMENTS = {
    "silver_orders": "Orders with dates, hours, weekdays, day gaps, part of day, status group and integrity flags",
    "silver_order_items": "One row per order line: latest limit date, then highest price; bad values flagged",
    "silver_payments": "Payments with normalised type and decimal money; not deduplicated",
    "silver_reviews": "One row per review id with a score of 1 to 5; title backfilled from the message",
    "review_quarantine": "Staged reviews with a missing id or score, or a time text that does not parse",
    "silver_customers": "Customers without NULL ids or exact duplicate rows; city and state normalised",
    "silver_sellers": "One row per seller id; city and state normalised",
    "silver_products": "Plausible products with defaults, category-mean lengths, volume and density",
    "silver_geolocation": "One row per zip prefix: mean point and most frequent folded city and state",
    "category_lookup": "Category names in Portuguese and English",
    "order_performance": "One row per order: timing, value, items, payments, mean review",
    "product_category_summary": "Mean product measures per category",
    "translated_category_summary": "Category summary with English names and display labels",
}
COLUMN_COMMENTS = {
    "silver_reviews": {"review_score": "1 to 5; the table refuses other values",
                       "review_comment_title": "title, or the first 50 characters of the message"},
}


def publish_layers(store: TableStore, names: list[str], parallel: int = 4) -> None:
    """Register stored tables in one catalog schema per layer (bronze, silver, gold) with comments.

    Where a catalog refuses external tables, a warning says so and the stored files stay as they are.
    """
    from pyspark.errors import AnalysisException

    def qualified(name: str) -> str:
        if name.startswith("bronze_"):
            return f"marketlake_bronze.{name[len('bronze_'):]}"
        return f"{GOLD_SCHEMA}.{name}" if name in GOLD_TABLES else f"marketlake_silver.{name}"

    for schema in ("marketlake_bronze", "marketlake_silver", GOLD_SCHEMA):
        try:
            store.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        except AnalysisException as error:
            warnings.warn(f"no tables published: {error}")
            return

    def one(name: str) -> None:
        try:
            store.publish(name, qualified(name), TABLE_COMMENTS.get(name), COLUMN_COMMENTS.get(name))
        except AnalysisException as error:
            warnings.warn(f"{name} not published: {error}")

    _write_layer({n: (lambda n=n: one(n)) for n in names}, parallel)


def publish_order_performance(spark: SparkSession, folder: str) -> None:
    """Publish the stored gold order table in the catalog and store the SQL functions over it."""
    from pyspark.errors import AnalysisException

    stored_table(spark, folder, "order_performance")
    try:
        current_store(spark, folder, "order_performance").publish(
            "order_performance", f"{GOLD_SCHEMA}.order_performance", comment="One row per order: timing, value, items, payments, mean review")
        gold.register_order_functions(spark, f"{GOLD_SCHEMA}.order_performance", persistent=True)
    except AnalysisException as error:
        warnings.warn(f"functions kept for this session only: {error}")
        gold.register_order_functions(spark, "order_performance", persistent=False)


def run_avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """The mean order value, served by the stored SQL function `avg_order_value()`."""
    publish_order_performance(spark, folder)
    return spark.sql("SELECT avg_order_value() AS avg_order_value")


def run_order_performance_by_payment(spark: SparkSession, folder: str, payment_filter: str | None = None,
                                     min_order_value: float | None = None,
                                     max_delivery_days: int | None = None) -> DataFrame:
    """The per-payment-type report, served by the stored SQL table function."""
    publish_order_performance(spark, folder)
    args = ", ".join(["NULL" if v is None else "?" for v in (payment_filter, min_order_value, max_delivery_days)])
    params = [v for v in (payment_filter, min_order_value, max_delivery_days) if v is not None]
    return spark.sql(f"SELECT * FROM order_performance_summary({args})", args=params)


def run_top_states_by_city_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """The five states with the most distinct customer cities."""
    return gold.build_top_states_by_city_diversity(Marketplace(spark, folder).silver_customers)


def run_customer_distribution_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: cities, customers, customers per city and the top city."""
    return gold.build_customer_distribution_by_state(Marketplace(spark, folder).silver_customers)


def run_seller_city_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Seller concentration by city with dense rank and cumulative share."""
    return gold.build_seller_city_pareto(Marketplace(spark, folder).silver_sellers)


def _write_layer(jobs: dict[str, "callable"], parallel: int) -> dict[str, DataFrame]:
    """Run the independent table writes of one layer, several Spark jobs at a time."""
    if parallel <= 1:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def run_marketplace_batch_build(spark: SparkSession, folder: str, now: _dt.datetime | None = None,
                                parallel: int = 4) -> DataFrame:
    """The whole batch job: bronze copies, silver tables, quarantine, gold tables; one count per table.

    Layers run in order and each is stored and read back before the next is built, so a lost
    executor only recomputes from the last stored layer. Within a layer the tables are
    independent and are written `parallel` jobs at a time. A rerun replaces every table.
    """
    store = default_store(spark, folder)
    bronze = _write_layer({n: (lambda n=n: store.replace(read_raw(spark, folder, n), f"bronze_{n}"))
                           for n in MARKETPLACE_TABLES}, parallel)
    m = Marketplace(spark, bronze=bronze, now=now)
    silver_jobs = {}
    for name in SILVER_TABLES:
        df = getattr(m, name)
        silver_jobs[name] = ((lambda df=df: store_silver_reviews(store, df)) if name == "silver_reviews"
                             else (lambda df=df, name=name: store.replace(df, name)))
    stored = _write_layer(silver_jobs, parallel)
    g = Marketplace(spark, bronze=bronze, now=now, tables={n: stored[n] for n in SILVER_TABLES})
    gold_frames = {name: getattr(g, name) for name in GOLD_TABLES}
    stored.update(_write_layer({name: (lambda df=df, name=name: store.replace(df, name))
                                for name, df in gold_frames.items()}, parallel))
    names = [f"bronze_{n}" for n in MARKETPLACE_TABLES] + list(SILVER_TABLES) + list(GOLD_TABLES)
    tables = {**{f"bronze_{n}": bronze[n] for n in MARKETPLACE_TABLES}, **stored}
    publish_layers(store, names)
    counts = [tables[n].agg(F.count(F.lit(1)).alias("row_cnt")).select(F.lit(n).alias("table_name"), "row_cnt")
              for n in names]
    return reduce(DataFrame.unionAll, counts)


# DuckDB statement stating the batch build's result: each stored table's row count, from the
# expected-result SQL of the step that builds it.
def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, COUNT(*) AS row_cnt FROM ({sql}) q"


MARKETPLACE_BATCH_BUILD_SQL = "\nUNION ALL\n".join(
    [_count_sql(f"bronze_{n}", f"SELECT * FROM {n}") for n in MARKETPLACE_TABLES]
    + [_count_sql(n, sql) for n, sql in [
        ("silver_customers", silver.SILVER_CUSTOMERS_SQL), ("silver_sellers", silver.SILVER_SELLERS_SQL),
        ("silver_products", silver.SILVER_PRODUCT_MEASURES_SQL), ("silver_orders", silver.SILVER_ORDERS_SQL),
        ("silver_order_items", silver.SILVER_ORDER_ITEMS_SQL), ("silver_payments", silver.SILVER_PAYMENTS_SQL),
        ("silver_reviews", silver.SILVER_REVIEWS_SQL), ("review_quarantine", silver.REVIEW_QUARANTINE_SQL),
        ("silver_geolocation", silver.SILVER_GEOLOCATION_SQL), ("category_lookup", silver.CATEGORY_LOOKUP_SQL),
        ("order_performance", gold.ORDER_PERFORMANCE_SQL),
        ("product_category_summary", gold.PRODUCT_CATEGORY_SUMMARY_SQL),
        ("translated_category_summary", gold.TRANSLATED_CATEGORY_SUMMARY_SQL)]])

"""Report figures over the sales mart.

Every report is an aggregate over the (optionally filtered) mart, so Spark
combines partial results map-side and shuffles at most one row per group per
task. Group values compare exactly: 'SP', 'sp' and ' SP ' are different
states. A mart holds every order once, so orders are counted without a
distinct count and its extra shuffle. Sums are exact decimals; average_ticket divides once, as a double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def filter_mart(mart: DataFrame, statuses: Sequence[str] = (),
                payment_types: Sequence[str] = ()) -> DataFrame:
    """Rows whose status and principal type are in the chosen lists.

    An empty list sets no condition (``isin([])`` would match nothing);
    matching is exact and null matches no list.
    """
    if statuses:
        mart = mart.where(F.col("order_status").isin(list(statuses)))
    if payment_types:
        mart = mart.where(F.col("principal_payment_type").isin(list(payment_types)))
    return mart


def revenue_sum(col: str = "value_items") -> Column:
    return F.expr(f"CAST(coalesce(sum({col}), 0) AS decimal(30,2))")


_REVENUE = "CAST(coalesce(sum(value_items), 0) AS decimal(30,2))"
HEADLINE_SQL = (
    f"{_REVENUE} AS total_revenue",
    "count(order_id) AS total_orders",
    "CAST(coalesce(sum(total_freight), 0) AS decimal(30,2)) AS total_freight",
    f"coalesce(try_divide(CAST({_REVENUE} AS double), CAST(count(order_id) AS double)), 0D)"
    " AS average_ticket",
)


def headline_aggregates() -> list[Column]:
    return [F.expr(e) for e in HEADLINE_SQL]


def headline_figures(mart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue (goods, not freight or payments), distinct orders, freight and
    average ticket; one row overall, or one per group (null is its own group).
    """
    if by:
        return mart.groupBy(*by).agg(*headline_aggregates())
    return mart.agg(*headline_aggregates())


def total_revenue(mart: DataFrame) -> DataFrame:
    return headline_figures(mart).select("total_revenue")


def total_orders(mart: DataFrame) -> DataFrame:
    return headline_figures(mart).select("total_orders")


def total_freight(mart: DataFrame) -> DataFrame:
    return headline_figures(mart).select("total_freight")


def average_ticket(mart: DataFrame) -> DataFrame:
    return headline_figures(mart).select("average_ticket")


def approximate_orders(mart: DataFrame, by: Sequence[str] = (), rsd: float = 0.005) -> DataFrame:
    """Estimated distinct orders with HyperLogLog++ (relative std. error ``rsd``).

    At ``rsd=0.005`` the 2% bound is four standard errors; each group keeps a
    fixed-size sketch, so memory does not grow with the number of orders.
    """
    est = F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders")
    return mart.groupBy(*by).agg(est) if by else mart.agg(est)


def revenue_by_state(mart: DataFrame) -> DataFrame:
    """Goods revenue per non-null customer state."""
    return (mart.where(F.col("customer_state").isNotNull())
                .groupBy("customer_state").agg(revenue_sum().alias("value_items")))


def top_by_revenue(revenue: DataFrame, k: int = 5, within: Sequence[str] = (),
                   label: str = "customer_state") -> DataFrame:
    """The k highest ``value_items`` rows (per ``within`` group), ranked 1..k.

    Ties go to the smaller label; ties never add rows. Spark applies the
    ``rank <= k`` limit per task before the shuffle.
    """
    order = [F.col("value_items").desc(), F.col(label).asc()]
    w = Window.partitionBy(*within).orderBy(*order) if within else Window.orderBy(*order)
    ranked = revenue.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*within, "rank", label, "value_items")


def top_states(mart: DataFrame, k: int = 5) -> DataFrame:
    return top_by_revenue(revenue_by_state(mart), k)


def top_states_within(mart: DataFrame, group: str, k: int = 5) -> DataFrame:
    """Top k states by revenue inside each non-null value of ``group``."""
    revenue = (mart.where(F.col(group).isNotNull() & F.col("customer_state").isNotNull())
                   .groupBy(group, "customer_state").agg(revenue_sum().alias("value_items")))
    return top_by_revenue(revenue, k, within=[group])


def orders_by_value_bucket(mart: DataFrame) -> DataFrame:
    """Distinct orders per value band that has orders, ranked by count ascending."""
    counts = mart.groupBy("order_value_bucket").agg(F.count("order_id").alias("order_count"))
    w = Window.orderBy(F.col("order_count").asc(), F.col("order_value_bucket").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
                  .select("rank", "order_value_bucket", "order_count"))


def value_buckets_by(mart: DataFrame, by: Sequence[str]) -> DataFrame:
    return mart.groupBy(*by, "order_value_bucket").agg(F.count("order_id").alias("order_count"))


def latest_year(mart: DataFrame) -> DataFrame:
    """One row: the largest non-null purchase year (null when there is none)."""
    return mart.agg(F.max("year").cast("int").alias("year"))


def select_year(mart: DataFrame, year: int) -> DataFrame:
    """Rows of one purchase year (pruned to that folder on a published mart)."""
    return mart.where(F.col("year") == F.lit(year))


def monthly_revenue(mart: DataFrame, year: int | None = None) -> DataFrame:
    """Goods revenue per month of one year; months without orders have no row.

    The default year is the latest one present. The mart is aggregated per
    (year, month) once; the latest year is then picked from that result of
    at most twelve rows per year, so the mart is never scanned twice.
    """
    if year is not None:
        return (select_year(mart, year)
                .groupBy("month", "month_name").agg(revenue_sum().alias("value_items"))
                .select("month", "month_name", "value_items"))
    monthly = monthly_revenue_all_years(mart)
    whole = Window.partitionBy(F.lit(1))  # one window over the small per-month result
    return (monthly.withColumn("__latest", F.max("year").over(whole))
                   .where(F.col("year") == F.col("__latest"))
                   .select("month", "month_name", "value_items"))


def monthly_revenue_all_years(mart: DataFrame) -> DataFrame:
    return (mart.where(F.col("year").isNotNull())
                .groupBy("year", "month", "month_name").agg(revenue_sum().alias("value_items")))


def monthly_revenue_by_state(mart: DataFrame) -> DataFrame:
    return (mart.where(F.col("year").isNotNull() & F.col("customer_state").isNotNull())
                .groupBy("customer_state", "year", "month").agg(revenue_sum().alias("value_items")))


def filter_options(mart: DataFrame) -> DataFrame:
    """(option, value) for every status, principal payment type and year.

    Rows come sorted by option, then value (years numerically).
    """
    options = ", ".join(f"struct('{name}' AS option, CAST({name} AS string) AS value, {sort} AS __sort)" for name, sort in (
        ("order_status", "CAST(NULL AS bigint)"), ("principal_payment_type", "CAST(NULL AS bigint)"),
        ("year", "CAST(year AS bigint)")))
    return (mart.selectExpr(f"inline(array({options}))").where("value IS NOT NULL").distinct()
                .orderBy("option", "__sort", "value").drop("__sort"))

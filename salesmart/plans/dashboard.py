"""All report figures for one filter choice, as one long table.

A dashboard shows four headline figures, the top states, the value bands
and the monthly series for one choice of statuses, payment types and year.
The filtered mart is aggregated once, with grouping sets
((), state, value band, year+month), so the mart is read and shuffled a
single time; every figure is then cut from that small aggregate (its size
is bounded by the number of states, bands and months, not by the orders).
Rows come out as (report, position, label, amount, orders, ratio).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import modeling, reports
from salesmart.plans import refresh
from salesmart.sources.storage import Warehouse

_FIGURES = (
    "CAST(coalesce(sum(value_items), 0) AS decimal(30,2)) AS amount",
    "count(order_id) AS orders",
    "CAST(coalesce(sum(total_freight), 0) AS decimal(30,2)) AS freight",
    "CASE WHEN grouping(customer_state) = 0 THEN 'top_states'"
    " WHEN grouping(order_value_bucket) = 0 THEN 'value_bands'"
    " WHEN grouping(year) = 0 THEN 'monthly_revenue' ELSE 'kpis' END AS report",
)

_RANK = (
    "CASE report"
    " WHEN 'top_states' THEN row_number() OVER (PARTITION BY report ORDER BY amount DESC, customer_state ASC)"
    " WHEN 'value_bands' THEN row_number() OVER (PARTITION BY report ORDER BY orders ASC, order_value_bucket ASC)"
    " WHEN 'monthly_revenue' THEN month END"
)


def _row(position: str, label: str, amount: str = "CAST(NULL AS decimal(30,2))",
         orders: str = "CAST(NULL AS bigint)", ratio: str = "CAST(NULL AS double)") -> str:
    return (f"named_struct('position', CAST({position} AS int), 'label', CAST({label} AS string),"
            f" 'amount', CAST({amount} AS decimal(30,2)), 'orders', CAST({orders} AS bigint),"
            f" 'ratio', CAST({ratio} AS double))")


_ROWS = (
    "inline(CASE report"
    " WHEN 'kpis' THEN array("
    + ", ".join([
        _row("1", "'total_revenue'", amount="amount"),
        _row("2", "'total_orders'", orders="orders"),
        _row("3", "'total_freight'", amount="freight"),
        _row("4", "'average_ticket'",
             ratio="coalesce(try_divide(CAST(amount AS double), CAST(orders AS double)), 0D)"),
    ]) + ")"
    f" WHEN 'top_states' THEN array({_row('position', 'customer_state', amount='amount')})"
    f" WHEN 'value_bands' THEN array({_row('position', 'order_value_bucket', orders='orders')})"
    f" ELSE array({_row('position', 'month_name', amount='amount')}) END)"
)


def dashboard(mart: DataFrame, statuses: Sequence[str] = (), payment_types: Sequence[str] = (),
              year: int | None = None, k: int = 5) -> DataFrame:
    """Figures for the mart (with calendar columns) narrowed by the filters.

    Headline figures, top states and value bands cover all years; the year
    choice (default: latest year left after the filters) narrows only the
    monthly series. When nothing matches, the headline figures are zeros.
    """
    chosen = reports.filter_mart(mart, statuses, payment_types)
    figures = chosen.groupingSets(
        [[], ["customer_state"], ["order_value_bucket"], ["year", "month", "month_name"]],
        "customer_state", "order_value_bucket", "year", "month", "month_name",
    ).agg(*[F.expr(e) for e in _FIGURES])
    # An empty selection has no groups at all; the headline row is still shown, as zeros.
    anchor = chosen.sparkSession.range(1).selectExpr("'kpis' AS report")
    figures = (figures.join(F.broadcast(anchor), "report", "full_outer")
                      .selectExpr("report", "customer_state", "order_value_bucket", "year", "month", "month_name",
                                  "coalesce(amount, 0BD) AS amount", "coalesce(orders, 0L) AS orders",
                                  "coalesce(freight, 0BD) AS freight"))
    figures = figures.where(
        "report IN ('kpis', 'value_bands')"
        " OR (report = 'top_states' AND customer_state IS NOT NULL)"
        " OR (report = 'monthly_revenue' AND year IS NOT NULL)")
    chosen_year = str(int(year)) if year is not None else "max(year) OVER (PARTITION BY report)"
    ranked = (figures.withColumn("position", F.expr(_RANK))
                     .withColumn("__year", F.expr(chosen_year))
                     .where(f"(report = 'top_states' AND position <= {int(k)})"
                            " OR report IN ('kpis', 'value_bands')"
                            " OR (report = 'monthly_revenue' AND year = __year)"))
    return ranked.selectExpr("report", _ROWS)


def published_figures(spark: SparkSession, warehouse: Warehouse, statuses: Sequence[str] = (),
                      payment_types: Sequence[str] = (), year: int | None = None) -> DataFrame:
    """The figures of :func:`dashboard` from the published mart: report, position, label, value.

    Nothing is built again, so a report costs one pass over the columns it needs of the stored mart.
    """
    mart = modeling.with_calendar(refresh.read_published_mart(spark, warehouse.published_mart()))
    return dashboard(mart, statuses, payment_types, year).selectExpr(
        "if(report = 'value_bands', 'value_buckets', report) AS report", "position", "label",
        "coalesce(CAST(amount AS DOUBLE), CAST(orders AS DOUBLE), ratio) AS value")

"""Column expressions shared by the cleaning, modelling and reporting steps.

Every helper returns a built-in Spark column expression, so it stays inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money as stored after cleaning, and as summed once and twice.
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(30, 2)

# Order value bands on total_payment: (upper bound, label); values at or
# above the last bound, and null totals, fall in the last label.
VALUE_BANDS = ((50, "low"), (200, "medium"), (500, "high"))
TOP_VALUE_BAND = "premium"



def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def present_sql(cols: Iterable[str], nan_checked: Iterable[str] = ()) -> str:
    """SQL predicate: every listed column non-null, and the float ones not NaN."""
    parts = [f"{quote(c)} IS NOT NULL" for c in cols]
    parts += [f"NOT isnan({quote(c)})" for c in nan_checked]
    return " AND ".join(parts) if parts else "true"


def calendar_date_sql(name: str) -> str:
    return f"try_cast({quote(name)} AS date)"


def calendar_date(c: str | Column) -> Column:
    """Calendar date of a timestamp, or of text starting ``yyyy-MM-dd``.

    Malformed text yields null instead of failing the job.
    """
    return F.expr(calendar_date_sql(c)) if isinstance(c, str) else c.try_cast("date")


def to_money_sql(name: str) -> str:
    return f"try_cast({quote(name)} AS decimal(10,2))"


def to_money(c: str | Column) -> Column:
    """Double to decimal(10,2).

    Spark converts through the double's shortest decimal text and rounds half
    up, so 1.005 becomes 1.01 and 0.004 becomes 0.00. NaN and values too large
    for ten digits become null rather than failing the job under ANSI mode.
    """
    return F.expr(to_money_sql(c)) if isinstance(c, str) else c.try_cast(MONEY)


def value_band_sql(total: str, bands: Sequence[tuple[float, str]] = VALUE_BANDS,
                   top: str = TOP_VALUE_BAND) -> str:
    whens = " ".join(f"WHEN {quote(total)} < {bound} THEN '{label}'" for bound, label in bands)
    return f"CASE {whens} ELSE '{top}' END" if whens else f"'{top}'"


def value_band(total: str, bands: Sequence[tuple[float, str]] = VALUE_BANDS,
               top: str = TOP_VALUE_BAND) -> Column:
    """Band label for an order total; a boundary value goes to the higher band.

    A null total matches no bound and gets the top label.
    """
    return F.expr(value_band_sql(total, bands, top))


def calendar_sql(date_col: str = "order_purchase_date") -> list[str]:
    """Year, month number and English short month name ('Jan'..'Dec')."""
    d = quote(date_col)
    return [f"year({d}) AS year", f"month({d}) AS month", f"date_format({d}, 'MMM') AS month_name"]


def short_id_sql(name: str) -> str:
    """An id as bytes, for rows on the move: pairs of lower-case hex digits take one byte each, other text stays as it is.

    The first byte tells which, so different ids differ; :func:`plain_id_sql` turns them back.
    """
    c = quote(name)
    return (f"CASE WHEN length({c}) % 2 = 0 AND translate({c}, '0123456789abcdef', '') = '' THEN concat(X'01', unhex({c})) "
            f"ELSE concat(X'00', CAST({c} AS binary)) END")


def plain_id_sql(name: str) -> str:
    """The id of :func:`short_id_sql`'s bytes."""
    c = quote(name)
    return f"CASE WHEN substring({c}, 1, 1) = X'01' THEN lower(hex(substring({c}, 2))) ELSE CAST(substring({c}, 2) AS string) END"


def with_id_form(df: DataFrame, ids: Iterable[str], form: Callable[[str], str]) -> DataFrame:
    """``df`` with those ids that it has in their short or plain form."""
    return df.selectExpr(*[f"{form(c)} AS {quote(c)}" if c in ids else quote(c) for c in df.columns])


def order_by_sql(cols: Iterable[str]) -> str:
    """ORDER BY list: ascending, nulls last (NaN sorts above every number)."""
    return ", ".join(f"{quote(c)} ASC NULLS LAST" for c in cols)


def nulls_last_key_sql(cols: Iterable[str]) -> str:
    """A struct whose natural ordering is ascending by ``cols``, nulls last.

    Spark orders struct fields with nulls first, so each column is preceded by
    its null flag; NaN sorts above every number, as in ``ORDER BY``.
    """
    parts = []
    for name in cols:
        parts.append(f"'{name}__null', {quote(name)} IS NULL, '{name}', {quote(name)}")
    return f"named_struct({', '.join(parts)})"


def nulls_last_key(cols: Iterable[str]) -> Column:
    return F.expr(nulls_last_key_sql(cols))

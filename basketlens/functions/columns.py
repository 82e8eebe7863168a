"""Column names and column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column names of an invoice-lines table, in table order.
INVOICE_NO = "invoice_no"
STOCK_CODE = "stock_code"
DESCRIPTION = "description"
QUANTITY = "quantity"
INVOICE_TS = "invoice_ts"
UNIT_PRICE = "unit_price"
CUSTOMER_ID = "customer_id"
COUNTRY = "country"
LOADED_AT = "loaded_at"
SALES = "sales"

LINE_COLUMNS = (INVOICE_NO, STOCK_CODE, DESCRIPTION, QUANTITY, INVOICE_TS,
                UNIT_PRICE, CUSTOMER_ID, COUNTRY)
RAW_COLUMNS = LINE_COLUMNS + (LOADED_AT,)
CLEANED_COLUMNS = RAW_COLUMNS + (SALES,)

# The eight per-customer measures of the base table, in table order.
BASE_MEASURES = (
    "total_transactions",
    "total_products",
    "total_unique_products",
    "total_sales",
    "avg_product_value",
    "avg_cart_value",
    "min_cart_value",
    "max_cart_value",
)
COUNT_MEASURES = BASE_MEASURES[:3]

# Unit prices carry at most three decimals, so this scale represents them exactly.
PRICE_DECIMAL = "decimal(25,3)"


def known_customer(col: str = CUSTOMER_ID) -> Column:
    """True when the customer id is present: neither null nor NaN."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c)


def customer_key(col: str = CUSTOMER_ID) -> Column:
    """The customer id as BIGINT, truncated toward zero; null when unknown."""
    return F.when(known_customer(col), F.col(col).cast("long"))


def exact_price(col: str = UNIT_PRICE) -> Column:
    """The unit price as an exact decimal; null for null, NaN or infinite.

    A price too large for the decimal type stops the job instead of leaving totals.
    """
    p = F.col(col)
    too_large = F.raise_error(F.concat(F.lit("unit price out of range: "), p.cast("string"))).cast(PRICE_DECIMAL)
    return (F.when(p.isNull() | F.isnan(p) | (F.abs(p) == float("inf")), None)
            .when(F.abs(p) >= 1e22, too_large).otherwise(p.cast(PRICE_DECIMAL)))


def exact_sales(quantity: str = QUANTITY, price: str = UNIT_PRICE) -> Column:
    """``quantity x unit_price`` computed on decimals so sums never drift."""
    return F.col(quantity).cast("decimal(10,0)") * exact_price(price)


def decimal_mean(total: Column, count: Column) -> Column:
    """Mean of an exact decimal sum: the sum as DOUBLE over its non-null count."""
    return F.try_divide(total.cast("double"), count.cast("double"))

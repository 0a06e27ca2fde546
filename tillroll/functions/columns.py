"""Column expressions shared by the cleaning, sales, product and customer jobs.

Money is handled as decimals: a price is read as ``decimal(18,3)`` (prices carry
at most three decimals), multiplied by the integer quantity without loss, summed
as a decimal and turned into a double only on output.  This keeps totals free of
floating-point noise and makes half-up rounding exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,3)"

# Stock codes that stand for fees, postage or manual entries rather than products,
# compared after trimming and upper-casing.
NON_PRODUCT_CODES = ("POST", "M", "BANK CHARGES", "DOT", "C2")

# Description given to product lines whose description is missing or blank.
UNKNOWN_PRODUCT = "Unknown Product"


def col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def money(price: str | Column, price_type: str = PRICE_TYPE) -> Column:
    """The price as an exact decimal."""
    return col(price).cast(price_type)


def line_amount(
    quantity: str | Column = "quantity",
    price: str | Column = "price",
    scale: int | None = None,
    price_type: str = PRICE_TYPE,
) -> Column:
    """Signed quantity times price, exact; rounded half-up to ``scale`` places when given."""
    amount = col(quantity).cast("decimal(10,0)") * money(price, price_type)
    return amount if scale is None else F.round(amount, scale)


def as_double(c: str | Column) -> Column:
    """The value as a double, for output."""
    return col(c).cast("double")


def is_cancelled(
    invoice: str | Column = "invoice",
    ignore_case: bool = False,
    null_as: bool | None = None,
    prefix: str = "C",
) -> Column:
    """Cancellation flag from the invoice prefix.

    The three line views use three variants: the product view ignores case and
    keeps NULL, the sales view is case-sensitive and reads NULL as false, the
    customer view is case-sensitive and keeps NULL.
    """
    text = F.upper(col(invoice)) if ignore_case else col(invoice)
    flag = text.startswith(prefix.upper() if ignore_case else prefix)
    return flag if null_as is None else F.coalesce(flag, F.lit(null_as))


def clean_code(c: str | Column = "stock_code") -> Column:
    """Stock code with surrounding spaces (U+0020 only) removed, upper-cased."""
    return F.upper(F.trim(col(c)))


def fill_blank(c: str | Column, default: str = UNKNOWN_PRODUCT) -> Column:
    """NULL or all-space text becomes ``default``; other text is trimmed, case kept."""
    trimmed = F.trim(col(c))
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit(default))


def is_product_code(cleaned_code: str | Column, excluded=NON_PRODUCT_CODES) -> Column:
    """False for NULL, empty and fee codes (exact match on the cleaned code); never NULL."""
    return F.coalesce(~col(cleaned_code).isin("", *excluded), F.lit(False))

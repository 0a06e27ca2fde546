"""Column expressions: exact money, cancel and product flags, lenient text typing."""

from tillroll.functions.columns import (
    NON_PRODUCT_CODES,
    PRICE_TYPE,
    UNKNOWN_PRODUCT,
    as_double,
    clean_code,
    fill_blank,
    is_cancelled,
    is_product_code,
    line_amount,
    money,
)

__all__ = [
    "NON_PRODUCT_CODES",
    "PRICE_TYPE",
    "UNKNOWN_PRODUCT",
    "as_double",
    "clean_code",
    "fill_blank",
    "is_cancelled",
    "is_product_code",
    "line_amount",
    "money",
]

"""Column-level rules: codes and keys, dates, amounts."""

from ledgerline.functions.amounts import default_cost, derive_price, line_amount, repair_sales
from ledgerline.functions.dates import (
    month_start,
    null_future_date,
    parse_int_date,
    whole_years_between,
)
from ledgerline.functions.text import (
    code,
    decode,
    decode_gender,
    decode_marital_status,
    decode_product_line,
    is_blank,
    key,
    prefer_master,
    split_product_key,
    squeeze_name,
    standardize_country,
    strip_id_prefix,
    strip_id_separators,
    trim_names,
)

__all__ = [
    "code", "decode", "decode_gender", "decode_marital_status", "decode_product_line",
    "default_cost", "derive_price", "is_blank", "key", "line_amount", "month_start",
    "null_future_date", "parse_int_date", "prefer_master", "repair_sales",
    "split_product_key", "squeeze_name", "standardize_country", "strip_id_prefix",
    "strip_id_separators", "trim_names", "whole_years_between",
]

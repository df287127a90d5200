"""Column expressions shared by the reports."""

from marketlens.functions.labels import (
    label_values,
    range_bucket,
    region_label,
    sales_period,
    PAYER_LABELS,
    TIER_LABELS,
    METRO,
    OBLAST,
    TOWN,
    PERIOD_BANDS,
    ON_SALE,
    SELLERS_TAG,
    BUYERS_TAG,
)
from marketlens.functions.numeric import (
    round_ratio,
    safe_ratio,
    round_even,
)
from marketlens.functions.dates import valid_day, month_start, removal_day

__all__ = [
    "label_values",
    "range_bucket",
    "region_label",
    "sales_period",
    "PAYER_LABELS",
    "TIER_LABELS",
    "METRO",
    "OBLAST",
    "TOWN",
    "PERIOD_BANDS",
    "ON_SALE",
    "SELLERS_TAG",
    "BUYERS_TAG",
    "round_ratio",
    "safe_ratio",
    "round_even",
    "valid_day",
    "month_start",
    "removal_day",
]

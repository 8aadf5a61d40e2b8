"""Column expressions shared by the operators."""

from ledgerline.functions.columns import (
    is_positive_revenue,
    profit,
    profit_margin,
    utc_day,
)

__all__ = ["is_positive_revenue", "profit", "profit_margin", "utc_day"]

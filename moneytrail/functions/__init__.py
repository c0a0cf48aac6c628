"""Reusable column expressions."""

from moneytrail.functions.columns import (
    div_half_up,
    mean_cents,
    money,
    percent_text,
    risk_level,
    thousands,
    unicode_strip,
)

__all__ = [
    "div_half_up",
    "mean_cents",
    "money",
    "percent_text",
    "risk_level",
    "thousands",
    "unicode_strip",
]

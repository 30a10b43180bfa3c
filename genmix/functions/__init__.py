"""Column expressions shared by the operators (fuel classes, hour starts, rounding, labels)."""

from genmix.functions.fuel import (
    FOSSIL, KNOWN_FUELS, LOW_CARBON_CLASSES, NUCLEAR, OTHER, RENEWABLE, classify_fuel,
    normalize_fuel_name,
)
from genmix.functions.numeric import mwh_text, pct_half_even, ratio_half_up
from genmix.functions.time import freshness_label, hour_start

__all__ = [
    "FOSSIL", "KNOWN_FUELS", "LOW_CARBON_CLASSES", "NUCLEAR", "OTHER", "RENEWABLE",
    "classify_fuel", "normalize_fuel_name", "mwh_text", "pct_half_even", "ratio_half_up",
    "hour_start",
]

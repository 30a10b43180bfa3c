"""Fuel names and fuel classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fuel classes.
NUCLEAR = "Nuclear"
RENEWABLE = "Renewable"
FOSSIL = "Fossil"
OTHER = "Other"
LOW_CARBON_CLASSES = (NUCLEAR, RENEWABLE)

# Published fuel names that decide the class; the match is exact, so case,
# blanks and invisible characters make a name fall through to Other.
NUCLEAR_FUELS = ("NUCLEAR",)
RENEWABLE_FUELS = ("HYDRO", "WIND", "SOLAR", "BIOFUEL")
FOSSIL_FUELS = ("GAS",)

# Fuel names publishers are known to use, as published.
KNOWN_FUELS = ("NUCLEAR", "HYDRO", "WIND", "SOLAR", "BIOFUEL", "GAS", "OTHER", "COAL", "OIL",
               "STORAGE", "DUAL FUEL", "DIESEL", "GEOTHERMAL")

# White space, control and invisible format characters (Unicode categories
# Zs, Zl, Zp, Cc, Cf), removed when grouping spelling variants.
INVISIBLE_CHARS_PATTERN = r"[\p{Zs}\p{Zl}\p{Zp}\p{Cc}\p{Cf}]"


def classify_fuel(fuel: Column | str) -> Column:
    """Nuclear, Renewable, Fossil or Other for a published fuel name (NULL is Other)."""
    fuel = F.col(fuel) if isinstance(fuel, str) else fuel
    return (F.when(fuel.isin(*NUCLEAR_FUELS), F.lit(NUCLEAR))
            .when(fuel.isin(*RENEWABLE_FUELS), F.lit(RENEWABLE))
            .when(fuel.isin(*FOSSIL_FUELS), F.lit(FOSSIL))
            .otherwise(F.lit(OTHER)))


def normalize_fuel_name(fuel: Column | str) -> Column:
    """Fuel name without blanks or invisible characters, upper-cased (' gas ' -> 'GAS')."""
    fuel = F.col(fuel) if isinstance(fuel, str) else fuel
    return F.upper(F.regexp_replace(fuel, INVISIBLE_CHARS_PATTERN, ""))


# The same rules for DuckDB, used by the SQL statements that check the operators.
FUEL_CLASS_SQL = (
    "CASE WHEN fuel_type = 'NUCLEAR' THEN 'Nuclear' "
    "WHEN fuel_type IN ('HYDRO', 'WIND', 'SOLAR', 'BIOFUEL') THEN 'Renewable' "
    "WHEN fuel_type = 'GAS' THEN 'Fossil' ELSE 'Other' END")

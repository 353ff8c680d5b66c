"""Place key columns and name cleaning.

The feeds have no place id, so province, country, latitude and longitude form a composite key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, lower, nvl, trim, when

PLACE_COLUMNS = ("province_state", "country", "latitude", "longitude")
PLACE_SCHEMA = (
    "province_state string, country string, latitude double, longitude double"
)

# Names of the four place columns in the input tables and the CSV feeds.
TABLE_PLACE_COLUMNS = ("province_state", "country_region", "lat", "lon")
CSV_PLACE_COLUMNS = ("Province/State", "Country/Region", "Lat", "Long")

# Placeholder for a null province, and corrections for misspelt country names.
UNKNOWN_PROVINCE = "Not defined"
COUNTRY_ALIASES = {" Azerbaijan": "Azerbaijan"}


def clean_province() -> Column:
    """Replace a null ``province_state`` with the placeholder. Empty strings are unchanged."""
    return nvl("province_state", lit(UNKNOWN_PROVINCE))


def clean_country() -> Column:
    """Map known ``country`` aliases to canonical names, with no other trimming or case changes."""
    cleaned = raw_country = col("country")
    for alias, canonical_name in COUNTRY_ALIASES.items():
        cleaned = when(raw_country == alias, canonical_name).otherwise(cleaned)
    return cleaned


def clean_places(df: DataFrame) -> DataFrame:
    """Clean the province and country names. This operation is idempotent."""
    return df.withColumns(
        {"province_state": clean_province(), "country": clean_country()}
    )


def is_complete_place() -> Column:
    """Check whether a cleaned place has a non-null country, latitude and longitude."""
    return expr(
        "country IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
    )


def normalise_name(column: str) -> Column:
    """Trim and lowercase a name so that comparisons ignore case and surrounding spaces."""
    return lower(trim(column))

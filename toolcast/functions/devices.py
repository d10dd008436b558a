"""Device models, tiers and software releases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from toolcast.functions.common import decode, regex_full_match

# Tier of each base model (1 is best). Order determines match priority when parsing a platform string.
MODEL_TIERS = {
    "ZEUS": 1,
    "VERUS": 1,
    "VERDICT": 1,
    "TRITON": 2,
    "MODIS": 2,
    "APOLLO": 3,
    "SOLUS": 3,
    "ETHOS": 4,
    "MICROSCAN": 4,
    "VANTAGE": 4,
    "P1000": 4,
}
# Platforms identified by item number, and the fallback model for unrecognised platforms.
PLATFORM_ITEMS = {"EEMS348": "ZEUS"}
DEFAULT_MODEL = "SOLUS"

# Releases that count as updates: spring (YY.2) and autumn (YY.4), 2015 to 2022.
KNOWN_RELEASES = tuple(
    f"{year}.{season}" for year in range(15, 23) for season in (2, 4)
)


def parse_base_model(platform: Column | str) -> Column:
    """Parse the base model from a free-text platform (case-insensitive), falling back to `DEFAULT_MODEL`."""
    platform_upper = F.upper(platform)
    model_matches = (
        F.when(platform_upper.contains(model), model) for model in MODEL_TIERS
    )
    return F.coalesce(
        *model_matches, decode(platform_upper, PLATFORM_ITEMS), F.lit(DEFAULT_MODEL)
    )


def model_tier(base_model: Column | str) -> Column:
    """Look up the tier of a base model."""
    return decode(base_model, MODEL_TIERS)


def release_code(bundle_number: Column | str) -> Column:
    """Extract the release code from a software bundle number, e.g. 18.4.1 -> 18.4."""
    return F.substring(bundle_number, 1, 4)


def is_regular_release(code: Column | str) -> Column:
    """Return whether a release code has the form YY.2 or YY.4."""
    return regex_full_match(code, r"[0-9]{2}\.[24]")


def release_name(code: Column | str) -> Column:
    """Format a release code with a four-digit year, e.g. 18.4 -> 2018.4."""
    return F.concat(F.lit("20"), code)


def is_plausible_update(code: Column | str, update_date: Column | str) -> Column:
    """Return whether the update date falls in the release year or the next; device clocks are often wrong."""
    release_year = F.substring(release_name(code), 1, 4).try_cast("int")
    return (F.year(update_date) - release_year).isin(0, 1)

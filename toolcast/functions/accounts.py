"""Customer account rules. These expressions reference columns of the `accounts` table by name."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from toolcast.functions.common import to_flag, null_as_false, regex_full_match

# Customer type codes and the position code for a shop owner.
SHOP_PARTY_TYPE = 3
TECHNICIAN_PARTY_TYPE = 4
OWNER_POSITION = 157

# Name substring and prefix that identify placeholder accounts.
CASH_KEYWORD = "CASH"
WALK_IN_PREFIX = "WALK"

# Valid age range, and sentinel values for technicians without a valid age and for non-technician accounts.
AGE_RANGE = (18, 100)
UNKNOWN_AGE = 0
NON_PERSON_AGE = -1


def is_real_customer(strict: bool = False) -> Column:
    """Return whether the account names identify a real customer rather than a cash or walk-in placeholder.

    Each name is checked against both patterns, and a null name fails both checks. By default at
    least one check must pass; with `strict`, all four must pass.
    """
    names = (F.upper("name1"), F.upper("name2"))
    checks = [
        null_as_false(~is_placeholder)
        for name in names
        for is_placeholder in (
            name.contains(CASH_KEYWORD),
            name.startswith(WALK_IN_PREFIX),
        )
    ]
    return reduce(operator.and_ if strict else operator.or_, checks)


def credited_account() -> Column:
    """Return the account a purchase is attributed to: the shop if the buyer owns one, otherwise the buyer."""
    is_owner = (F.col("custtypeid") == TECHNICIAN_PARTY_TYPE) & (
        F.col("positiontypeid") == OWNER_POSITION
    )
    return F.coalesce(F.when(is_owner, F.col("shopref")), F.col("clientguid"))


def shop_account() -> Column:
    """Return a shop's own account or a technician's shop account; null for other customer types."""
    customer_type = F.col("custtypeid")
    return F.when(customer_type == SHOP_PARTY_TYPE, F.col("clientguid")).when(
        customer_type == TECHNICIAN_PARTY_TYPE, F.col("shopref")
    )


def shop_owner_flag() -> Column:
    """Return 1 for a shop or shop owner, otherwise 0."""
    return to_flag(
        (F.col("custtypeid") == SHOP_PARTY_TYPE)
        | (F.col("positiontypeid") == OWNER_POSITION)
    )


def parse_birthdate_key(birthdate: Column | str) -> Column:
    """Parse a birthdate string into a yyyymmdd integer key; null if it cannot be parsed."""
    digits = F.replace(F.substring(birthdate, 1, 10), F.lit("-"))
    return F.when(regex_full_match(digits, "[0-9]+"), digits.try_cast("bigint"))


def age_at(as_of: Column | str, birthdate_key: Column) -> Column:
    """Return a technician's age in whole years at `as_of`, given a key from `parse_birthdate_key`."""
    as_of_key = (
        F.year(as_of).cast("bigint") * 10_000
        + F.month(as_of) * 100
        + F.dayofmonth(as_of)
    )
    age = F.floor((as_of_key - birthdate_key) / 10_000).cast("int")
    validated_age = F.when(age.between(*AGE_RANGE), age).otherwise(UNKNOWN_AGE)
    return F.when(
        F.col("custtypeid") == TECHNICIAN_PARTY_TYPE, validated_age
    ).otherwise(NON_PERSON_AGE)

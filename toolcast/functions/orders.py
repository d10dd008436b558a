"""Order system codes and business rules. Functions without arguments reference source columns by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order system codes: the completed status, the customer order type, line types and companies.
COMPLETED_STATUS = 10
CUSTOMER_ORDER_TYPE = 4
SALE = "SALE"
TRADE_IN = "TRADEIN"
LINE_TYPES = {1: SALE, 6: TRADE_IN}
COMPANY_COUNTRIES = {"100": "Canada", "130": "U.S.", "387": "U.K."}

# Item and price of a duplicate catalog listing that must be excluded from joins to orders.
DUPLICATE_LISTING_ITEM = "EEMS343H"
DUPLICATE_LISTING_PRICE = 1642

# Product families used for customer spend features.
SPEND_FAMILIES = ("TS", "PT", "HT", "ES", "DI")


def is_not_deleted() -> Column:
    """Return whether a source record is not soft-deleted; a null flag is treated as deleted."""
    return F.col("isdeleted") == 0


def is_completed_order() -> Column:
    """Return whether an order header is a completed, non-deleted customer order."""
    is_completed = F.col("orderstatus") == COMPLETED_STATUS
    return (
        is_not_deleted() & is_completed & (F.col("ordertypeid") == CUSTOMER_ORDER_TYPE)
    )


def is_billable_line() -> Column:
    """Return whether an order line is not deleted and has a positive quantity."""
    return is_not_deleted() & (F.col("quantity") > 0)


def is_valid_listing() -> Column:
    """Return whether a catalog row can be joined to orders, i.e. is not the known duplicate listing."""
    return (F.col("item") != DUPLICATE_LISTING_ITEM) | (
        F.col("curr_item_price") != DUPLICATE_LISTING_PRICE
    )


def product_codes(product_line: Column | str) -> list[Column]:
    """Split a catalog product line into its two-character `family`, `major` and `minor` codes."""
    names = ("family", "major", "minor")
    return [
        F.substring(product_line, 2 * position + 1, 2).alias(name)
        for position, name in enumerate(names)
    ]


def user_id(franchise: Column | str, account: Column | str) -> Column:
    """Build the user ID that identifies an account in the purchase export; null if either input is null."""
    return F.concat(franchise, F.lit("-"), account)

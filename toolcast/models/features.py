"""Point-in-time model features. Each uses only data available before the date it describes.

A feature is a named group of numeric terms, defined as SQL expressions so that they are saved with
the fitted pipeline. Null terms are filled with 0, so no rows are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from toolcast.functions.devices import MODEL_TIERS
from toolcast.operators.calendars import repartition_for_explode
from toolcast.operators.joins import lookup
from toolcast.periods import Calendar
from toolcast.plans.devices.releases import get_first_installations
from toolcast.plans.features.serials import with_update_features, build_update_timelines
from toolcast.plans.features.snapshots import (
    HORIZON_MONTHS,
    SNAPSHOT_KEY,
    build_device_months,
    expand_to_snapshots,
)
from toolcast.plans.features.spend import FAMILY_SPEND, with_family_spend
from toolcast.plans.features.technicians import TECHNICIAN_COUNTS, with_technicians
from toolcast.plans.ledger import shop_rows

Features = Mapping[str, Sequence[str]]

# Linear spline knots for device age, in days, because upgrade probability first rises and then falls with age.
AGE_KNOTS = (180, 365, 730, 1095, 1460, 2190)
DEVICE_INPUTS = ("gap_day", "tier", "earlier_devices")
UPDATE_INPUTS = ("update_count", "last_update_distance")
TOTAL_SPEND = " + ".join(FAMILY_SPEND)


def log_term(amount: str) -> str:
    """Return a SQL expression for `log1p` of an amount, clipping negative amounts to 0."""
    return f"log1p(greatest({amount}, 0))"


DEVICE_FEATURES: Features = {
    "device_age": [
        "gap_day / 365",
        *(f"greatest(gap_day - {knot}, 0) / 365" for knot in AGE_KNOTS),
    ],
    "device_tier": [f"tier = {tier}" for tier in sorted(set(MODEL_TIERS.values()))],
    "device_history": [log_term("earlier_devices")],
}
SPEND_FEATURES: Features = {
    **{name: [log_term(name)] for name in FAMILY_SPEND},
    "spend_total": [log_term(TOTAL_SPEND), f"{TOTAL_SPEND} > 0"],
}
SHOP_FEATURES: Features = {
    "shop_technicians": [log_term(name) for name in TECHNICIAN_COUNTS]
}
UPDATE_FEATURES: Features = {
    "software_updates": [
        log_term("update_count"),
        "update_count > 0",
        "least(last_update_distance, 1095) / 365",
    ]
}

PURCHASE_FEATURES: Features = {**DEVICE_FEATURES, **SPEND_FEATURES}
ALL_FEATURES: Features = {**PURCHASE_FEATURES, **SHOP_FEATURES, **UPDATE_FEATURES}
TIER_FEATURES: Features = {
    "device_tier": DEVICE_FEATURES["device_tier"],
    "usual_tier": ["usual_tier"],
    "spend_total": SPEND_FEATURES["spend_total"],
}

# Tree models learn non-linear effects directly, so they need no splines or scaling.
TREE_FEATURES: Features = {
    **{name: [name] for name in (*DEVICE_INPUTS, *FAMILY_SPEND)},
    "spend_total": [TOTAL_SPEND],
}


def get_term_columns(features: Features) -> dict[str, list[str]]:
    """Map each feature to the term columns that `build_feature_stages` produces for it."""
    return {
        name: [f"term_{name}_{index}" for index in range(len(terms))]
        for name, terms in features.items()
    }


def build_feature_stages(features: Features) -> list[Transformer]:
    """Build the pipeline stages that add the term columns and the `features` vector."""
    term_columns = [
        name for group in get_term_columns(features).values() for name in group
    ]
    terms = [term for group in features.values() for term in group]
    select_list = ", ".join(
        f"coalesce(double({term}), 0) AS {name}"
        for name, term in zip(term_columns, terms, strict=True)
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=term_columns, outputCol="features"),
    ]


def build_purchase_inputs(ledger: DataFrame, calendar: Calendar) -> DataFrame:
    """Build labelled snapshots with the input columns for `PURCHASE_FEATURES`."""
    return _with_spend(
        expand_to_snapshots(build_device_months(ledger, ["tier"]), calendar), ledger
    )


def build_all_inputs(
    ledger: DataFrame, status_records: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build labelled snapshots with the input columns for `ALL_FEATURES`.

    Update features describe the current device. Updates are joined to the small device-month table
    rather than the full snapshot panel.
    """
    device_months = build_device_months(
        ledger, ["tier", "shoppartyid", "serialnumber_adj"]
    )
    timelines = build_update_timelines(get_first_installations(status_records))
    device_months = lookup(
        device_months.withColumnRenamed("serialnumber_adj", "serialnumber"),
        timelines,
        ["serialnumber"],
    )
    snapshots = with_update_features(
        expand_to_snapshots(
            repartition_for_explode(device_months, ["partyid"]), calendar
        )
    )
    inputs = _with_spend(snapshots, ledger, ["shoppartyid", *UPDATE_INPUTS])
    return with_technicians(inputs, shop_rows(ledger), calendar, keep_idle=True)


def _with_spend(
    snapshots: DataFrame, ledger: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    inputs = snapshots.select(
        *SNAPSHOT_KEY, *DEVICE_INPUTS, *extra_columns, "next_purchase", *HORIZON_MONTHS
    )
    return with_family_spend(inputs, shop_rows(ledger))

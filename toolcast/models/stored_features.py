"""Upgrade model trained on the three stored monthly feature tables, including the full product-line matrix."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.common import MONEY_TOTAL_TYPE
from toolcast.models.features import DEVICE_FEATURES, SHOP_FEATURES, Features, log_term
from toolcast.models.fitting import ModelStore, fit
from toolcast.models.propensity import compute_holdout_metrics
from toolcast.models.splits import split_train_test
from toolcast.operators.tiles import TILE, copartition_by_id
from toolcast.operators.wide import column_name
from toolcast.periods import DEFAULT_RUN_DATE, Calendar, month_start
from toolcast.plans.features.labels import is_horizon_closed, update_matured_labels
from toolcast.plans.features.monthly import MonthlyTables
from toolcast.plans.features.snapshots import SNAPSHOT_KEY
from toolcast.plans.features.technicians import TECHNICIAN_COUNTS
from toolcast.plans.ledger import read_ledger
from toolcast.sources.scratch import materialise
from toolcast.sources.tables import Warehouse

logger = logging.getLogger(__name__)

MATRIX_MODEL = "upgrade_from_feature_tables"
TEST_MONTHS = 12


def build_matrix_features(product_lines: Sequence[str]) -> Features:
    """Build the feature definitions for the output of `join_feature_tables`, with one term per product line."""
    return {
        "device_age": DEVICE_FEATURES["device_age"],
        "device_tier": DEVICE_FEATURES["device_tier"],
        "device_history": [log_term("di_purchased")],
        "product_lines": [log_term(f"`{column_name(line)}`") for line in product_lines],
        "spend_total": [log_term("spend_total"), "spend_total > 0"],
        **SHOP_FEATURES,
    }


def join_feature_tables(tables: MonthlyTables) -> DataFrame:
    """Join each training row to its product-line spend (as doubles) and technician counts, and add both totals.

    The date is a join key alongside `idx` so that date filters prune all three tables. The joins run in tasks of
    bounded size and build their hash tables from the narrow side, so wide rows are neither sorted nor buffered.
    """
    spend_cols = [f"`{column_name(line)}`" for line in tables.spend.product_lines()]
    zero_expr = f"CAST(0 AS {MONEY_TOTAL_TYPE})"
    amounts_expr = f"array_compact(array({', '.join([zero_expr, *spend_cols])}))"
    total_expr = f"aggregate({amounts_expr}, {zero_expr}, (total, cell) -> CAST(total + cell AS {MONEY_TOTAL_TYPE})) AS spend_total"
    join_keys = ["idx", "date_predict"]
    cast_exprs = (f"double({name}) AS {name}" for name in spend_cols)
    spend_df = tables.spend.table.read(sparse=True).selectExpr(
        *join_keys, total_expr, *cast_exprs
    )
    technicians_df = tables.technicians.read().select(*join_keys, *TECHNICIAN_COUNTS)
    train_df = tables.training.read().select(
        *join_keys, "partyid", "gap_day", "tier", "di_purchased", "label3"
    )
    train_df, technicians_df, spend_df = copartition_by_id(
        [train_df, technicians_df, spend_df], "idx"
    )
    with_technicians_df = train_df.join(
        technicians_df.hint("shuffle_hash"), [*join_keys, TILE], "left"
    )
    joined_df = (
        with_technicians_df.hint("shuffle_hash")
        .join(spend_df, [*join_keys, TILE], "left")
        .drop(TILE)
    )
    return joined_df.withColumns(
        {
            "spend_total": F.coalesce("spend_total", F.expr(zero_expr)),
            "tech_total": F.coalesce(sum(map(F.col, TECHNICIAN_COUNTS)), F.lit(0)),
        }
    )


def feature_tables_upgrade_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Train and save the twelve-month upgrade model on the stored feature tables, and score the later months.

    Inconsistent tables fail validation, and matured labels are updated before training. The last twelve
    labelled months form the test set; subsequent months are also scored, with a null label.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = MonthlyTables(warehouse)
    tables.validate()
    update_matured_labels(
        tables.training, read_ledger(spark, data_dir, warehouse_dir), run_date
    )

    inputs_df = join_feature_tables(tables)
    last_labelled_month = Calendar.labelled(run_date).last
    train_df, _ = split_train_test(inputs_df, last_labelled_month, TEST_MONTHS)
    features = build_matrix_features(tables.spend.product_lines())
    # A customer's monthly snapshots are highly correlated, so hundreds of sparse features need strong regularisation.
    classifier = LogisticRegression(
        labelCol="label3", family="binomial", regParam=0.02, tol=1e-4
    )
    model = fit(train_df, features, classifier, partitioned=True)

    predictions_df = model.transform(
        inputs_df.filter(
            F.col("date_predict") > month_start(last_labelled_month, -TEST_MONTHS)
        )
    )
    label = F.when(is_horizon_closed("label3", run_date), F.col("label3")).alias(
        "label3"
    )
    score = vector_to_array("probability")[1].alias("score")
    scored_df = materialise(
        predictions_df.select(
            *SNAPSHOT_KEY, "idx", "spend_total", "tech_total", label, score
        ),
        "scores",
    )
    train_labels_df, _ = split_train_test(
        tables.training.read(), last_labelled_month, TEST_MONTHS
    )
    metrics = compute_holdout_metrics(
        scored_df.dropna(subset=["label3"]), train_labels_df
    )
    logger.info(
        "Upgrade model from the stored tables, on the held-out months: %s", metrics
    )
    ModelStore(warehouse, MATRIX_MODEL).save(model, features, metrics)
    return scored_df

"""Wide tables of monetary amounts, with one column per label in the data.

These tables are sparse, so amounts are kept in a label-to-amount map, the `cells` column, during
joins and shuffles and are only pivoted on write. Empty cells are stored as nulls, which take
almost no space, and are read as 0.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcast.functions.common import MONEY_TOTAL_TYPE

# Whole-stage codegen for wide rows produces methods too large to JIT-compile, which the JVM would interpret.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def column_name(label: str) -> str:
    """Return the column name for a label, percent-encoding everything except A-Z, 0-9 and `_`.

    Spark column names are case-insensitive, so labels that differ only in case would otherwise collide.
    """
    return re.sub(
        r"[^A-Z0-9_]",
        lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()),
        label,
    )


def get_label_columns(wide_df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the sorted labels decoded from a wide table's non-key column names."""
    return sorted(unquote(name) for name in wide_df.columns if name not in keys)


def collect_labels(df: DataFrame) -> list[str]:
    """Collect the sorted distinct labels in `cells`, raising if there are more than `spark.sql.pivotMaxValues`."""
    max_labels = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    label_rows = (
        df.select(F.explode(F.map_keys("cells")))
        .distinct()
        .limit(max_labels + 1)
        .collect()
    )
    if len(label_rows) > max_labels:
        raise ValueError(
            f"More than {max_labels} columns are needed; check the labels or raise spark.sql.pivotMaxValues"
        )
    return sorted(label for (label,) in label_rows)


def to_wide(df: DataFrame, keys: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Keep the keys and pivot `cells` into one `MONEY_TOTAL_TYPE` column per label, null where absent."""
    cells = F.col("cells")
    cast_df = df.withColumn("cells", cells.cast(f"map<string, {MONEY_TOTAL_TYPE}>"))
    return cast_df.select(
        *keys, *(cells[label].alias(column_name(label)) for label in labels)
    )


def fill_wide(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort the label columns and fill nulls with 0, including in rows written before a column was added."""
    label_cols = [column_name(label) for label in get_label_columns(wide_df, keys)]
    return wide_df.selectExpr(
        *keys, *(f"coalesce(`{name}`, 0) AS `{name}`" for name in label_cols)
    )


def to_long(
    wide_df: DataFrame, keys: Sequence[str], label_col: str, amount_col: str
) -> DataFrame:
    """Unpivot to one row per non-zero cell, with the keys, `label_col` and `amount_col`."""
    labels = get_label_columns(wide_df, keys)
    amounts_sql = ", ".join(f"`{column_name(label)}`" for label in labels) or "0"
    cells = wide_df.selectExpr(
        *keys, f"posexplode(array({amounts_sql})) AS (_position, _amount)"
    ).filter("_amount != 0")
    label_array = F.lit(labels).cast("array<string>")
    return cells.select(
        *keys,
        label_array[F.col("_position")].alias(label_col),
        F.col("_amount").cast(MONEY_TOTAL_TYPE).alias(amount_col),
    )

"""Fuzzy matching to suggest corrections for mistyped serial numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.common import regex_full_match
from toolcast.functions.serials import (
    SERIAL_CHARACTER,
    SERIAL_LENGTH,
    normalise_serial_text,
)
from toolcast.operators.joins import lookup, flag_matching_keys, hint_shuffle_join
from toolcast.plans.devices.releases import read_status_log
from toolcast.plans.ledger import read_ledger
from toolcast.sources.inputs import read_input

_WILDCARD = "?"
_SERIAL_LIKE = f"{SERIAL_CHARACTER}{{{SERIAL_LENGTH - 1},{SERIAL_LENGTH + 1}}}"


def match_nearest_serials(
    input_serials: DataFrame, known_serials: DataFrame
) -> DataFrame:
    """Match each `typed_serial` of 11 to 13 serial characters to known `serialnumber`s within edit distance 1.

    Both sides are expanded into single-wildcard patterns and equi-joined on the pattern.
    At most 36 known serials can share a pattern, which bounds the join fan-out, and every
    position is covered, so no match is missed.
    """
    known_serials = known_serials.select("serialnumber").dropna().distinct()
    known_patterns = F.array_append(
        _edit_variants("serialnumber", SERIAL_LENGTH, _WILDCARD, 1),
        F.col("serialnumber"),
    )

    length = F.length("typed_serial")
    input_patterns = (
        F.when(F.col("is_known"), F.array("typed_serial"))
        .when(
            length == SERIAL_LENGTH - 1,
            _edit_variants("typed_serial", SERIAL_LENGTH, _WILDCARD, 0),
        )
        .when(
            length == SERIAL_LENGTH,
            _edit_variants("typed_serial", SERIAL_LENGTH, _WILDCARD, 1),
        )
        .when(
            length == SERIAL_LENGTH + 1,
            _edit_variants("typed_serial", SERIAL_LENGTH + 1, "", 1),
        )
    )
    input_serials = input_serials.filter(
        regex_full_match("typed_serial", _SERIAL_LIKE)
    ).distinct()
    input_serials = flag_matching_keys(
        input_serials, known_serials.toDF("typed_serial"), ["typed_serial"], "is_known"
    )
    pattern_index = hint_shuffle_join(
        known_serials.withColumn("pattern", F.explode(known_patterns))
    )
    matches = input_serials.withColumn("pattern", F.explode_outer(input_patterns)).join(
        pattern_index, "pattern", "left"
    )

    match_summary = matches.groupBy("typed_serial", "is_known").agg(
        F.count_distinct("serialnumber").alias("candidates"),
        F.min("serialnumber").alias("candidate"),
    )
    return match_summary.select(
        "typed_serial",
        F.when(F.col("is_known"), 0).when(F.col("candidates") > 0, 1).alias("distance"),
        "candidates",
        F.when(F.col("candidates") == 1, F.col("candidate")).alias(
            "serialnumber_guess"
        ),
    )


def serial_typo_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order line serial to its unique nearest status log serial within edit distance 1, if any."""
    input_serials = read_input(spark, data_dir, "order_lines").select(
        normalise_serial_text("serialnumber").alias("typed_serial")
    )
    return match_nearest_serials(input_serials, read_status_log(spark, data_dir))


def serial_guess_proposals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Suggest corrections for ledger rows whose serial is unknown but one edit from exactly one logged serial.

    The result matches the `serial_guesses` schema, so it can be used as that input after review.
    """
    ledger = read_ledger(spark, data_dir, warehouse_dir)
    ledger_serials = ledger.select(
        "idx", F.col("serialnumber_adj").alias("typed_serial")
    )
    matches = match_nearest_serials(
        ledger_serials.select("typed_serial"), read_status_log(spark, data_dir)
    )
    corrections = matches.filter((F.col("distance") == 1) & (F.col("candidates") == 1))
    return lookup(ledger_serials, corrections, ["typed_serial"], "inner").select(
        "idx", "serialnumber_guess"
    )


def _edit_variants(
    text_col: str, num_positions: int, replacement: str, replace_length: int
) -> Column:
    """Return one variant of the text per position, with `replace_length` characters replaced by `replacement`."""
    return F.array(
        *(
            F.overlay(text_col, F.lit(replacement), pos, replace_length)
            for pos in range(1, num_positions + 1)
        )
    )

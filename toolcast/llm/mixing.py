"""Mix sources to target weights by upsampling or downsampling their documents.

The sampling rates stay in a DataFrame with one row per source, so high-cardinality sources such as web
domains are supported. As long as Spark can broadcast that DataFrame, the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcast.llm.corpus import stored, word_count
from toolcast.operators.ordered import rows_before, scan, sum_before


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the target source mix.

    `weights` maps sources to weights; unlisted sources are excluded. If it is a sequence, weights are
    assigned round-robin to the sources in code point order, nulls last. The total word budget is
    `budget` times the corpus word count, allocated by weight. Each source is capped at `max_rate`
    times its own word count, and any excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget: float = 1.0
    max_rate: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_rate) < 0:
            raise ValueError(
                "A mix needs weights, and none of its numbers may be negative"
            )


DEFAULT_MIX_CONFIG = MixConfig()


def mix_sources(docs: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG) -> DataFrame:
    """Replicate rows according to `sample_copy_counts`, preserving the id and all other columns regardless of name."""
    sampled = sample_copy_counts(docs, config)
    return sampled.select(
        "doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("doc.*")


def sample_copy_counts(
    docs: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Return each row as a `doc` struct with its word count (`size`), source sampling statistics and `copies`.

    The copy count is the integer part of the source's rate, plus one with probability equal to the
    fractional part. Sampling hashes the seed, id and text, so it is deterministic across reruns and task
    retries. Duplicate rows are counted separately and get the same copy count. Null or empty texts have
    size 0 and are sampled normally, as are rows with a null id. A null source is treated as a separate
    source. Empty input returns no rows.
    """
    sized = docs.select(
        F.struct("*").alias("doc"), word_count(F.col("text")).alias("size")
    )
    with_rates = sized.join(
        compute_source_rates(docs, config),
        F.col("doc.source").eqNullSafe(F.col("source")),
        "left",
    )
    uniform = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(config.seed), "doc.doc_id", "doc.text"), 11
        )
        / 2.0**53
    )
    base_copies = F.floor("rate")
    copies = base_copies + (uniform < F.col("rate") - base_copies).cast("long")
    return with_rates.select(
        "doc", "size", "source_size", "target", "rate", copies.alias("copies")
    )


def compute_source_rates(
    docs: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Compute the word count (`source_size`), `weight`, `target` word count and sampling `rate` per `source`.

    A source with no words has a target and rate of 0.
    """
    sizes = stored(
        docs.groupBy("source").agg(
            F.sum(word_count(F.col("text"))).alias("source_size")
        ),
        "sources",
    )
    sources = _with_weight(sizes, config.weights).withColumn(
        "limit", F.col("source_size") * float(config.max_rate)
    )
    target = F.least(
        "limit", F.col("weight") * _solve_words_per_weight(sources, config.budget)
    )
    rate = F.least(
        F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0)),
        F.lit(float(config.max_rate)),
    )
    return stored(
        sources.withColumns({"target": target, "rate": rate}).drop("limit"), "rates"
    )


def _with_weight(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    with_null_flag = sources.withColumn("unnamed", F.col("source").isNull())
    numbered = scan(with_null_flag, [], ["unnamed", "source"], number=rows_before())
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return numbered.select(
        *sources.columns,
        weight_array[(F.col("number") % len(weights)).cast("int")].alias("weight"),
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the target word count per unit of weight for sources that stay below their limits.

    This is water-filling: sources saturate in order of limit / weight. Capping a prefix of the sources
    raises the allocation for the rest only while the capped sources would exceed their limits, so the
    maximum level over all prefixes is the one at which redistribution converges.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_words or not total_weight:
        return 0.0
    weighted = sources.filter(F.col("weight") > 0).withColumn(
        "full_at", F.col("limit") / F.col("weight")
    )
    prefix_sums = scan(
        weighted,
        [],
        ["full_at", "source"],
        taken=sum_before(F.col("limit")),
        settled=sum_before(F.col("weight")),
    )
    return prefix_sums.agg(
        F.max(
            F.try_divide(
                budget * total_words - F.col("taken"), total_weight - F.col("settled")
            )
        )
    ).first()[0]

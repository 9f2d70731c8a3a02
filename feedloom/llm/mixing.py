"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source and converted to a sampling rate. Each document is emitted floor(rate) times, plus once
more if its hash falls below the fractional part of the rate. No text is shuffled and no random state is kept, so
reruns and task retries are deterministic. Sources are never collected to the driver, so their cardinality can be very
high, e.g. one per web host.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.documents import text_or_empty
from feedloom.operators.joins import join_lookup
from feedloom.operators.ordering import (
    with_row_number,
    running_sum,
    with_running_aggregates,
)
from feedloom.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_SEED_TRIALS = 32

# Takes a DataFrame with one row per `source` and adds a `weight` column.
WeightFunction = Callable[[DataFrame], DataFrame]


class MixPlan(NamedTuple):
    """`sources` holds `source_size`, `target` and `rate` per source; `documents` adds `size` and `copies` per row."""

    sources: DataFrame
    documents: DataFrame


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_keys = [F.col("source").isNull(), "source"]
        numbered = with_row_number(
            sources.withColumn("mix", F.lit(0)), ["mix"], sort_keys, "place"
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("place") - 1) % len(weights),
        )
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float,
    max_repeats: int,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Compute each row's copy count for a mix of `budget` times the total size of `docs`.

    The budget is allocated to sources by weight. Each target is capped at `max_repeats` times the source's size, and
    the excess is redistributed; if every source is capped, the mix falls short of the budget. `size` defaults to the
    word count but can be any column, such as token counts. A null source is treated as a regular source, a null size
    as 0, and a source of size 0 gets rate 0. Rows with the same id and text get the same number of copies.

    A few long documents can push a small source far from its target, so each source tries `NUM_SEED_TRIALS` hash
    seeds and uses the one whose sampled size is closest.
    """
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            "the budget can't be negative, and documents must be allowed once"
        )
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if size is None
        else F.coalesce(size, F.lit(0))
    )
    doc_sizes = materialize(
        docs.select("doc_id", size.cast("bigint").alias("size"), *_sampling_keys()),
        "sizes",
    )
    source_sizes = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "key.source")
    )
    sources = materialize(
        _with_best_seeds(
            _with_sampling_rates(weight_fn(source_sizes), budget, max_repeats),
            doc_sizes,
            seed,
        ),
        "rates",
    )
    documents = _with_copy_counts(doc_sizes, sources)
    return MixPlan(
        sources,
        documents.select(
            "doc_id", "source", "size", "source_size", "target", "rate", "copies"
        ),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Emit each row of `docs` the number of times specified by `plan`, preserving all columns."""
    with_counts = _with_copy_counts(
        docs.select(F.struct("*").alias("row"), *_sampling_keys()), plan.sources
    )
    return with_counts.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _sampling_keys() -> list[Column]:
    """Return a null-safe join key for the source and the row hash used for deterministic sampling."""
    return [
        F.struct("source").alias("key"),
        F.xxhash64("doc_id", text_or_empty()).alias("row_hash"),
    ]


def _sample_copy_count(seed: Column) -> Column:
    uniform = F.shiftrightunsigned(F.xxhash64("row_hash", seed), 11) / 2.0**53
    return F.floor("rate") + (uniform < F.col("rate") - F.floor("rate")).cast("int")


def _with_copy_counts(df: DataFrame, sources: DataFrame) -> DataFrame:
    return join_lookup(df, sources, ["key"]).withColumn(
        "copies", _sample_copy_count(F.col("seed"))
    )


def _with_sampling_rates(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute targets and sampling rates by water-filling: each source's target is `min(level * weight, cap)`.

    Sources reach their caps in order of cap / weight. Treating any prefix of that order as capped and splitting the
    remaining budget among the rest gives a lower bound on the true level, which is exact for the correct prefix.
    """
    cap = F.col("source_size") * float(max_repeats)
    weight = F.greatest("weight", F.lit(0.0))
    sources = with_running_aggregates(
        sources.withColumn("in_mix", weight > 0),
        ["in_mix"],
        [F.try_divide(cap, weight), "key"],
        full_size=running_sum(cap),
        full_weight=running_sum(weight),
    )
    total_size, total_weight = (
        sources.agg(F.sum("source_size"), F.sum(weight)).fillna(0).first()
    )
    level = F.try_divide(
        budget * total_size - F.col("full_size"), total_weight - F.col("full_weight")
    )
    target = F.least(
        cap, weight * (sources.filter("in_mix").agg(F.max(level)).first()[0] or 0.0)
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return materialize(
        sources.select(
            "key", "source", "source_size", target.alias("target"), rate.alias("rate")
        )
    )


def _with_best_seeds(sources: DataFrame, doc_sizes: DataFrame, seed: int) -> DataFrame:
    candidate_seeds = F.explode(
        F.sequence(
            F.lit(seed * NUM_SEED_TRIALS), F.lit((seed + 1) * NUM_SEED_TRIALS - 1)
        )
    )
    trials = join_lookup(doc_sizes, sources, ["key"]).withColumn(
        "seed", candidate_seeds
    )
    sampled_sizes = trials.groupBy(*sources.columns, "seed").agg(
        F.sum(F.col("size") * _sample_copy_count(F.col("seed"))).alias("taken")
    )
    best_seed = F.min(F.struct(F.abs(F.col("taken") - F.col("target")), "seed"))["seed"]
    return sampled_sizes.groupBy(*sources.columns).agg(best_seed.alias("seed"))

"""Mixing sources to target weights by balanced sampling.

A source whose target is 1.3 times its size gives each document once, and again with probability
0.3. Independent draws would miss the target by chance, badly so where a few documents are long.
The cube method draws so that the source's words and documents both come out as expected.

Flights run in batches of bounded size, however large a source is. The few documents that each
leaves undecided are pooled and fly again, until a source has one batch left, which lands.
A landing can't make up for a document with over a fiftieth of its source's words and four times
the average, so those few are decided beforehand.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from threadtally.llm.batches import as_numpy
from threadtally.llm.cube import (
    sample_oversized_units,
    run_flight_phase,
    run_landing_phase,
)
from threadtally.llm.documents import join_decisions, document_key, temp_column_name
from threadtally.llm.text_measures import word_count
from threadtally.operators.ranking import with_preceding_aggregates
from threadtally.operators.reuse import materialize

BATCH_SIZE = 2_000
LANDING_SIZE = 10

SamplingStep = Callable[[pa.Table, np.random.Generator], np.ndarray]


def document_sizes(docs: DataFrame) -> DataFrame:
    """Each row's ``key``, ``doc_id``, ``source`` and ``size`` in words; 0 for a null text."""
    size = word_count(col("text")).alias("size")
    return materialize(
        docs.select(_sampling_unit_key().alias("key"), "doc_id", "source", size)
    )


def source_sizes(sizes: DataFrame) -> DataFrame:
    """The ``source_size`` in words and the ``source_rows`` of each source. Null is a source too."""
    totals = F.sum("size").alias("source_size"), count("*").alias("source_rows")
    return materialize(sizes.groupBy("source").agg(*totals))


def source_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add a ``target`` in words to the rows of ``source_sizes``, which must be given a ``weight``.

    The sources divide ``share`` times all their words by weight. None gets more than
    ``max_repeats`` times its size; the others share the excess by weight, as far as they can.
    A source whose weight is null or not positive gets nothing.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    limit = col("source_size") * float(max_repeats)
    words, all_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()

    # Sources fill up in order of limit per weight. Supposing that the first few are full gives the
    # words per weight of the others; no supposition gives too many, and the right one the most.
    before = {"limit_before": (F.sum, limit), "weight_before": (F.sum, weight)}
    filling = with_preceding_aggregates(
        sources.filter(weight > 0), [], [limit / weight, "source"], before
    )
    words_left = share * (words or 0) - coalesce("limit_before", lit(0.0))
    weight_left = greatest(
        (all_weight or 0) - coalesce("weight_before", lit(0.0)), weight
    )
    (level,) = filling.agg(F.max(words_left / weight_left)).first()
    return sources.withColumn("target", least(limit, weight * (level or 0.0)))


def plan_mix(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """One row per ``key``: its ``copies``, and the ``source_size`` and ``target`` of its source.

    The copies are the source's rate of target to size, rounded down or up. Rows that agree in id,
    text and source share a key and a decision, and all count towards the target. A source without
    words gives nothing. The plan depends on the rows and the seed, not on their order or layout.
    """
    if batch_size < 4 * LANDING_SIZE:
        raise ValueError(f"Batches must hold at least {4 * LANDING_SIZE} documents")
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    strata = targets.select(
        col("source").alias("stratum"),
        "source_size",
        "source_rows",
        "target",
        floor(rate).alias("certain"),
        (rate - floor(rate)).alias("chance"),
        ceil(col("source_rows") / batch_size).alias("batches"),
    )
    units = sizes.groupBy("key", "source", "size").agg(count("*").alias("n_rows"))
    decided, units = _sample_oversized_documents(
        materialize(_with_stratum(units, strata)), seed
    )

    pooled = batch_size // LANDING_SIZE
    (most_batches,) = strata.agg(F.max("batches")).first()
    is_open = expr("chance > 0 AND chance < 1")
    while most_batches:
        flown = _apply_step_in_batches(units, _fly, seed)
        decided = decided.union(flown.filter(~is_open))
        units = flown.filter(is_open).withColumn(
            "batches", ceil(col("batches") / pooled)
        )
        most_batches = math.ceil(most_batches / pooled) if most_batches > 1 else 0
    copies = col("certain") + col("chance").cast("bigint")
    return decided.select("key", copies.alias("copies"), "source_size", "target")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row as often as the plan says. ``copy`` numbers them from 1, and replaces a namesake."""
    name = temp_column_name()
    planned = join_decisions(
        docs, plan.select("key", col("copies").alias(name)), _sampling_unit_key()
    )
    numbers = explode(sequence(lit(1), col(name)))
    return planned.filter(col(name) > 0).withColumn("copy", numbers).drop(name)


def _sampling_unit_key() -> Column:
    return document_key().withField(
        "content", xxhash64("text", isnull("source"), "source")
    )


def _sample_oversized_documents(
    units: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """The outsized documents, decided, and the others at the rate that makes up for them."""
    words = col("n_rows") * col("size")
    is_outsized = words * least(col("source_rows") / 4, lit(50)) > col("source_size")
    drawn = _apply_step_in_batches(
        units.filter(is_outsized).withColumn("batches", lit(1)), _draw, seed
    )
    totals = drawn.groupBy(col("source").alias("stratum")).agg(
        F.sum(words).alias("gone"), F.sum(words * col("chance")).alias("taken")
    )
    needed = expr(
        "nvl(try_divide(chance * source_size - taken, source_size - gone), chance)"
    )
    others = _with_stratum(units.filter(~is_outsized), totals, "left")
    others = others.withColumn("chance", least(greatest(needed, lit(0.0)), lit(1.0)))
    return drawn, others.select(units.columns)


def _with_stratum(units: DataFrame, strata: DataFrame, how: str = "inner") -> DataFrame:
    return units.join(strata, col("source").eqNullSafe(col("stratum")), how).drop(
        "stratum"
    )


def _apply_step_in_batches(
    units: DataFrame, step: SamplingStep, seed: int
) -> DataFrame:
    """Deal each source's documents into its ``batches``, and let a step move their chances."""

    def run(batch: pa.Table) -> pa.Table:
        # Long documents meet each other first, so that mostly short ones are left for the landing.
        ids, contents = map(as_numpy, batch["key"].flatten())
        batch = batch.take(
            np.lexsort((contents, ids, -_balancing_variables(batch)[:, 1]))
        )
        chances = step(batch, np.random.default_rng(batch["seed"][0].as_py() % 2**64))
        place = batch.schema.get_field_index("chance")
        batch = batch.set_column(place, batch.field(place), pa.array(chances))
        return batch.drop_columns(["batch", "seed"])

    number = pmod(xxhash64("key", lit(seed)), col("batches"))
    batch_seed = xxhash64("source", "batches", number, lit(seed), lit(step.__name__))
    batched = units.withColumns({"batch": number, "seed": batch_seed})
    return materialize(
        batched.groupBy("source", "batch").applyInArrow(run, units.schema)
    )


def _draw(batch: pa.Table, random: np.random.Generator) -> np.ndarray:
    chance = batch["chance"][0].as_py()
    all_words = batch["source_size"][0].as_py()
    return sample_oversized_units(
        _balancing_variables(batch)[:, 1], chance, all_words, random
    )


def _fly(batch: pa.Table, random: np.random.Generator) -> np.ndarray:
    chances = run_flight_phase(
        as_numpy(batch["chance"]), _balancing_variables(batch), LANDING_SIZE, random
    )
    return (
        run_landing_phase(chances, _balancing_variables(batch))
        if batch["batches"][0].as_py() == 1
        else chances
    )


def _balancing_variables(batch: pa.Table) -> np.ndarray:
    """Each document's rows and words."""
    rows = as_numpy(batch["n_rows"]).astype(float)
    return np.column_stack([rows, rows * as_numpy(batch["size"])])

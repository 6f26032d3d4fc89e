"""Sweep-line join of keys to all matching prefixes in a table of any size, in Spark SQL.

In sorted order, the keys that start with a prefix form an interval, and any two such intervals are
either nested or disjoint. The sweep pushes a prefix at the start of its interval and pops it at the
end, so the stack at each key holds exactly that key's prefixes. Nested prefixes differ in length,
so the stack can be stored as a bitset of lengths: a push adds the length's bit and a pop subtracts
it. The sweep then reduces to a running sum, computed in equal-sized slices regardless of key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    concat,
    explode,
    getbit,
    inline,
    left,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from threadtally.operators.ranking import with_preceding_aggregates

# Small enough that no partial sum can overflow, regardless of summation order.
_BITS_PER_WORD = 30
_UTF8_UPPER_BOUND = b"\xff"


def join_on_prefix(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each row to every distinct ``prefix`` that its ``key`` starts with.

    Nulls never match. Only the distinct prefix lengths are collected to the driver.
    """
    prefixes = (
        prefixes.select("prefix", F.length("prefix").alias("length"))
        .dropna()
        .distinct()
    )
    (distinct_lengths,) = prefixes.agg(sort_array(collect_set("length"))).first()
    lengths = lit(distinct_lengths).cast("array<int>")
    word_indices = range(len(distinct_lengths) // _BITS_PER_WORD + 1)

    lower_bound = col("prefix").cast("binary")
    push = struct(lower_bound.alias("_at"), lit(1).alias("sign"))
    pop = struct(
        concat(lower_bound, lit(_UTF8_UPPER_BOUND)).alias("_at"), lit(-1).alias("sign")
    )
    rank = (array_position(lengths, col("length")) - 1).cast("int").alias("rank")
    delta_sql = f"sign * shiftleft(1L, rank % {_BITS_PER_WORD})"
    bounds = prefixes.select(rank, inline(array(push, pop))).selectExpr(
        "_at",
        *(
            f"IF(rank DIV {_BITS_PER_WORD} = {n}, {delta_sql}, 0) AS _change{n}"
            for n in word_indices
        ),
    )
    probes = df.filter("key IS NOT NULL").withColumns(
        {"_at": col("key").cast("binary"), "_probe": xxhash64(*df.columns)}
    )

    # Interval bounds have a null _probe, so they sort before keys with the same value.
    running_sums = with_preceding_aggregates(
        probes.unionByName(bounds, allowMissingColumns=True),
        [],
        ["_at", "_probe"],
        {f"_stack{n}": (F.sum, f"_change{n}") for n in word_indices},
    )
    bitset = array(*(f"_stack{n}" for n in word_indices))
    active_lengths = F.filter(
        lengths,
        lambda _, i: getbit(
            bitset[(i / _BITS_PER_WORD).cast("int")], i % _BITS_PER_WORD
        )
        == 1,
    )
    matched_prefix = explode(
        transform(active_lengths, lambda length: left("key", length))
    )
    return running_sums.filter("_probe IS NOT NULL").select(
        *df.columns, matched_prefix.alias("prefix")
    )

"""Bin-pack document pieces into fixed-size sequences with the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so layouts are planned from the length histogram, whose
size depends only on the capacity. Spark then ranks the pieces within each length and joins each
rank to its slot. Packing is global across the corpus, regardless of how it is partitioned.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterspark.sources.storage import materialize
from meterspark.sources.summaries import create_summary_df

SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "copies",
)


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece, based on its ``length`` column.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row gets its own
    position, including duplicate rows. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``.
    """
    spark = pieces_df.sparkSession
    num_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialize so that shard assignments stay stable across task retries.
    sharded_df = materialize(
        pieces_df.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            col("length").cast("long"),
            pmod(xxhash64(monotonically_increasing_id()), lit(num_shards)).alias(
                "shard"
            ),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(sharded_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    schema = StructType.fromDDL(", ".join(f"{name} long" for name in SLOT_COLUMNS))
    slots_df = create_summary_df(spark, list(_plan_slots(histogram, capacity)), schema)

    index_in_slot = col("rank") - col("first_rank")
    joined_df = _rank_within_length(sharded_df).join(broadcast(slots_df), "length")
    return joined_df.filter(
        (index_in_slot >= 0) & (col("rank") < col("end_rank"))
    ).select(
        "row.*",
        (col("first_sequence") + call_function("div", index_in_slot, "copies")).alias(
            "sequence_id"
        ),
        (col("first_offset") + index_in_slot % col("copies") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with piece offsets."""
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "piece", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_parts.alias("parts")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def plan_layouts(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield layouts (piece counts by length) and their repeat counts, covering ``histogram``.

    Each layout starts with the longest remaining piece, which would be the hardest to place later,
    and adds the combination that leaves the least slack. It stays optimal while enough of its
    pieces remain, so it is repeated until the count for one length falls below half. This gives at
    most about ``capacity * log2(capacity)`` layouts, regardless of the number of pieces.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        layout = solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        layout[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in layout.items())
        for length, copies in layout.items():
            remaining[length] -= repeats * copies
            if not remaining[length]:
                del remaining[length]
        yield layout, repeats


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the piece counts by length with the largest total that fits in ``capacity``.

    Earlier lengths are preferred. ``reachable`` is a bitset in which bit ``n`` is set if a subset
    of the pieces seen so far sums to ``n``. Equal-length pieces are added in groups of 1, 2, 4 and
    so on (binary splitting), which can represent every count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if length > capacity:
            continue
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    selected = Counter()
    target = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> target & 1:
            selected[length] += group_size
            target -= length * group_size
    return selected


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a ``SLOT_COLUMNS`` row per layout and length, mapping a rank range to positions."""
    next_rank, sequence_id = Counter(), 0
    for layout, repeats in plan_layouts(histogram, capacity):
        offset = 0
        for length, copies in sorted(layout.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * copies, sequence_id, offset, copies
            next_rank[length] += repeats * copies
            offset += copies * length
        sequence_id += repeats


def _rank_within_length(sharded_df: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, windowing by shard to avoid skew on one length."""
    shard_sizes_df = sharded_df.groupBy("length", "shard").count()
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets_df = shard_sizes_df.select(
        "length", "shard", shard_offset.alias("before")
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("row")
    )
    joined_df = sharded_df.join(shard_offsets_df.hint("merge"), ["length", "shard"])
    return joined_df.withColumn("rank", col("before") + rank_in_shard - 1)

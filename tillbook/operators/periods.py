"""Aggregate totals over many overlapping periods at once, without a range join.

Deltas are pre-aggregated into aligned blocks of 1, 16, 256 and 4,096 minutes. Each period decomposes
exactly into a few dozen blocks, so it can be computed with an equi-join whose size is independent of
the number of deltas in the period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
)

from tillbook.functions.clock import ONE_MINUTE, to_interval_index
from tillbook.operators.joins import repartition_across_cores
from tillbook.operators.minutes import sum_deltas

# A block of level n is 2**n minutes long.
_LEVELS = (0, 4, 8, 12)


def _block_spans(start: Column, end: Column) -> Column:
    """Split the minutes ``[start, end)`` into block ranges. Each level covers what the coarser levels cannot."""

    def ceil_start(level: int) -> Column:
        return -shiftright(-start, level)

    def floor_end(level: int) -> Column:
        return shiftright(end, level)

    def build_span(level: int, first: Column, stop: Column) -> Column:
        return struct(
            lit(level).alias("level"), first.alias("first"), stop.alias("stop")
        )

    max_level = _LEVELS[-1]
    spans = [build_span(max_level, ceil_start(max_level), floor_end(max_level))]
    for level, next_level in zip(_LEVELS, _LEVELS[1:]):
        inner_start = shiftleft(ceil_start(next_level), next_level - level)
        inner_end = shiftleft(floor_end(next_level), next_level - level)
        spans.append(
            build_span(level, ceil_start(level), least(inner_start, floor_end(level)))
        )
        spans.append(
            build_span(level, greatest(inner_start, inner_end), floor_end(level))
        )
    return array(*spans)


def aggregate_over_periods(
    periods: DataFrame,
    deltas: DataFrame,
    start_col: str,
    end_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """For each period, apply ``sum_deltas`` to the deltas in ``[start_col, end_col)`` that match the ``on`` keys.

    Periods must be minute-aligned and their rows distinct. A period with no deltas gets zero totals.
    """
    deltas_by_level = deltas.withColumn(
        "minute", to_interval_index("window_start", ONE_MINUTE)
    ).withColumn("level", explode(lit(list(_LEVELS))))
    block_totals = sum_deltas(
        deltas_by_level, *on, "level", expr("shiftright(minute, level)").alias("block")
    )
    period_blocks = (
        repartition_across_cores(periods, *periods.columns)
        .withColumns(
            {
                "start_minute": to_interval_index(start_col, ONE_MINUTE),
                "end_minute": to_interval_index(end_col, ONE_MINUTE),
            }
        )
        .select(
            *periods.columns,
            inline(_block_spans(col("start_minute"), col("end_minute")))
        )
        .filter(col("first") < col("stop"))
        .withColumn("block", explode(sequence("first", col("stop") - 1)))
    )
    # Joining on a key that neither side is partitioned by lets adaptive execution split a skewed block.
    join_key = col("block") * 16 + col("level")
    joined_df = period_blocks.withColumn("tile", join_key).join(
        block_totals.withColumn("tile", join_key), [*on, "tile"], "left"
    )
    return sum_deltas(joined_df, *periods.columns)

"""Exact and approximate per-group percentiles that tolerate heavily skewed groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, shiftright, when

from tillbook.functions.clock import ceil_div

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000

_BAND_BITS = 18


def nearest_rank_percentiles(
    df: DataFrame, group: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact ``percentiles`` per group, one column each: the value at rank ``ceil(percent * n / 100)``.

    ``value_col`` must be an integer column; nulls are ignored. A histogram with bands of width 2**18 locates
    the band containing each rank, and only that band is sorted. A task therefore processes a group's bands
    or one band's distinct values, never all of the group's rows.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group, value_col)
        .agg(count("*").alias("copies"))
        .withColumn("band", shiftright(value_col, _BAND_BITS))
    )
    group_window = Window.partitionBy(*group)
    histogram = (
        value_counts.groupBy(*group, "band")
        .agg(F.sum("copies").alias("size"))
        .withColumns(
            {
                "below": F.sum("size").over(group_window.orderBy("band")) - col("size"),
                "total": F.sum("size").over(group_window),
            }
        )
    )
    ranks_in_band = {
        name: ceil_div(col("total") * percent, 100) - col("below")
        for name, percent in percentiles.items()
    }
    target_bands = histogram.select(
        *group,
        "band",
        *(
            when(rank.between(1, col("size")), rank).alias(name)
            for name, rank in ranks_in_band.items()
        ),
    ).dropna(how="all", subset=list(percentiles))
    cumulative_count = F.sum("copies").over(
        Window.partitionBy(*group, "band").orderBy(value_col)
    )
    agg_exprs = (
        F.min(when(col("reached") >= col(name), col(value_col))).alias(name)
        for name in percentiles
    )
    return (
        value_counts.join(target_bands, [*group, "band"])
        .withColumn("reached", cumulative_count)
        .groupBy(*group)
        .agg(*agg_exprs)
    )


def approx_percentiles(value_col: str, percentiles: Mapping[str, int]) -> list[Column]:
    """Return aggregates that estimate all ``percentiles`` from one mergeable sketch, keeping them monotonic."""
    sketch = percentile_approx(
        value_col, [percent / 100 for percent in percentiles.values()], SKETCH_ACCURACY
    )
    return [sketch[index].alias(name) for index, name in enumerate(percentiles)]

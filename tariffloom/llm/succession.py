"""Order documents in a ring by ascending id, so that each can be compared with the next.

A global window over all ids would run in a single task, so documents are range-partitioned by id,
with the range number in ``stretch``. The first document of each range is also copied to the end of
the previous range as a boundary row, flagged ``guest``. The first range wraps around to the last.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffloom.llm.texts import id_and_text_columns
from tariffloom.operators.relational import repartition_for_expansion, get_parallelism

RING_POSITION_COLUMNS = ["stretch", "place", "guest"]

_RANGES_PER_TASK = 8


def with_next_document(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, ``next_text`` and ``RING_POSITION_COLUMNS`` for each row.

    The result includes the boundary rows and is partitioned by ``stretch``. Null ids sort first,
    and rows with the same id are adjacent. Null texts become empty.
    """
    texts = docs.select(id_and_text_columns())
    num_ranges = _RANGES_PER_TASK * get_parallelism(docs.sparkSession)
    sort_key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    min_key, quantiles = texts.agg(
        F.min(sort_key), F.approx_percentile(sort_key, probabilities, 20 * num_ranges)
    ).first()
    lower_bounds = sorted({min_key or 0, *(quantiles or [])})
    bounds_array = F.split(F.lit(",".join(map(str, lower_bounds))), ",").cast(
        "array<long>"
    )
    step_sizes = F.lit(
        [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))]
    )

    def binary_search_step(low, step):
        return F.when(
            F.get(bounds_array, low + step) <= sort_key, low + step
        ).otherwise(low)

    boundary_flags = F.array_distinct(
        F.array(F.lit(False), F.get(bounds_array, "home") == sort_key)
    )
    bucketed = texts.withColumn(
        "home", F.aggregate(step_sizes, F.lit(0), binary_search_step)
    )
    bucketed = bucketed.withColumn("guest", F.explode(boundary_flags))
    range_id = F.expr(f"pmod(home - int(guest), {len(lower_bounds)})")
    partitioned = repartition_for_expansion(
        bucketed.withColumn("stretch", range_id).drop("home"), "stretch"
    )
    window = Window.partitionBy("stretch").orderBy("guest", "doc_id", "tie")
    window_columns = {
        "place": F.row_number().over(window),
        "next_text": F.lead("text").over(window),
    }
    return (
        partitioned.withColumn("tie", F.xxhash64("text"))
        .withColumns(window_columns)
        .drop("tie")
    )


def lead_in_ring(column: str) -> Column:
    """Return the value of ``column`` in the next row of the ring. Only boundary rows can lack a next row."""
    return F.lead(column).over(Window.partitionBy("stretch").orderBy("place"))

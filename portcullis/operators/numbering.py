"""Gapless numbers in a stated order, without a window over all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portcullis.operators.iterate import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def number_rows(df: DataFrame, order: list[Column | str], group: str | None = None, name: str = "position") -> DataFrame:
    """``df`` with the place of each row in ``order``, from 0, and the number of rows in ``<name>_of``.

    With ``group``, a column without nulls, each group is numbered on its own.
    Rows are dealt by ranges and sorted there; only a count per range and
    group is summed across ranges, so no task holds more than its range, and
    a group may be larger than that.  Rows that tie in ``order`` get different
    numbers, in an arbitrary but fixed order: the numbered rows are written
    once and read back.  Nulls come first, and an empty table stays empty.
    """
    keys = [group] if group else []
    spread = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = spread.repartitionByRange(*keys, *order, "_tie").sortWithinPartitions(*keys, *order, "_tie").drop("_tie")
    rows = materialize(ranged.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_row", _ROW_BITS)
    of_group = Window.partitionBy(*(keys or [F.lit(0)]))
    counts = (rows.groupBy(*keys, part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn(f"{name}_of", F.sum("_rows").over(of_group)))
    joined = rows.withColumn("_part", part).join(counts, [*keys, "_part"])
    return joined.withColumn(name, F.col("_row") - F.col("_first") + F.col("_before")).select(*df.columns, name, f"{name}_of")

"""One page of detail rows in a fixed order.

``orderBy(...).offset(n).limit(size)`` plans as a top-k: every task keeps
only its best ``n + size`` rows, so no full sort of the input is needed.
The 0-based ``position`` is numbered on the page itself, which holds at most
``size`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page(df: DataFrame, order: Sequence[Column], size: int, number: int = 0) -> DataFrame:
    """Rows at places ``number*size`` .. ``number*size + size - 1`` of ``order``,
    with their 0-based place as ``position``."""
    if size < 0 or number < 0:
        raise ValueError("size and page number must be non-negative")
    skip = number * size
    top = df.orderBy(*order)
    if skip:
        top = top.offset(skip)
    top = top.limit(size)
    w = Window.orderBy(*order)
    return top.withColumn("position", (F.row_number().over(w) - 1 + F.lit(skip)).cast("int"))

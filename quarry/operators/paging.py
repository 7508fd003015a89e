"""Search, count and page over a table, as an interactive table view does."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.strings import like_contains
from quarry.operators.ranking import with_position


def search_like(df: DataFrame, col: str, term: str | None) -> DataFrame:
    """Rows whose ``col`` contains ``term`` (LIKE with ASCII case folding).

    An empty term applies no filter at all, so the scan stays unfiltered.
    """
    if not term:
        return df
    return df.where(like_contains(F.col(col), term))


def page_count(total: Column, per_page: int) -> Column:
    """``ceil(total / per_page)``; without a page size everything is one page."""
    if per_page > 0:
        return F.ceil(total / F.lit(per_page)).cast("long")
    if per_page < 0:
        return F.when(total > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
    return F.lit(None).cast("long")


def page_summary(df: DataFrame, per_page: int = 20) -> DataFrame:
    """One row: ``total`` matching rows and the number of ``pages`` they fill."""
    return df.agg(F.count(F.lit(1)).alias("total")).withColumn("pages", page_count(F.col("total"), per_page))


def page_window(page: int, per_page: int) -> tuple[int, int | None]:
    """(offset, limit) for a page; a negative offset is 0, a negative size no limit."""
    if per_page < 0:
        return 0, None
    offset = max(0, (page - 1) * per_page)
    return offset, per_page


def paginate(df: DataFrame, order: list[Column], page: int = 1, per_page: int = 20,
             position: str = "position") -> DataFrame:
    """Rows of one page in ``order``, with their 1-based ``position``.

    A bounded page is planned as a top-k (each task keeps at most
    offset + limit rows); without a limit, positions come from a
    range-partitioned numbering instead of a single-task sort.
    """
    offset, limit = page_window(page, per_page)
    if limit is None:
        return with_position(df, order, position)
    if limit == 0:
        return with_position(df.limit(0), order, position)
    top = df.orderBy(*order).offset(offset).limit(limit)
    # The page holds at most ``limit`` rows, so numbering it in one task is bounded.
    return top.withColumn(position, F.lit(offset) + F.row_number().over(Window.orderBy(*order)))


def pages_for(total: int, per_page: int) -> int:
    return math.ceil(total / per_page) if per_page > 0 else (1 if total > 0 else 0)

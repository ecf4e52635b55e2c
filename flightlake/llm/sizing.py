"""Broadcast joins behind a count, so that what is broadcast has a known bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a narrow table (a few numbers each) up to which it is broadcast.
SMALL = 2_000_000


def small(df: DataFrame, values: str | None = None) -> DataFrame:
    """`df`, a staged narrow table, marked for broadcast if its counted rows allow it; else the join shuffles.

    The elements of the array column `values` count like rows.
    """
    count = df.agg(F.count("*") + F.coalesce(F.sum(F.size(values)), F.lit(0))).first()[0] if values else df.count()
    return F.broadcast(df) if count <= SMALL else df


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """`documents` but for those whose doc_id is in the staged table `ids`; rows with a null doc_id stay."""
    return documents.join(small(ids), "doc_id", "left_anti")

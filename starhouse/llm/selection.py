"""Selecting documents by a list of ids without moving their texts when the list is short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids of eight bytes each: a list of this length fits in every task.
SHORT_LIST = 2_000_000


def select_ids(documents: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Documents whose ``doc_id`` is (or, without ``keep``, is not) in ``ids``, which should be a stored table.

    A list of at most ``SHORT_LIST`` ids is counted and then broadcast; a longer one is joined by shuffling.
    """
    if ids.limit(SHORT_LIST + 1).count() <= SHORT_LIST:
        ids = F.broadcast(ids)
    return documents.join(ids, "doc_id", "left_semi" if keep else "left_anti").select(documents.columns)

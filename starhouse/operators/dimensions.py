"""Dimension maintenance: first-seen members, set differences and loads.

A dimension member is one distinct natural key.  Its attributes are those of its
first line (smallest ``seq``) and never change; its id never changes either.
Loads add only members the stored table lacks, matching null to null, and give
them ids above every stored id.  Every step is an aggregation or an anti-join,
both of which partially aggregate or shuffle by key, so a hot key costs no more
than its share of one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.keys import ids_above, max_id, with_positions
from starhouse.schema import DIMENSIONS, DimensionSpec

FIRST_SEQ = "first_seq"


def not_wholly_null(cols: tuple[str, ...] | list[str]) -> Column:
    """True when at least one of ``cols`` is not null."""
    return F.coalesce(*[F.col(c) for c in cols]).isNotNull() if len(cols) > 1 else F.col(cols[0]).isNotNull()


def join_null_safe(
    left: DataFrame, right: DataFrame, cols: tuple[str, ...] | list[str], how: str = "inner"
) -> DataFrame:
    """Join on ``cols`` with null equal to null; the output keeps the left side's key columns.

    Spark plans null-safe equality as an equi-join (hash or sort-merge), so this
    shuffles by key like any other join.
    """
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols]
    )
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols])
    joined = left.join(renamed, cond, how)
    if how in ("left_anti", "left_semi", "leftanti", "leftsemi"):
        return joined
    return joined.drop(*[f"_r_{c}" for c in cols])


def first_seen(
    rows: DataFrame, keys: tuple[str, ...] | list[str], attributes: dict[str, Column] | None = None,
    order: str = "seq",
) -> DataFrame:
    """One row per distinct key (null equal to null, wholly null keys dropped).

    Columns: the keys, ``first_seq`` (smallest ``order``) and each attribute's value
    on that first row, kept even when null.
    """
    attributes = attributes or {}
    prepared = rows.where(not_wholly_null(keys)).select(
        *keys, F.col(order).alias("_order"), *[expr.alias(name) for name, expr in attributes.items()]
    )
    aggs = [F.min("_order").alias(FIRST_SEQ)]
    aggs += [F.min_by(name, "_order").alias(name) for name in attributes]
    return prepared.groupBy(*keys).agg(*aggs)


def members(prepared: DataFrame, spec: DimensionSpec, order: str = "seq") -> DataFrame:
    """Distinct members of a dimension among prepared log rows, with their first-line attributes."""
    return first_seen(prepared, spec.natural_key, spec.attribute_exprs(), order)


def new_members(prepared: DataFrame, existing: DataFrame, spec: DimensionSpec, order: str = "seq") -> DataFrame:
    """Members of the prepared rows whose natural key no stored row holds (null equal to null)."""
    return join_null_safe(members(prepared, spec, order), existing.select(*spec.natural_key), spec.natural_key, "left_anti")


def first_lines(prepared: DataFrame, specs: tuple[DimensionSpec, ...] = DIMENSIONS) -> DataFrame:
    """What all dimensions need of the log, in one pass: each combination of a dimension's columns with its first line.

    ``dimension`` names the dimension a row is for; only its ``source_columns`` are set.  Rows number a few per
    member, so :func:`load_dimension` can read them (with ``order='first_seq'``) instead of the log.  The first key
    column of each dimension must belong to no other one.
    """
    columns = list(dict.fromkeys(c for spec in specs for c in spec.source_columns))
    grouped = prepared.groupingSets([[F.col(c) for c in spec.source_columns] for spec in specs], *columns)
    name = F.coalesce(*[F.when(F.grouping(spec.natural_key[0]) == 0, spec.name) for spec in specs])
    return grouped.agg(F.min("seq").alias(FIRST_SEQ), name.alias("dimension"))


def load_dimension(existing: DataFrame, prepared: DataFrame, spec: DimensionSpec, order: str = "seq") -> DataFrame:
    """The next dimension table: every stored row unchanged plus the unseen members.

    New ids are ``offset + first_seq``, unique and above every stored id; on an
    empty table a member's id is the ``seq`` of its first line.
    """
    added = new_members(prepared, existing, spec, order)
    added = added.withColumn(spec.id_col, ids_above(existing, spec.id_col, FIRST_SEQ, added))
    return existing.select(*spec.columns).unionByName(added.select(*spec.columns))


def row_difference(batch: DataFrame, existing: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct complete batch rows (no null) that equal no stored row on ``cols``."""
    complete = batch.select(*cols).dropna(subset=cols).distinct()
    return complete.join(existing.select(*cols), cols, "left_anti")


def cell_difference(batch: DataFrame, existing: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct complete batch rows none of whose cells occurs in any of ``cols`` of the table.

    The stored values of all columns are pooled into one set of distinct values;
    each batch column is then anti-joined against that set.  Values are compared
    as text.
    """
    complete = batch.select(*cols).dropna(subset=cols).distinct()
    pooled = (
        existing.select(F.explode(F.array(*[F.col(c).cast("string") for c in cols])).alias("_value"))
        .where(F.col("_value").isNotNull())
        .distinct()
    )
    result = complete
    for c in cols:
        result = result.join(pooled, result[c].cast("string") == pooled["_value"], "left_anti")
    return result


def dimension_additions(
    existing: DataFrame, data: DataFrame, pk: str = "id", match: str = "row", order: str | None = None
) -> DataFrame:
    """Rows a value-based update appends, with new keys.

    ``match='row'`` adds complete batch rows equal to no stored row;
    ``match='cell'`` adds only rows none of whose cells occurs anywhere in the table.
    Batch repeats are added once.  New keys are unique and above every stored key,
    numbered in order of ``order`` (first occurrence) when given, else of the values.
    """
    cols = [c for c in existing.columns if c != pk]
    if match == "row":
        added = row_difference(data, existing, cols)
    elif match == "cell":
        added = cell_difference(data, existing, cols)
    else:
        raise ValueError(f"match must be 'row' or 'cell', not {match!r}")
    if order is not None:
        firsts = data.dropna(subset=cols).groupBy(*cols).agg(F.min(order).alias("_first"))
        added = added.join(firsts, cols)
        position_order = ["_first"]
    else:
        position_order = cols
    numbered = with_positions(added, position_order, pk, base=max_id(existing, pk))
    return numbered.select(pk, *cols)


def update_dimension(
    existing: DataFrame, data: DataFrame, pk: str = "id", match: str = "row", order: str | None = None
) -> DataFrame:
    """Value-based dimension update: the whole table after appending the new batch rows."""
    return existing.unionByName(dimension_additions(existing, data, pk, match, order))


class RepeatedKeyError(ValueError):
    """A key-based update found the same new key on more than one batch row."""


def repeated_new_keys(existing: DataFrame, data: DataFrame, pk: str) -> DataFrame:
    """New keys (not stored) that occur on more than one batch row, with their row count."""
    return (
        data.join(existing.select(pk), pk, "left_anti")
        .groupBy(pk)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def key_additions(existing: DataFrame, data: DataFrame, pk: str = "id") -> DataFrame:
    """Batch rows whose key is not stored; refuses repeated new keys with :class:`RepeatedKeyError`."""
    clash = repeated_new_keys(existing, data, pk).limit(1).collect()
    if clash:
        raise RepeatedKeyError(f"new key {clash[0][pk]!r} occurs on {clash[0]['rows']} batch rows")
    return data.join(existing.select(pk), pk, "left_anti").select(*existing.columns)


def update_dimension_by_pk(existing: DataFrame, data: DataFrame, pk: str = "id") -> DataFrame:
    """Key-based dimension update: stored rows unchanged plus batch rows with an unseen key.

    Stored rows are never updated, even when the batch carries other values for a
    stored key.  A new key on two or more batch rows, identical or not, refuses the
    whole update with :class:`RepeatedKeyError`, before anything is written.
    """
    return existing.unionByName(key_additions(existing, data, pk))

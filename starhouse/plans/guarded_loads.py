"""Loads that take effect only if they break none of the star's declared constraints.

Parquet tables enforce nothing, so a batch is applied to a pending version first.  The violations of
that version (repeated or missing ids, repeated natural keys, broken references, overlong text) are compared with those
of the current one.  Old violations do not count; if the batch adds any, the pending version is given up, the
current one stays, and the new violations are kept for whoever delivered the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.quality import star_violations
from starhouse.plans.loading import write_load
from starhouse.schema import Star
from starhouse.sources.store import STAR_TABLES, PendingVersion, StarStore
from starhouse.sources.tables import read_log, read_table, table_path
from starhouse.sources.workspace import new_run_dir

DECISIONS = "batch string, table_name string, new_violations long, accepted boolean, rows_before long, rows_after long"


@dataclass(frozen=True)
class Decision:
    """Outcome of one batch; ``new_violations`` are the rows that made it fail, if any."""

    label: str
    accepted: bool
    new_violations: DataFrame


def current_violations(store: StarStore) -> DataFrame:
    """Violations of the current version: those stored with it, or found now if it was never checked."""
    return store.read("violations") if "violations" in store.paths() else star_violations(store.read_star())


def commit_if_valid(pending: PendingVersion, label: str, *keep_refused: str) -> Decision:
    """Commit ``pending``, which holds all five star tables, unless it has violations that the current version lacks.

    An accepted version stores its remaining violations for the next load to compare with.  A refused one leaves
    ``new_violations`` and the tables ``keep_refused`` in the store's refusal log.
    """
    found = pending.write("violations", star_violations(Star.from_tables({name: pending.read(name) for name in STAR_TABLES})))
    new = pending.write("new_violations", found.join(current_violations(pending.store), found.columns, "left_anti"))
    accepted = new.isEmpty()
    if accepted:
        pending.commit(label)
    else:
        pending.refuse(label, "new_violations", *keep_refused)
    return Decision(label, accepted, new)


def append_feed(store: StarStore, feed: DataFrame, table: str, id_col: str, label: str) -> Decision:
    """Offer the feed rows whose id ``table`` lacks, as they are and repeats included; other tables are carried forward."""
    stored = store.read(table)
    pending = store.begin()
    pending.keep(*(name for name in STAR_TABLES if name != table))
    pending.write(table, stored.unionByName(feed.join(stored.select(id_col), id_col, "left_anti").select(*stored.columns)))
    return commit_if_valid(pending, label)


def load_log(store: StarStore, log: DataFrame, label: str) -> Decision:
    """Offer a batch of log lines; refused lines are quarantined whatever becomes of the batch."""
    pending = store.begin()
    write_load(log, pending, store.read_star(), export=False)
    return commit_if_valid(pending, label, "quarantine")


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer the vendor's device list, then the log, to the stored star; per batch and table, what became of them."""
    store = StarStore(spark, new_run_dir(spark, "guarded-star"))
    store.adopt({name: table_path(data_dir, name) for name in STAR_TABLES}, "stored")
    rows = []
    sizes = {name: table.count() for name, table in store.read_star().tables().items()}
    for offer in (lambda: append_feed(store, read_table(spark, data_dir, "device_feed"), "dim_device", "device_id", "device_feed"),
                  lambda: load_log(store, read_log(spark, data_dir), "connection_log")):
        decision, before = offer(), sizes
        broken = {r["table_name"]: r["count"] for r in decision.new_violations.groupBy("table_name").count().collect()}
        if decision.accepted:
            sizes = {name: table.count() for name, table in store.read_star().tables().items()}
        rows += [(decision.label, name, broken.get(name, 0), decision.accepted, before[name], sizes[name]) for name in STAR_TABLES]
    return spark.createDataFrame(rows, DECISIONS)

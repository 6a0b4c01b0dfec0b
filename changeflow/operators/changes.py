"""Applying change feeds, tombstones and snapshots to current-state and history tables.

Events carry a key, an ordering (sequence columns, then ``_deleted`` so a delete wins a tie, then a
tiebreak), and the row values. Type 1 keeps the greatest event per key with a partially aggregated
``max_by``, so a hot key is reduced on the map side before the shuffle. Tombstones stay in the
state, so an upsert older than a delete can never bring the key back. Type 2 orders each key's
events with the segmented neighbour windows of ``operators.windows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators.windows import fill_from_neighbours

DELETED = "_deleted"


def latest_per_key(events: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the event with the greatest ``order`` (compared left to right)."""
    winner = F.max_by(F.struct(*values), F.struct(*order))
    return events.groupBy(*keys).agg(winner.alias("_w")).select(*keys, "_w.*")


def scd1_upsert(state: DataFrame | None, changes: DataFrame, keys: Sequence[str], sequence_by: Sequence[str]) -> DataFrame:
    """Type 1 merge of upserts: the latest change per key replaces the whole row."""
    rows = changes if state is None else state.unionByName(changes)
    values = [c for c in rows.columns if c not in keys]
    return latest_per_key(rows, keys, sequence_by, values)


def scd1_with_deletes(
    state: DataFrame | None,
    changes: DataFrame,
    deletes: DataFrame,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Type 1 merge of upserts and tombstones. The result keeps tombstones (``_deleted`` true);
    ``current_rows`` hides them. Deletes sort after upserts at an equal sequence."""
    ups = changes.withColumn(DELETED, F.lit(False))
    tombs = deletes.withColumn(DELETED, F.lit(True))
    rows = ups.unionByName(tombs, allowMissingColumns=True)
    if state is not None:
        rows = state.unionByName(rows, allowMissingColumns=True)
    values = [c for c in rows.columns if c not in keys]
    return latest_per_key(rows, keys, [*sequence_by, DELETED, *tiebreak], values)


def current_rows(state: DataFrame) -> DataFrame:
    """Rows of a type 1 state whose last event is an upsert."""
    return state.where(~F.col(DELETED)).drop(DELETED)


def scd2_history(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str],
    compare_col: str,
    carry: Sequence[str],
    segment: str = "1 minute",
) -> DataFrame:
    """Type 2 history from ordered events with a boolean ``_deleted``.

    Among events of a key at one time only the last (deletes last, then ``tiebreak``) counts. An
    upsert opens a version unless the version still open has the same ``compare_col``; a delete
    closes it. Ranges are ``[valid_from, valid_to)``, ``valid_to`` null while current.
    Output: keys, valid_from, valid_to, then ``carry`` columns of the opening event.
    """
    keys = list(keys)
    values = [DELETED, compare_col, *[c for c in carry if c != compare_col]]
    counted = (
        events.groupBy(*keys, time_col)
        .agg(F.max_by(F.struct(*values), F.struct(DELETED, *tiebreak)).alias("_w"))
        .select(*keys, time_col, "_w.*")
    )
    seg = F.date_trunc(_unit(segment), F.col(time_col))
    order = [F.col(time_col)]
    with_prev = fill_from_neighbours(
        counted, keys, order, seg, F.struct(F.col(DELETED).alias("d"), F.col(compare_col).alias("c")),
        "_prev", direction="forward",
    )
    opens = ~F.col(DELETED) & (
        F.col("_prev").isNull() | F.col("_prev.d") | ~F.col("_prev.c").eqNullSafe(F.col(compare_col))
    )
    marked = with_prev.withColumn("_opens", opens).where(F.col("_opens") | F.col(DELETED))
    with_next = fill_from_neighbours(marked, keys, order, seg, F.col(time_col), "_next", direction="backward")
    return with_next.where("_opens").select(
        *keys,
        F.col(time_col).alias("valid_from"),
        F.col("_next").alias("valid_to"),
        *carry,
    )


def _unit(segment: str) -> str:
    return segment.split()[-1].rstrip("s")


def as_of(history: DataFrame, keys: Sequence[str], at) -> DataFrame:
    """Versions valid at an instant: ``valid_from <= at < valid_to`` (open versions included)."""
    at_col = F.lit(at) if not isinstance(at, Column) else at
    return history.where((F.col("valid_from") <= at_col) & (F.col("valid_to").isNull() | (F.col("valid_to") > at_col)))


def split_inline_deletes(df: DataFrame, marker: Column) -> tuple[DataFrame, DataFrame]:
    """Separate rows flagged by ``marker`` (a delete feed) from the upsert rows."""
    flagged = df.withColumn("is_delete", F.coalesce(marker, F.lit(False)))
    return flagged.where("is_delete"), flagged.where(~F.col("is_delete"))


def archive_tombstones(df: DataFrame, archived: Column, archived_at: Column, since) -> DataFrame:
    """Rows archived after ``since`` as delete events sequenced by their archive time."""
    return (df.where(F.coalesce(archived, F.lit(False)) & (archived_at > F.lit(since)))
              .withColumn("sequence", archived_at).withColumn("is_delete", F.lit(True)))


def snapshot_states(
    snapshots: DataFrame,
    keys: Sequence[str],
    snapshot_col: str,
    values: Sequence[str],
) -> DataFrame:
    """Per key and snapshot where the key appears: its state after that snapshot.

    Snapshots apply in ``snapshot_col`` order. A key with one row in a snapshot takes that row; a key
    repeated inside one snapshot is quarantined for it and keeps its prior state; a key absent from
    a snapshot is deleted. Work is per appearance of a key, never per (key, snapshot) pair.
    Output columns: keys, snapshot, status ('present' or 'duplicate'), row (struct of values, null
    when the key holds no row), held_from (snapshot whose row it holds), prev_snap, next_snap,
    prev_state (state before this snapshot).
    """
    keys = list(keys)
    snaps = snapshots.select(snapshot_col).distinct()
    order_all = Window.orderBy(snapshot_col)
    snap_seq = snaps.select(
        snapshot_col,
        F.lag(snapshot_col).over(order_all).alias("prev_snap"),
        F.lead(snapshot_col).over(order_all).alias("next_snap"),
    )
    appear = (
        snapshots.groupBy(*keys, snapshot_col)
        .agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*values)).alias("_row"))
        .withColumn("status", F.when(F.col("_n") == 1, "present").otherwise("duplicate"))
        .join(F.broadcast(snap_seq), snapshot_col)
    )
    w = Window.partitionBy(*keys).orderBy(snapshot_col)
    prev_appear = F.lag(snapshot_col).over(w)
    consecutive = prev_appear.isNotNull() & (prev_appear == F.col("prev_snap"))
    brk = (F.col("status") == "present") | ~F.col("_consecutive")
    staged = (
        appear.withColumn("_consecutive", consecutive)
        .withColumn("_run", F.sum(F.when(brk, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    run_w = Window.partitionBy(*keys, "_run").orderBy(snapshot_col)
    first_status = F.first("status").over(run_w.rowsBetween(Window.unboundedPreceding, 0))
    first_snap = F.first(snapshot_col).over(run_w.rowsBetween(Window.unboundedPreceding, 0))
    first_row = F.first("_row").over(run_w.rowsBetween(Window.unboundedPreceding, 0))
    states = (
        staged.withColumn("row", F.when(first_status == "present", first_row))
        .withColumn("held_from", F.when(first_status == "present", first_snap))
    )
    prev_state = F.when(F.col("_consecutive"), F.lag("row").over(w))
    return states.withColumn("prev_state", prev_state).select(
        *keys, snapshot_col, "status", "row", "held_from", "prev_snap", "next_snap", "prev_state",
        F.lead(snapshot_col).over(w).alias("_next_appear"),
    )


def snapshot_changes(states: DataFrame, keys: Sequence[str], snapshot_col: str, values: Sequence[str]) -> DataFrame:
    """Inserts, updates and deletes between successive snapshots, from ``snapshot_states``.

    Output: keys, snapshot, change, row (new values, null for deletes).
    """
    keys = list(keys)
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"row.{v}").eqNullSafe(F.col(f"prev_state.{v}"))
    at_appearance = states.where(F.col("status") == "present").select(
        *keys, snapshot_col,
        F.when(F.col("prev_state").isNull(), "insert").when(~same, "update").alias("change"),
        "row",
    ).where(F.col("change").isNotNull())
    deletes = states.where(
        F.col("row").isNotNull() & F.col("next_snap").isNotNull()
        & (F.col("_next_appear").isNull() | (F.col("_next_appear") != F.col("next_snap")))
    ).select(*keys, F.col("next_snap").alias(snapshot_col), F.lit("delete").alias("change"),
             F.lit(None).cast(states.schema["row"].dataType).alias("row"))
    return at_appearance.unionByName(deletes)


def snapshot_current(states: DataFrame, keys: Sequence[str], snapshot_col: str) -> DataFrame:
    """State after the last snapshot: keys that appear in it and hold a row."""
    last = states.select(F.max(snapshot_col).alias("_last"))
    held = states.join(F.broadcast(last), F.col(snapshot_col) == F.col("_last"))
    return held.where(F.col("row").isNotNull()).select(*keys, "row.*", F.col("held_from").alias("last_seen"))


def history_to_changes(log: DataFrame, history_id: str, added: str, deleted: str, after: int | None,
                       grain: str = "id") -> DataFrame:
    """Distinct ids added or deleted after ``after`` in a history log whose rows carry arrays of
    ``{message: {id, threadId}}``; ``grain`` is 'id' (messages) or 'threadId' (threads). Each id
    keeps its last action and the history id it happened at."""
    def actions(col: str, action: str) -> DataFrame:
        return log.select(F.col(history_id).cast("bigint").alias("history_id"),
                          F.explode(F.col(col)).alias("m")).select(
            "history_id", F.col(f"m.message.{grain}").alias("change_id"), F.lit(action).alias("change"))
    both = actions(added, "added").unionByName(actions(deleted, "deleted"))
    if after is not None:
        both = both.where(F.col("history_id") > F.lit(after))
    order = F.struct("history_id", F.col("change") == "deleted")
    return (both.where(F.col("change_id").isNotNull()).groupBy("change_id")
            .agg(F.max_by("change", order).alias("change"), F.max("history_id").alias("history_id")))


def table_difference(old: DataFrame, new: DataFrame, key: str, version: str) -> DataFrame:
    """What turns ``old`` into ``new``, one row for each key that differs: ``change`` is insert, delete or update,
    with the versions before and after. Keys are unique in both; equal versions are equal rows."""
    before, after = (df.select(F.col(key), F.col(version).alias(name)) for df, name in ((old, f"old_{version}"), (new, f"new_{version}")))
    both = before.withColumn("_old", F.lit(True)).join(after.withColumn("_new", F.lit(True)), key, "full")
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").when(
        ~F.col(f"old_{version}").eqNullSafe(F.col(f"new_{version}")), "update")
    return both.withColumn("change", change).where("change is not null").select(key, "change", f"old_{version}", f"new_{version}")

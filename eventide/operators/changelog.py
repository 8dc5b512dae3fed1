"""Changelogs and keyed tables.

A changelog row is ``(change_seq, commit_id, committed_at, op, id, json)`` where
``op`` is the row kind: ``+I`` insert, ``-U`` value before an update, ``+U`` value
after it, ``-D`` delete. Rows sharing a ``change_seq`` are copies of one change
(redeliveries) and count once.

The keyed table is defined by its changes: after ``+I``/``+U`` a key holds that
row's json (null allowed), after ``-U``/``-D`` it holds nothing, so a key's last
change by ``change_seq`` decides. That is a grouped ``max_by`` -- partially
aggregated, so a hot key is cheap -- and needs no storage engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import neighbour_in_key, prefix_max_in_key, prefix_sum

HOLDING_OPS = ("+I", "+U")
RETRACT_OPS = ("-U", "-D")
CHANGE_COLUMNS = ["change_seq", "commit_id", "committed_at", "op", "id", "json"]


def holds(op: str | Column) -> Column:
    """True when a change of kind ``op`` leaves its key holding a row."""
    c = F.col(op) if isinstance(op, str) else op
    return c.isin(*HOLDING_OPS)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_seq`` with ``copies``, the number of rows delivered.

    Copies are identical, so any one represents the change; the grouped ``any_value``
    is aggregated partially before the shuffle.
    """
    others = [c for c in changes.columns if c != "change_seq"]
    return (changes.groupBy("change_seq")
            .agg(*[F.any_value(c).alias(c) for c in others],
                 F.count(F.lit(1)).alias("copies")))


def keyed_table(changes: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """The keyed table after applying all changes: one row (id, json) per key that
    holds a row. Reapplying the same changes leaves it unchanged. ``prior`` (id, json)
    is the table the changes apply to (empty if not given)."""
    if prior is not None:
        changes = changes.select("change_seq", "op", "id", "json").unionByName(prior.select(
            F.lit(BEFORE_ALL).alias("change_seq"), F.lit("+I").alias("op"), "id", "json"))
    last = (changes.groupBy("id")
            .agg(F.max_by(F.struct("op", "json"), "change_seq").alias("last")))
    return last.where(holds("last.op")).select("id", F.col("last.json").alias("json"))


# Commit id standing for "before the first change considered" when a prior table is given.
BEFORE_ALL = -(2 ** 63)


def _state_per_commit(changes: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Per key and commit touching it: whether the key holds a row after the commit
    and its json then, with the state after the key's previous commit. ``prior``
    (id, json) is the table before the first of these commits."""
    per_commit = deciding_changes(changes).select("id", "commit_id", holds("op").alias("held"), "json")
    if prior is not None:
        per_commit = per_commit.unionByName(prior.select(
            "id", F.lit(BEFORE_ALL).alias("commit_id"), F.lit(True).alias("held"), "json"))
    return neighbour_in_key(per_commit, ["id"], ["commit_id"], ["held", "json"], "prev",
                            prefix="before_")


def _change(op: str, json_col: str) -> Column:
    return F.struct(F.lit(op).alias("op"), F.col(json_col).alias("json"))


def table_diff_per_commit(changes: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Each commit's net effect on the keyed table as kind-tagged rows.

    Comparing the table after a commit with the table before it: a newly held key
    gives ``+I``; a changed json gives ``-U`` (old) and ``+U`` (new); a key no longer
    held gives ``-D`` with the old json. Keys whose row is the same before and after
    give nothing, even if they changed inside the commit. ``prior`` (id, json) is the
    table before these changes (empty if not given).
    """
    s = _state_per_commit(changes, prior)
    if prior is not None:
        s = s.where(F.col("commit_id") != F.lit(BEFORE_ALL))
    before = F.coalesce(F.col("before_held"), F.lit(False))
    after = F.col("held")
    same = F.col("json").eqNullSafe(F.col("before_json"))
    out = (F.when(~before & after, F.array(_change("+I", "json")))
           .when(before & ~after, F.array(_change("-D", "before_json")))
           .when(before & after & ~same, F.array(_change("-U", "before_json"), _change("+U", "json")))
           .otherwise(F.array().cast("array<struct<op:string,json:string>>")))
    return s.select("commit_id", "id", F.explode(out).alias("c")).select(
        "commit_id", "id", "c.op", "c.json")


def table_size_per_commit(changes: DataFrame) -> DataFrame:
    """Rows the keyed table holds after each commit.

    Each (key, commit) contributes +1 when the key starts holding a row and -1 when it
    stops; the running sum over the per-commit totals (one row per commit) gives the
    size.
    """
    last = deciding_changes(changes).select("id", "commit_id", holds("op").alias("held"))
    s = neighbour_in_key(last, ["id"], ["commit_id"], ["held"], "prev", prefix="before_")
    delta = (F.col("held").cast("int") - F.coalesce(F.col("before_held"), F.lit(False)).cast("int"))
    per_commit = s.groupBy("commit_id").agg(F.sum(delta).alias("delta"))
    commits = changes.select("commit_id").distinct()
    full = commits.join(per_commit, "commit_id", "left").fillna(0, ["delta"])
    # Running sum over the commits, bucketed so a long history is not one task.
    held = prefix_sum(full, ["commit_id"], "delta", "rows_held")
    return held.select("commit_id", F.col("rows_held").cast("long").alias("rows_held"))


def changelog_to_multiset(changes: DataFrame) -> DataFrame:
    """Interpret changes as a keyless table: ``+I``/``+U`` add a copy of (id, json),
    ``-U``/``-D`` remove one. Rows with a positive net count, with that count."""
    d = distinct_changes(changes)
    sign = F.when(holds("op"), 1).otherwise(-1)
    net = d.groupBy("id", "json").agg(F.sum(sign).alias("copies"))
    return net.where(F.col("copies") > 0).select("id", "json",
                                                 F.col("copies").cast("long").alias("copies"))


def changelog_anomalies(changes: DataFrame) -> DataFrame:
    """Changes that are repeated or contradict the state of their key just before
    them: repeat, insert_existing, retract_missing, retract_mismatch and
    update_without_before. One row per change and issue."""
    d = distinct_changes(changes)
    prev = neighbour_in_key(d, ["id"], ["change_seq"], ["op", "json"], "prev", prefix="prev_")
    held = F.coalesce(holds("prev_op"), F.lit(False))
    op = F.col("op")
    checks = [
        ("repeat", F.col("copies") > 1),
        ("insert_existing", (op == "+I") & held),
        ("retract_missing", op.isin(*RETRACT_OPS) & ~held),
        ("retract_mismatch", op.isin(*RETRACT_OPS) & held
         & ~F.col("json").eqNullSafe(F.col("prev_json"))),
        ("update_without_before", (op == "+U") & ~F.coalesce(F.col("prev_op") == "-U", F.lit(False))),
    ]
    issues = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))
    return prev.select("change_seq", "id", "op", F.explode(issues).alias("issue"))


def key_change_stats(changes: DataFrame) -> DataFrame:
    """Per key: its changes by kind, first and last commit, and whether it survives."""
    d = distinct_changes(changes)
    op = F.col("op")
    return (d.groupBy("id")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count(F.when(op == "+I", 1)).alias("inserts"),
                 F.count(F.when(op == "+U", 1)).alias("updates"),
                 F.count(F.when(op == "-D", 1)).alias("deletes"),
                 F.min("commit_id").alias("first_commit"),
                 F.max("commit_id").alias("last_commit"),
                 holds(F.max_by("op", "change_seq")).alias("present")))


def commit_summary(changes: DataFrame) -> DataFrame:
    """Per commit: rows delivered, distinct changes, repeats, keys touched and the
    mix of change kinds."""
    d = distinct_changes(changes)
    op = F.col("op")
    agg = (d.groupBy("commit_id")
           .agg(F.max("committed_at").alias("committed_at"),
                F.sum("copies").alias("rows"),
                F.count(F.lit(1)).alias("changes"),
                F.count_distinct("id").alias("keys"),
                F.count(F.when(op == "+I", 1)).alias("inserts"),
                F.count(F.when(op == "-U", 1)).alias("before_images"),
                F.count(F.when(op == "+U", 1)).alias("updates"),
                F.count(F.when(op == "-D", 1)).alias("deletes")))
    return agg.select("commit_id", "committed_at", F.col("rows").cast("long").alias("rows"),
                      "changes", (F.col("rows") - F.col("changes")).cast("long").alias("repeats"),
                      "keys", "inserts", "before_images", "updates", "deletes")


def repaired_changelog(changes: DataFrame) -> DataFrame:
    """An equivalent changelog that any consumer can apply as it stands.

    Repeated changes count once and before-images are made anew: an id's first row is
    ``+I``, each ``-U`` and ``-D`` repeats the json held until then, and changes without
    effect give nothing. Rows carry the ``change_seq`` of the change behind them.
    """
    d = distinct_changes(changes.where(F.col("op") != "-U").select("change_seq", "op", "id", "json"))
    s = neighbour_in_key(d, ["id"], ["change_seq"], ["op", "json"], "prev", prefix="before_")
    held, sets = F.coalesce(holds("before_op"), F.lit(False)), holds("op")
    rows = (F.when(sets & ~held, F.array(_change("+I", "json")))
            .when(sets & ~F.col("json").eqNullSafe(F.col("before_json")),
                  F.array(_change("-U", "before_json"), _change("+U", "json")))
            .when(~sets & held, F.array(_change("-D", "before_json"))))
    return s.select("change_seq", "id", F.explode(rows).alias("c")).select("change_seq", "c.op", "id", "c.json")


def deciding_changes(changes: DataFrame) -> DataFrame:
    """The changes that decide what their id holds after some commit: the last of each id
    and commit, unless an earlier commit holds a later change."""
    values = [c for c in CHANGE_COLUMNS if c in changes.columns and c not in ("id", "commit_id")]
    last = (changes.groupBy("id", "commit_id")
            .agg(F.max_by(F.struct(*values), "change_seq").alias("c")).select("id", "commit_id", "c.*"))
    last = prefix_max_in_key(last, ["id"], ["commit_id"], "change_seq", "_newest")
    return last.where(F.col("_newest").isNull() | (F.col("change_seq") > F.col("_newest"))).drop("_newest")


def keyed_table_history(changes: DataFrame) -> DataFrame:
    """Which json each id held from which commit until which.

    ``valid_to`` is the commit that changed or removed it, null if the id still holds it.
    Changes undone within their commit leave no trace, and writing the same json again
    starts no new row.
    """
    d = deciding_changes(changes).select("id", "commit_id", "json", holds("op").alias("held"))
    d = neighbour_in_key(d, ["id"], ["commit_id"], ["held", "json"], "prev", prefix="before_")
    before = F.coalesce(F.col("before_held"), F.lit(False))
    turns = d.where((F.col("held") != before)
                    | (F.col("held") & ~F.col("json").eqNullSafe(F.col("before_json"))))
    turns = neighbour_in_key(turns.select("id", "commit_id", "json", "held"), ["id"], ["commit_id"],
                             ["commit_id"], "next", prefix="next_")
    return turns.where("held").select("id", "json", F.col("commit_id").alias("valid_from"),
                                      F.col("next_commit_id").alias("valid_to"))


def unexpired_changes(changes: DataFrame, first_readable: int) -> DataFrame:
    """The changes that still matter if only commits from ``first_readable`` on are read.

    They give the same table after each of those commits. An id that stays empty has none,
    and dropping expired changes again changes nothing.
    """
    d = neighbour_in_key(deciding_changes(changes), ["id"], ["commit_id"], ["commit_id"], "next", prefix="next_")
    needed = d.where(F.col("next_commit_id").isNull() | (F.col("next_commit_id") > first_readable))
    # Without an earlier needed insert the id is empty anyway, so a removal says nothing.
    needed = prefix_max_in_key(needed, ["id"], ["change_seq"], holds("op").cast("int"), "_set", inclusive=True)
    return needed.where("_set = 1").select(CHANGE_COLUMNS)

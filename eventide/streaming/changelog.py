"""Following a keyed table as a stream of net changes per commit.

The follower reads the table's change rows as they are committed and keeps what each id holds in
Spark's state store. It may start with the table's creation, or late, when the table already holds
rows: then it begins with those rows, the state store starts from them instead of from nothing, and
older commits are never read again.

The change with the largest ``change_seq`` decides, even if it came in an earlier commit. Changes that
are loaded again therefore add nothing. A commit's changes must arrive together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from eventide.functions.records import json_bytes, long_key_bytes
from eventide.operators.changelog import HOLDING_OPS, holds
from eventide.session import rocksdb_state
from eventide.streaming.sinks import batch_partition_writer, topic_sink

DIFF_SCHEMA = "commit_id long, id long, op string, json string"


class NetChanges(StatefulProcessor):
    """Turns an id's changes into what each commit did to its row."""

    def init(self, handle) -> None:
        self.last = handle.getValueState("last_change", "change_seq long, held boolean, json string")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.last.update((initialState.change_seq, initialState.op in HOLDING_OPS, initialState.json))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        def row(op: str, json: str | None) -> Row:
            return Row(commit_id=commit, id=key[0], op=op, json=json)

        seq, held, json = self.last.get() or (None, False, None)
        for commit, changes in groupby(sorted(rows, key=lambda r: (r.commit_id, r.change_seq)), lambda r: r.commit_id):
            *_, newest = changes
            if seq is not None and newest.change_seq <= seq:
                continue
            now = newest.op in HOLDING_OPS
            if held and not now:
                yield row("-D", json)
            elif now and not held:
                yield row("+I", newest.json)
            elif now and newest.json != json:
                yield row("-U", json)
                yield row("+U", newest.json)
            seq, held, json = newest.change_seq, now, newest.json
        self.last.update((seq, held, json))

    def close(self) -> None:
        pass


def constant_key_records(diff: DataFrame, key: int = 1) -> DataFrame:
    """Upsert-topic records of net changes with every row given the same key: the topic
    then holds only the latest row. ``-U`` gives no record, ``-D`` a tombstone."""
    rows = diff.where(F.col("op") != "-U").select(
        "commit_id", "op", F.lit(key).cast("long").alias("id"), "json")
    value = F.when(F.col("op") == "-D", F.lit(None).cast("binary")).otherwise(json_bytes("id", "json"))
    return rows.select("commit_id", long_key_bytes("id").alias("key"), value.alias("value"))


def start_follow_keyed_table(changes: DataFrame, work_dir: str, start: tuple[int, DataFrame] | None = None,
                             records_key: int | None = None, available_now: bool = True,
                             interval: str = "1 second", topic: str = "test_p1",
                             kafka_options: dict | None = None) -> StreamingQuery:
    """Follow a stream of keyed-table change rows; net changes go to ``work_dir/out``.

    ``start`` is the commit to start after and the changes (id, change_seq, op, json) that decide each id
    then. The rows held at that time are written first, as ``+I`` of that commit.

    With ``records_key`` the output is instead upsert-topic records with that constant
    key (``work_dir/out`` then acts as the topic's record log); with ``kafka_options``
    they are also published to ``topic``, each batch reduced to its last record per key.
    """
    write = batch_partition_writer(f"{work_dir}/out")
    changes = changes.select("commit_id", "change_seq", "op", "id", "json")
    initial = None

    def put(diff: DataFrame, batch_id: int) -> None:
        if records_key is None:
            return write(diff, batch_id)
        records = constant_key_records(diff, records_key)
        write(records, batch_id)
        if kafka_options:
            topic_sink(topic, kafka_options=kafka_options, order="commit_id")(records, batch_id)

    if start is not None:
        commit, last = start
        put(last.where(holds("op")).select(F.lit(commit).cast("long").alias("commit_id"), "id",
                                           F.lit("+I").alias("op"), "json"), -1)  # the same rows at every start
        changes, initial = changes.where(F.col("commit_id") > commit), last.groupBy("id")
    diff = changes.groupBy("id").transformWithState(NetChanges(), DIFF_SCHEMA, "append", "none", initialState=initial)
    writer = diff.writeStream.foreachBatch(put).option("checkpointLocation", f"{work_dir}/checkpoint")
    with rocksdb_state(changes.sparkSession):
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

"""Commit time partitions once the event-time watermark has passed them.

Each batch is written once to a hidden staging folder in the table, where files for open partitions
remain pending. When the watermark closes a partition, its full-size files are moved into the table,
its small files are compacted, and the commit policies run. Late rows are never dropped: only the
affected partition is republished and passed to the commit policies again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.execution import cached
from tidegate.functions.time_layout import TimeLayout
from tidegate.operators.merge import deduplicate_events
from tidegate.storage.files import run_concurrently
from tidegate.storage.ledger import Plan
from tidegate.storage.partitions import (
    get_row_partition,
    collect_partitions,
    read_partitions,
    sum_by_partition,
)
from tidegate.storage.sized_writer import is_small_file, estimate_row_bytes
from tidegate.storage.table import StagedChange, PartitionedTable, StoredFiles
from tidegate.streaming.sink import Batch, TableSink
from tidegate.streaming.watermark import INITIAL_WATERMARK_STATE, WatermarkStrategy

# Called with each commit's partitions once their data is published, and again if it is replayed.
CommitPolicy = Callable[[Sequence[str]], None]


class _PendingFiles(NamedTuple):
    """The files that one batch wrote to its staging folder for an open partition."""

    partition: str
    due_at: int
    folder: str
    n_bytes: int


class CommitState(NamedTuple):
    """The sink's state after its last commit, with times in epoch seconds.

    `due_since` is the earliest due time among the `first_committed` partitions.
    """

    watermark: int | None = None
    open_partitions: Sequence[str] = ()
    first_committed: Sequence[str] = ()
    republished: Sequence[str] = ()
    due_since: int | None = None


class PartitionCommitSink(TableSink):
    """Writes rows that have an `event_time` and partition values derived from it by `layout`.

    A partition is due when the watermark reaches its end, or its start plus `commit_delay_seconds`
    if set. It is then registered in the catalog and passed to any additional commit `policies`.
    If `event_id` is set, identical rows with a non-null ID are deduplicated. `row_size` overrides
    the row size estimate, for when the input's column names differ from the table's.
    """

    def __init__(
        self,
        table: PartitionedTable,
        layout: TimeLayout,
        state_path: str,
        *,
        policies: Iterable[CommitPolicy] = (),
        watermark: WatermarkStrategy | None = None,
        commit_delay_seconds: int | None = None,
        event_id: str | None = None,
        row_size: Column | None = None,
    ):
        super().__init__(table, state_path)
        self.layout = layout
        self.policies = [table.register, *policies]
        self._watermark = watermark or WatermarkStrategy()
        self._event_id = event_id
        delay_after_end = (
            0 if commit_delay_seconds is None else commit_delay_seconds - layout.seconds
        )
        self.tally_keys = [*table.keys, *self._watermark.tally_keys]
        self.tally_aggregates = [
            (F.unix_seconds(layout.end()) + delay_after_end).alias("due_at"),
            F.expr("max(unix_seconds(event_time)) AS newest"),
            F.sum(
                estimate_row_bytes(table.columns) if row_size is None else row_size
            ).alias("table_bytes"),
        ]

    def state(self) -> CommitState:
        plan = self._ledger.last_plan()
        if plan is None:
            return CommitState()
        open_partitions = sorted(
            {group.partition for group in _get_pending_files(plan)}
        )
        return CommitState(
            plan["watermark"],
            open_partitions,
            plan["first"],
            plan["again"],
            plan["due_since"],
        )

    def open_rows(self) -> DataFrame:
        """Return the pending rows of partitions that have not closed yet."""
        return self._read(_get_pending_files(self._ledger.last_plan()))

    def landed_rows(self) -> DataFrame:
        """Return all stored rows, both committed and pending."""
        return self.table.read().unionByName(self.open_rows())

    def unfinished(self) -> Plan:
        """Return the watermark state and pending files, for another sink's `take_over`."""
        plan = self._ledger.last_plan()
        return {key: plan[key] for key in ("watermark", "inputs", "held")}

    def take_over(self, pending_state: Plan) -> None:
        """Resume from another sink's state for the same table, unless this sink has a commit."""
        if pending_state and self._ledger.last_plan() is None:
            empty_plan = self._plan(
                Batch(-1, self.table.read([]), []), held=[], closed_until=None
            )
            self._commit(-1, empty_plan | pending_state)

    def drain(self) -> list[str]:
        """Commit and return all open partitions. Use after the job has stopped permanently."""
        previous_plan = self._ledger.recover()
        if not (pending := _get_pending_files(previous_plan)):
            return []
        empty_batch = Batch(previous_plan["batch_id"], self.table.read([]), [])
        plan = self._plan(
            empty_batch, pending, closed_until=max(group.due_at for group in pending)
        )
        self._commit(empty_batch.id, previous_plan | plan)
        return sorted({group.partition for group in pending})

    def _prepare(self, batch: Batch, previous_plan: Plan | None) -> Plan:
        progress = self._watermark.advance(
            previous_plan or INITIAL_WATERMARK_STATE, batch.tallies
        )
        return (
            self._plan(
                batch,
                _get_pending_files(previous_plan),
                closed_until=progress["watermark"],
            )
            | progress
        )

    def _plan(
        self, batch: Batch, held: Sequence[_PendingFiles], closed_until: int | None
    ) -> Plan:
        """Stage a batch and plan the commit of all partitions that are due by `closed_until`."""
        table = self.table
        due_at = {group.partition: group.due_at for group in held}
        due_at |= {
            get_row_partition(stats, table.keys): stats.due_at
            for stats in batch.tallies
        }
        incoming_bytes = sum_by_partition(batch.tallies, table.keys, "table_bytes")
        due_partitions = {
            name
            for name in due_at
            if closed_until is not None and due_at[name] <= closed_until
        }
        stored_files = table.stored_files(due_partitions)

        to_commit = [group for group in held if group.partition in due_partitions]
        pending = [group for group in held if group.partition not in due_partitions]
        source_counts = Counter(
            [*incoming_bytes, *stored_files, *(group.partition for group in to_commit)]
        )
        to_move = {
            group for group in to_commit if self._stays_as_is(group, source_counts)
        }
        to_compact = [group for group in to_commit if group not in to_move]

        changes = []
        if incoming_bytes or to_compact:
            change = self._stage(
                batch.rows,
                incoming_bytes,
                to_compact,
                stored_files,
                set(incoming_bytes) - due_partitions,
            )
            changes.append(change)
            pending += self._withheld_pieces(change, due_at)
        for folder in sorted({group.folder for group in to_move}):
            changes.append(self._release(folder, to_move))

        written = {name for change in changes for name in change["written"]}
        return {
            "changes": [self._left_to_policies(change) for change in changes],
            "held": pending,
            "released": sorted({group.folder for group in to_commit}),
            "first": sorted(written.difference(stored_files)),
            "again": sorted(written.intersection(stored_files)),
            "due_since": min(
                (due_at[name] for name in written.difference(stored_files)),
                default=None,
            ),
        }

    def _stays_as_is(
        self, file_group: _PendingFiles, source_counts: Mapping[str, int]
    ) -> bool:
        """Return whether a group of pending files can be moved without a rewrite.

        It can if it is the partition's only data, or if it is large and deduplication is disabled.
        """
        is_large = not is_small_file(file_group.n_bytes, self.table.target_bytes)
        return source_counts[file_group.partition] == 1 or (
            is_large and not self._event_id
        )

    def _stage(
        self,
        df: DataFrame,
        raw_bytes: Mapping[str, int],
        to_compact: Sequence[_PendingFiles],
        stored_files: StoredFiles,
        open_partitions: Iterable[str],
    ) -> StagedChange:
        table = self.table
        df = df.select(table.schema.names)
        compaction_bytes: Counter[str] = Counter()
        for group in to_compact:
            compaction_bytes[group.partition] += group.n_bytes
        if to_compact:
            df = df.unionByName(self._read(to_compact))
        stage = partial(
            table.stage_append,
            stored_bytes=compaction_bytes,
            withholding=open_partitions,
        )
        if not self._event_id:
            return stage(df, stored_files, raw_bytes=raw_bytes)
        if not stored_files:
            return stage(
                deduplicate_events(df, self._event_id),
                stored_files,
                raw_bytes=raw_bytes,
            )
        with cached(
            deduplicate_events(df, self._event_id, table.read(stored_files))
        ) as new_events_df:
            changed_partitions = set(collect_partitions(new_events_df, table.keys))
            return stage(
                new_events_df,
                {
                    name: stored_files[name]
                    for name in changed_partitions.intersection(stored_files)
                },
                raw_bytes={
                    name: raw_bytes[name]
                    for name in changed_partitions.intersection(raw_bytes)
                },
            )

    def _withheld_pieces(
        self, change: StagedChange, due_at: Mapping[str, int]
    ) -> list[_PendingFiles]:
        folder, fs = change["folder"], self.table.files
        listings = run_concurrently(
            lambda name: fs.data_files(f"{folder}/{name}"), change["withheld"]
        )
        return [
            _PendingFiles(name, due_at[name], folder, sum(listings[name].values()))
            for name in listings
        ]

    def _release(self, folder: str, to_move: Iterable[_PendingFiles]) -> StagedChange:
        """Build the change that publishes the file groups in `to_move` staged under `folder`."""
        partitions = {group.partition for group in to_move if group.folder == folder}
        return self.table.change_from(folder, publishes=partitions.__contains__)

    def _left_to_policies(self, change: StagedChange) -> StagedChange:
        """Return the change without the steps that commit policies run after all files move."""
        to_mark = [] if self.table.mark in self.policies else change["marked"]
        return change | {"register": False, "marked": to_mark}

    def _publish(self, plan: Plan) -> None:
        super()._publish(plan)
        if committed := sorted(plan["first"] + plan["again"]):
            for policy in self.policies:
                policy(committed)

    def _tidy(self, plan: Plan) -> None:
        staging_folders = {change["folder"] for change in plan["changes"]}.union(
            plan["released"]
        )
        run_concurrently(
            self.table.scratch.discard,
            staging_folders - {group.folder for group in _get_pending_files(plan)},
        )

    def _read(self, file_groups: Sequence[_PendingFiles]) -> DataFrame:
        root = self.table.scratch.root
        folders = [
            f"{group.folder.removeprefix(f'{root}/')}/{group.partition}"
            for group in file_groups
        ]
        return read_partitions(self.spark, root, self.table.schema, folders)


def _get_pending_files(plan: Plan | None) -> list[_PendingFiles]:
    return [_PendingFiles(*entry) for entry in plan["held"]] if plan else []

"""Incremental reads that resume from the last committed position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions.wire import Kinds
from casewatch.operators.topic import beyond, is_topic
from casewatch.sources.store import Transaction

# A log is treated as a single-partition topic, with seq as the offset.
LOG_PARTITION = 0

_OFFSETS_KEY = "last offset by reader, kind and partition"
_SOURCE_TYPE_KEY = "follows"


@dataclass(frozen=True)
class ConsumerOffsets:
    """The last consumed offset per reader, message kind and partition.

    Seqs and offsets are not comparable, so a site that has consumed a log cannot resume from a
    topic, and vice versa.
    """

    position: dict[str, Any]
    source: str

    @classmethod
    def on(cls, messages: DataFrame, position: dict[str, Any]) -> ConsumerOffsets:
        source = "topic" if is_topic(messages) else "log"
        if (stored_source := position.get(_SOURCE_TYPE_KEY, source)) != source:
            raise ValueError(
                f"this site follows a {stored_source} and can't resume a {source}"
            )
        return cls(position, source)

    def offsets(self, readers: Sequence[str], kinds: Kinds) -> dict[int, int]:
        """Return, per partition, the offset up to which every kind was consumed by some reader."""
        offsets_by_kind = [self._furthest(readers, kind) for kind in kinds]
        common_partitions = set.intersection(*map(set, offsets_by_kind))
        return {
            partition: min(consumed[partition] for consumed in offsets_by_kind)
            for partition in common_partitions
        }

    def may_be_unread(self, readers: Sequence[str], kinds: Kinds) -> Column:
        """Match messages past ``offsets``. Needs no parsing and supports Parquet pushdown."""
        return self.beyond(self.offsets(readers, kinds))

    def is_unread(self, readers: Sequence[str], kinds: Kinds) -> Column:
        """Match messages that none of the readers has consumed, based on their ``kind`` column."""
        conditions = (
            (F.col("kind") == kind) & self.may_be_unread(readers, (kind,))
            for kind in kinds
        )
        return reduce(or_, conditions)

    def beyond(self, offsets: Mapping[int, int]) -> Column:
        if self.source == "topic":
            return beyond(offsets)
        return F.col("seq") > offsets[LOG_PARTITION] if offsets else F.lit(True)

    def advance(self, reader: str, kinds: Kinds, offsets: Mapping[int, int]) -> None:
        for kind in kinds:
            consumed = (
                self.position.setdefault(_OFFSETS_KEY, {})
                .setdefault(reader, {})
                .setdefault(kind, {})
            )
            for partition, offset in offsets.items():
                consumed[str(partition)] = max(
                    offset, consumed.get(str(partition), offset)
                )
                self.position[_SOURCE_TYPE_KEY] = self.source

    def _furthest(self, readers: Sequence[str], kind: str) -> dict[int, int]:
        reader_offsets = (
            self.position.get(_OFFSETS_KEY, {}).get(reader, {}).get(kind, {})
            for reader in readers
        )
        return dict(
            sorted(
                (int(partition), offset)
                for consumed in reader_offsets
                for partition, offset in consumed.items()
            )
        )


def reset_offsets(txn: Transaction, readers: Sequence[str]) -> None:
    """Clear the offsets of the given readers so that they reprocess all messages."""
    offsets_by_reader = txn.position.get(_OFFSETS_KEY, {})
    for reader in readers:
        offsets_by_reader.pop(reader, None)
    if not offsets_by_reader:
        txn.position.pop(_SOURCE_TYPE_KEY, None)


def consume_unread(
    txn: Transaction, position_key: str, df: DataFrame, order_column: str
) -> DataFrame:
    """Return the rows past the stored position and advance it to the maximum ``order_column``."""
    if is_topic(df):
        raise ValueError(
            "one position would skip a lagging partition; use a job that takes topics"
        )
    last_position = txn.position.get(position_key)
    unread = (
        df if last_position is None else df.filter(F.col(order_column) > last_position)
    )
    if (new_position := unread.agg(F.max(order_column)).first()[0]) is not None:
        txn.position[position_key] = new_position
    return unread

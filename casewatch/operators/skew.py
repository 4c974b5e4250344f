"""Joins and hot-key detection for skewed data, where one key may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.sources.scratch import materialize, materialize_with_metric
from casewatch.sources.tables import get_size_in_bytes

BROADCAST_SETTING = "spark.casewatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

_SLICES_PER_PARTITION = 4
_MIN_SLICES = 64
_SAMPLES_PER_SLICE = 32


class HotKeys:
    """The keys of a materialized table that are too large for one task, and their split points.

    Hot keys are detected from a fixed-size sample, so their number depends on the number of shuffle
    partitions and never on the data size. The sample only affects load balancing: results are the
    same for any split points.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = ("0",),
        row_count: int | None = None,
    ):
        row_count = rows.count() if row_count is None else row_count
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample_size = (
            max(_MIN_SLICES, _SLICES_PER_PARTITION * num_partitions)
            * _SAMPLES_PER_SLICE
        )
        self._key_hash = F.expr(f"xxhash64({', '.join(keys)})")
        self._place = f"struct({', '.join(order_by)})"
        split_points = (
            rows.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
            .groupBy(self._key_hash.alias("_key"))
            .agg(F.expr(f"sort_array(collect_list({self._place})) AS seen"))
            .filter(f"size(seen) > {_SAMPLES_PER_SLICE}")
            .selectExpr(
                "_key",
                f"filter(seen, (_, i) -> i > 0 AND i % {_SAMPLES_PER_SLICE} = 0) AS _cuts",
            )
        )
        # Materialize the split points so that every later stage and task retry sees the same ones.
        self._cuts, max_split_count = materialize_with_metric(
            split_points, "max(array_size(_cuts))"
        )
        self.most_cuts = max_split_count or 0

    def is_hot(self) -> Column:
        """Return whether the row's key is hot. Hot keys are few enough to inline in the query plan."""
        return self._key_hash.isin(
            [key for (key,) in self._cuts.select("_key").collect()]
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add ``_cuts``, the ascending split points of the row's key; null if the key is not hot."""
        hashed = rows.withColumn("_key", self._key_hash)
        return hashed.join(F.broadcast(self._cuts), "_key", "left").drop("_key")

    def slice(self, rows: DataFrame) -> DataFrame:
        """Add ``_cuts`` and ``_slice``, the number of split points at or before the row."""
        sliced = self.attach(rows).withColumn("_slice", F.lit(0))
        # Binary search over the split points, setting one bit of the slice index per step.
        for bit in reversed(range(self.most_cuts.bit_length())):
            reached_split = f"get(_cuts, _slice + {2**bit - 1}) <= {self._place}"
            sliced = sliced.withColumn(
                "_slice", F.expr(f"_slice + if({reached_split}, {2**bit}, 0)")
            )
        return sliced


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast."""
    threshold = df.sparkSession.conf.get(
        BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return get_size_in_bytes(df) <= int(threshold)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    table_is_stored: bool = False,
    rows_are_stored: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    The table is materialized and broadcast if it is small enough. Otherwise the join is salted:
    each hot key's rows are spread over as many tasks as they need, and only the table rows for hot
    keys are replicated. Set ``table_is_stored`` or ``rows_are_stored`` to skip materializing a side
    that is already a plain Parquet scan. ``how`` is ``left``, ``inner``, ``left_semi`` or
    ``left_anti``.
    """
    lookup_table = table if table_is_stored else materialize(table)
    if fits_broadcast(lookup_table):
        return rows.join(F.broadcast(lookup_table), list(keys), how)
    rows = rows if rows_are_stored else materialize(rows)
    hot_keys = HotKeys(rows, keys)
    num_salts = "coalesce(array_size(_cuts), 0) + 1L"
    # Salt by the file row index: it separates even identical rows and is stable across task retries.
    salted = hot_keys.attach(rows.selectExpr("*", "_metadata.row_index AS _salt"))
    salted = salted.withColumn("_salt", F.expr(f"pmod(hash(_salt), {num_salts})")).drop(
        "_cuts"
    )
    replicated = hot_keys.attach(lookup_table).selectExpr(
        "*", f"explode(sequence(0L, {num_salts} - 1)) AS _salt"
    )
    return salted.join(replicated.drop("_cuts"), [*keys, "_salt"], how).drop("_salt")


def lookup_materialized(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup`` against a table that is already materialized."""
    return lookup(rows, table, keys, how, table_is_stored=True)


def join_materialized(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows without hot keys to a materialized table, broadcasting the table if it is small."""
    return rows.join(
        F.broadcast(table) if fits_broadcast(table) else table, list(keys), how
    )


def join_updates(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Full outer join a table with its updates. Both must have one row per key.

    Spark can't use a broadcast hash join for a full outer join, so even a few updates would shuffle
    the whole table. Updates estimated to be small are therefore materialized and measured. If they
    fit, they are broadcast and the table is not shuffled.
    """
    if not fits_broadcast(table) and get_size_in_bytes(
        updates
    ) * 10 < get_size_in_bytes(table):
        updates = materialize(updates)
        if fits_broadcast(updates):
            joined = lookup_materialized(table, updates, [key])
            matched_keys = lookup_materialized(
                table.select(key), updates, [key], "left_semi"
            )
            inserts = updates.join(matched_keys, key, "left_anti")
            return joined.unionByName(inserts, allowMissingColumns=True)
    return table.join(updates, key, "full")

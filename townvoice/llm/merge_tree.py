"""Tree aggregation over key ranges with bounded fan-out, returning results to each partition.

The numbers of partitions and key ranges both grow with the corpus. An all-to-all exchange would
produce a quadratic number of ever smaller messages, until overhead dominates. Instead, each
partition writes to a bounded number of coarse ranges. A *relay* merges one coarse range from
several partitions and splits it into finer ranges, level by level. Responses follow the reverse
path and are cogrouped with the messages that each relay received.

A message and its response both store the sender in ``part`` and the key range in ``slice``. A
range at *shift* `s` spans ``2**s`` of the finest ranges.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, shiftright


@dataclass(frozen=True)
class MergeTree:
    """A routing tree over `slices` key ranges, with a fan-out of at most ``2**fan_bits``."""

    slices: int
    fan_bits: int
    tasks: int

    @property
    def shifts(self) -> list[int]:
        """The bit shift of each level, from the level that the partitions write to down to 0."""
        bits = max((self.slices - 1).bit_length(), 1)
        num_levels = math.ceil(bits / self.fan_bits)
        return [bits * level // num_levels for level in reversed(range(num_levels))]

    def exchange(
        self,
        messages: DataFrame,
        relay_fn: Callable[[int, int, pa.Table], pa.Table],
        respond_fn: Callable[[int, int, pa.Table, pa.Table | None], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Route `messages` through the tree and return their responses with the given `schema`.

        `messages` must address ranges at the first of `shifts`. Both callbacks receive the current
        shift, the next shift and one receiver's messages. `relay_fn` returns the next level's
        messages, without a ``part`` column. `respond_fn` also receives the responses to those
        messages, or None at the last level, where it has all the data for its range.
        """
        relay_levels, prev_num_ranges = [], 1
        for shift, next_shift in pairwise(self.shifts):
            num_ranges = math.ceil(self.slices / 2**shift)
            # Match fan-in to fan-out, so that each relay holds about as much data as one sender.
            fan_in = math.ceil(num_ranges / prev_num_ranges)
            prev_num_ranges = num_ranges
            routed = messages.withColumn("relay", expr(f"part div {fan_in:d}"))
            received = self._grouped(routed, "relay", "slice")
            relay_levels.append((shift, next_shift, received))
            messages = received.applyInArrow(
                _with_sender_id(partial(relay_fn, shift, next_shift)), messages.schema
            )

        last_level = self._grouped(messages, "slice")
        responses = last_level.applyInArrow(
            lambda table: respond_fn(0, 0, table, None), schema
        )
        for shift, next_shift, received in reversed(relay_levels):
            routed = responses.withColumn(
                "wide", shiftright("slice", shift - next_shift)
            )
            cogrouped = received.cogroup(self._grouped(routed, "part", "wide"))
            responses = cogrouped.applyInArrow(
                partial(respond_fn, shift, next_shift), schema
            )
        return responses

    def _grouped(self, df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(self.tasks, *keys).groupBy(*keys)


def _with_sender_id(
    relay_fn: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap `relay_fn` to add the relay's id to its outgoing messages as the ``part`` column."""

    def wrapper(received: pa.Table) -> pa.Table:
        outgoing = relay_fn(received)
        return outgoing.add_column(
            0, "part", pa.repeat(received["relay"][0], len(outgoing))
        )

    return wrapper

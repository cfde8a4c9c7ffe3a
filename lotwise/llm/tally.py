"""Corpus-wide aggregation by key, with the results routed back to each block.

Several operators need a corpus-wide aggregate for every n-gram of every document. A plain join
would shuffle one row per occurrence twice and send all occurrences of a common n-gram to one task.
Instead, each block requests each distinct key once. Requests are packed into binary columns and
hash-partitioned into shards. Responses preserve the request order, so they can omit the keys.

A hot key still has one entry per block. With more than ``BLOCKS_PER_GROUP`` blocks, each group of
blocks (the ``district`` column) therefore pre-aggregates its requests and acts as a single block.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from lotwise.llm.arrays import (
    to_binary_column,
    from_binary_column,
    hash_to_bucket,
    run_offsets,
)
from lotwise.llm.blocks import Block, Blocks
from lotwise.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    shard_count,
    materialize_rows,
)

KEYS_PER_SHARD = 1 << 20
BLOCKS_PER_GROUP = 100_000

_ROUTING_SCHEMA = "shard long, block long, kind int"
_REQUEST_SCHEMA = f"{_ROUTING_SCHEMA}, keys binary, values binary"
_RESPONSE_SCHEMA = (
    f"{_ROUTING_SCHEMA}, totals binary, shard_keys long, shard_total long"
)


def aggregate_by_key(
    blocks: Blocks,
    extract_entries: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    bytes_per_key: int,
    combine: np.ufunc = np.add,
) -> DataFrame:
    """Aggregate values by key across all blocks. Read a block's results with ``read_block_totals``.

    ``extract_entries`` returns a block's sorted, distinct 64-bit hashes and an integer for each.
    ``bytes_per_key`` estimates the bytes of text per key. The result has one row per block and
    shard, which also includes the shard's number of keys with a nonzero total (``shard_keys``) and
    the aggregate over the whole shard (``shard_total``).
    """
    num_shards = shard_count(
        blocks.spark, blocks.text_bytes / bytes_per_key, KEYS_PER_SHARD
    )

    def build_requests(block):
        keys, values = extract_entries(block)
        shard_ids = hash_to_bucket(keys, num_shards)
        offsets = run_offsets(shard_ids)
        return _questions(
            shard_ids[offsets[:-1]], block.number, block.kind, keys, values, offsets
        )

    def aggregate_shard(requests):
        merged = _MergedRequests(requests, combine)
        totals = merged.values
        return merged.answers(totals, np.count_nonzero(totals), combine.reduce(totals))

    def pre_aggregate_group(requests):
        merged = _MergedRequests(requests, combine)
        shard_id, group_id = _first_row_values(requests, "shard", "district")
        offsets = np.array([0, len(merged.keys)])
        return _questions([shard_id], group_id, 0, merged.keys, merged.values, offsets)

    def distribute_group_totals(requests, group_response):
        shard_stats = _first_row_values(group_response, "shard_keys", "shard_total")
        return _MergedRequests(requests, combine).answers(
            read_block_totals(group_response), *shard_stats
        )

    requests_df = blocks.map(build_requests, _REQUEST_SCHEMA)
    num_groups = -(-blocks.count // BLOCKS_PER_GROUP)
    if num_groups <= 1:
        return map_groups(requests_df, ["shard"], aggregate_shard, _RESPONSE_SCHEMA)
    group_cols = ["shard", "district"]
    requests_df = materialize_rows(
        requests_df.withColumn("district", pmod(xxhash64("block"), num_groups)),
        "questions",
    )
    partial_df = map_groups(
        requests_df, group_cols, pre_aggregate_group, _REQUEST_SCHEMA
    )
    totals_df = map_groups(
        partial_df, ["shard"], aggregate_shard, _RESPONSE_SCHEMA
    ).withColumnRenamed("block", "district")
    return map_cogroups(
        requests_df, totals_df, group_cols, distribute_group_totals, _RESPONSE_SCHEMA
    )


def read_block_totals(responses: pa.Table) -> np.ndarray:
    """Return one block's totals from ``aggregate_by_key``, in the order of its keys."""
    return from_binary_column(responses.sort_by("shard")["totals"], np.int64)[0]


def _first_row_values(table: pa.Table, *columns: str) -> list[int]:
    return [table[column][0].as_py() for column in columns]


def _questions(
    shard_ids: np.ndarray | list[int],
    block_id: int,
    kind: int,
    keys: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
) -> Columns:
    return {
        "shard": shard_ids,
        "block": np.full(len(shard_ids), block_id),
        "kind": np.full(len(shard_ids), kind),
        "keys": to_binary_column(keys, offsets),
        "values": to_binary_column(values.astype(np.int64), offsets),
    }


class _MergedRequests:
    """Requests to one shard, merged into sorted distinct ``keys`` and their aggregated ``values``."""

    def __init__(self, requests: pa.Table, combine: np.ufunc) -> None:
        self._questions = requests
        keys, self._bounds = from_binary_column(requests["keys"], np.uint64)
        self._order = np.argsort(keys, kind="stable")
        keys = keys[self._order]
        values = from_binary_column(requests["values"], np.int64)[0]
        self._runs = run_offsets(keys)
        self.keys = keys[self._runs[:-1]]
        self.values = combine.reduceat(values[self._order], self._runs[:-1])

    def answers(
        self, totals_by_key: np.ndarray, shard_keys: int, shard_total: int
    ) -> Columns:
        """Build one response per request, containing the totals for its keys in request order."""
        requests = self._questions
        ordered_totals = np.empty(len(self._order), np.int64)
        ordered_totals[self._order] = np.repeat(totals_by_key, np.diff(self._runs))
        return {
            "shard": requests["shard"],
            "block": requests["block"],
            "kind": requests["kind"],
            "totals": to_binary_column(ordered_totals, self._bounds),
            "shard_keys": np.full(len(requests), shard_keys),
            "shard_total": np.full(len(requests), shard_total),
        }

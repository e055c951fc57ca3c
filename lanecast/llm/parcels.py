"""Route n-gram requests from document blocks to their shards, and route the responses back.

A sender batches its distinct n-grams into one *request* per receiver and gets two bytes back per
n-gram. With very many shards, requests would be tiny, and the shard owning a frequent n-gram would
receive one from every block. Each sender is therefore limited to ``fan_out`` receivers. A *relay*
covers a range of shards: it merges requests from a few senders, sums their counts and repartitions
them into narrower ranges. The hop count is logarithmic in corpus size; per-task load is constant.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lanecast.llm.arrays import (
    from_bytes,
    splitmix64,
    lengths_to_offsets,
    run_ids_from_starts,
    run_starts,
    to_bytes,
)
from lanecast.llm.execution import Columns, arrow_schema, as_batch, as_table, store
from lanecast.llm.token_blocks import Block, distinct_rows, pack, unpack
from lanecast.sources.storage import release

# A response keeps the sender and receiver of its request.
MESSAGE_SCHEMA = "sender long, receiver long, content binary"


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each row of word ids."""
    keys = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        keys = splitmix64(keys + np.asarray(column, np.uint64))
    return (keys >> 1).view(np.int64)


def index_contexts(ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the context keys of sorted n-grams, and each n-gram's index into those keys."""
    starts = run_starts(*ngrams[:-1])
    return hash_rows([column[starts] for column in ngrams[:-1]]), run_ids_from_starts(
        starts, len(ngrams[0])
    )


@dataclass(frozen=True)
class ShardRouting:
    """Sharding scheme for n-grams of one order. Hot contexts (``busy_keys``) are sorted by key.

    For a corpus ``copies`` times the size the shards were built for, senders are spread across
    that many replicas of each receiver. Replica ``c`` of shard ``s`` is receiver ``s * copies + c``.
    """

    order: int
    shards: int
    fan_out: int
    part_tokens: int
    busy_keys: np.ndarray
    busy_totals: np.ndarray
    copies: int = 1

    @property
    def spans(self) -> list[int]:
        """Number of shards a receiver covers at each hop. The last value is always 1."""
        hops = next(hops for hops in count(1) if self.fan_out**hops >= self.shards)
        base = next(base for base in count(1) if base**hops >= self.shards)
        return [base**remaining_hops for remaining_hops in reversed(range(hops))]

    def find_busy(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of hot contexts in ``keys`` and their positions in ``busy_keys``."""
        slots = np.searchsorted(self.busy_keys, keys)
        rows = np.flatnonzero(np.append(self.busy_keys, -1)[slots] == keys)
        return rows, slots[rows]

    def _deal(
        self, ngrams: Sequence[np.ndarray], span: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that stably sort the n-grams by shard range, and the sorted ranges."""
        keys, context_indices = index_contexts(ngrams)
        num_splits, (hot_contexts, slots) = np.ones(
            len(keys), np.int64
        ), self.find_busy(keys)
        num_splits[hot_contexts] = self.busy_totals[slots] // self.part_tokens + 1
        shards = (keys % self.shards)[context_indices]
        num_splits = num_splits[context_indices]
        rows = np.flatnonzero(num_splits > 1)
        shards[rows] = (
            shards[rows] + ngrams[-1][rows] % num_splits[rows]
        ) % self.shards
        ranges = (shards // span).astype(np.min_scalar_type(self.shards // span))
        sort_order = np.argsort(ranges, kind="stable")
        return sort_order, ranges[sort_order]

    def wrap(
        self,
        sender: int,
        ngrams: Sequence[np.ndarray],
        counts: np.ndarray,
        hop: int = 0,
    ) -> Columns:
        """Build the requests for a sender's sorted, distinct n-grams and their training counts."""
        span, columns = self.spans[hop], [*ngrams, counts]
        sort_order, ranges = self._deal(ngrams, span)
        starts = run_starts(ranges)
        content = [
            pack([x.take(rows) for x in columns])
            for rows in np.split(sort_order, starts[1:])
        ]
        # Every hop has as many receivers as the final hop, so a relay gets about one shard's load.
        receivers_per_range = span * self.copies
        receivers = (
            ranges[starts].astype(np.int64) * receivers_per_range
            + hash_rows([[sender]]) % receivers_per_range
        )
        return {
            "sender": np.full(len(starts), sender),
            "receiver": receivers,
            "content": content,
        }

    def unwrap(
        self, ngrams: Sequence[np.ndarray], responses: pa.Table, hop: int = 0
    ) -> np.ndarray:
        """Extract each n-gram's two codes from the responses to requests built by :meth:`wrap`."""
        payloads = responses.sort_by("receiver")["content"].combine_chunks()
        codes = np.empty((len(ngrams[0]), 2), np.uint8)
        codes[self._deal(ngrams, self.spans[hop])[0]] = to_bytes(payloads)[0].reshape(
            -1, 2
        )
        return codes


class MergedRequests:
    """One receiver's requests, merged into sorted, distinct n-grams with summed counts."""

    def __init__(self, requests: pa.Table):
        tables = [unpack(content.as_py()) for content in requests["content"]]
        self._offsets, tables = lengths_to_offsets(
            [table.shape[1] for table in tables]
        ), np.hstack(tables)
        self._addresses = {
            name: requests[name].combine_chunks() for name in ("sender", "receiver")
        }
        self.receiver = requests["receiver"][0].as_py()
        self.grams, self._places = distinct_rows(tables[:-1])
        self.counts = np.bincount(self._places, tables[-1]).astype(np.int64)

    def answer(self, codes: np.ndarray) -> Columns:
        """Build a response to each request, given the two codes for each n-gram in ``grams``."""
        content = from_bytes(codes.take(self._places, axis=0), 2 * self._offsets)
        return self._addresses | {"content": content}


def _route_first_hop(blocks: DataFrame, routing: ShardRouting) -> DataFrame:
    schema = arrow_schema(MESSAGE_SCHEMA)

    def route_block(row: pa.RecordBatch) -> pa.RecordBatch:
        block = Block.from_row(row)
        ngrams, token_to_ngram = block.grams(routing.order)
        training_indices = token_to_ngram[np.repeat(block.training, block.lengths)]
        counts = np.bincount(training_indices, minlength=len(ngrams[0]))
        return as_batch(routing.wrap(row["block"][0].as_py(), ngrams, counts), schema)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            route_block(batch[row:]) for batch in batches for row in range(len(batch))
        )

    return blocks.mapInArrow(route_partition, MESSAGE_SCHEMA)


def _relay_requests(requests: DataFrame, routing: ShardRouting, hop: int) -> DataFrame:
    schema = arrow_schema(MESSAGE_SCHEMA)

    def forward_requests(request_table: pa.Table) -> pa.Table:
        merged = MergedRequests(request_table)
        return as_table(
            routing.wrap(merged.receiver, merged.grams, merged.counts, hop), schema
        )

    return requests.groupBy("receiver").applyInArrow(forward_requests, MESSAGE_SCHEMA)


def _relay_responses(
    requests: DataFrame, responses: DataFrame, routing: ShardRouting, hop: int
) -> DataFrame:
    schema = arrow_schema(MESSAGE_SCHEMA)

    def forward_responses(
        request_table: pa.Table, response_table: pa.Table
    ) -> pa.Table:
        merged = MergedRequests(request_table)
        return as_table(
            merged.answer(routing.unwrap(merged.grams, response_table, hop)), schema
        )

    by_relay = requests.groupBy("receiver").cogroup(responses.groupBy("sender"))
    return by_relay.applyInArrow(forward_responses, MESSAGE_SCHEMA)


class NgramExchange:
    """Routes each block's n-grams to their shards. ``parcels`` holds the final-hop requests."""

    def __init__(self, blocks: DataFrame, routing: ShardRouting):
        self._routing, self._relayed = routing, {}
        self.parcels = _route_first_hop(blocks, routing)
        for hop in range(1, len(routing.spans)):
            self._relayed[hop] = store(self.parcels)
            self.parcels = _relay_requests(self._relayed[hop], routing, hop)

    def carry_back(self, responses: DataFrame) -> DataFrame:
        """Route the shards' materialized responses back to the blocks, ending the exchange."""
        for hop, requests in reversed(self._relayed.items()):
            responses, prev_responses = (
                store(_relay_responses(requests, responses, self._routing, hop)),
                responses,
            )
            release(requests, prev_responses)
        return responses

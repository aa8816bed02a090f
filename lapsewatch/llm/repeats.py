"""Find fingerprints that occur more than once in a corpus, shuffling only a few bytes per fingerprint.

A corpus has about as many fingerprints as words, so one row per fingerprint is too expensive. Instead, they are packed
into messages and shuffled to *shards*, which send the duplicates they find to each document's *owner partition*. Each
chunk of documents is deduplicated map-side, so only one representative per fingerprint is shuffled, and shards also
deduplicate incrementally as messages arrive. No task holds every occurrence of a fingerprint, even for hot keys.

Packing is only efficient when messages hold many items, so a task's fan-out is limited to a few thousand destinations.
Beyond that, it sends to *bundles* of destinations, and a relay stage merges and redistributes many senders' messages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.kernels.ragged import (
    from_strings,
    lengths_to_offsets,
    to_lists,
    to_strings,
)
from lapsewatch.llm.kernels.varints import decode, encode
from lapsewatch.llm.kernels.words import chunks, mix64

MARKS_PER_SHARD = 2**20
MAX_FAN_OUT = 2048
MAX_TASKS = 2**17

_SHARDS_PER_OWNER_PARTITION = 3
_MESSAGE_SCHEMA = "to int, kind byte, count long, keys binary, owners binary, places binary, onward binary"
# Message kinds: fingerprints to deduplicate, positions of duplicates, or per-document fingerprint counts.
_MARKS, _FINDINGS, _CENSUS = range(3)
_REPORTED = -1

Batches = Iterator[pa.RecordBatch]


class Fingerprints(NamedTuple):
    """Fingerprints of a chunk of texts, ordered by text.

    ``rows`` holds each fingerprint's text index and ``places`` its position in that text. Two fingerprints are equal
    if their ``keys`` (unsigned, of any width) and 32-bit ``routes`` match. Across chunks, routes are only compared
    through the shard they select.
    """

    rows: np.ndarray
    places: np.ndarray
    keys: np.ndarray
    routes: np.ndarray


def build_short_fingerprints(
    row_indices: np.ndarray, places: np.ndarray, hashes: np.ndarray
) -> Fingerprints:
    """Build four-byte fingerprints, with a false positive rate of about 1 in 4,000 and no false negatives."""
    return Fingerprints(
        row_indices, places, hashes.astype(np.uint32), (hashes >> 32).astype(np.uint32)
    )


def find_repeated_fingerprints(
    texts_df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Fingerprints],
    estimated_count: int,
    spare_first: bool,
) -> DataFrame:
    """Return each document's ``doc_id``, fingerprint count (``n_marks``) and duplicate positions (``places``).

    If ``spare_first`` is set, the occurrence with the smallest id and position is omitted. ``estimated_count`` is the
    approximate total number of fingerprints. Each partition of ``texts_df`` must be sorted by id, so that a retried
    task produces the same chunks.
    """
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, estimated_count // MARKS_PER_SHARD + 1)
    search = DuplicateSearch(
        fingerprint_fn,
        n_shards,
        max(parallelism, n_shards // _SHARDS_PER_OWNER_PARTITION),
        spare_first,
    )
    shard_results_df = _shuffle_messages(
        texts_df.mapInArrow(search.send, _MESSAGE_SCHEMA),
        search.shards,
        search.settle_shard,
        _MESSAGE_SCHEMA,
    )
    return _shuffle_messages(
        shard_results_df,
        search.homes,
        search.gather,
        "doc_id long, n_marks long, places array<int>",
    )


class DuplicateSearch(NamedTuple):
    """Task functions for the three stages: emit fingerprints, deduplicate by shard and aggregate by document."""

    marks_of: Callable[[pa.RecordBatch], Fingerprints]
    shards: int
    homes: int
    spare_first: bool

    def send(self, batches: Batches) -> Batches:
        """Fingerprint and deduplicate each chunk, and emit the resulting messages.

        A task has only one output, so messages for an owner partition pass through the shard with the same index.
        """
        for chunk in chunks(batches):
            doc_ids = chunk["doc_id"].to_numpy()
            fingerprints = self.marks_of(chunk)
            owners = doc_ids[fingerprints.rows]
            full_keys = fingerprints.keys ^ (
                fingerprints.routes.astype(np.uint64) << 32
            )
            duplicate_messages, keep_mask, places = self._settle(
                full_keys, owners, fingerprints.places, self.shards
            )
            yield self._homeward(
                _CENSUS,
                doc_ids,
                np.bincount(fingerprints.rows, minlength=len(doc_ids)),
                self.shards,
            )
            yield duplicate_messages
            shard_ids = fingerprints.routes[keep_mask] % np.uint32(self.shards)
            yield _pack_messages(
                _MARKS,
                self.shards,
                shard_ids,
                owners[keep_mask],
                places,
                fingerprints.keys[keep_mask],
            )

    def settle_shard(self, batches: Batches) -> Batches:
        buffer = []
        n_buffered = 0
        buffer_limit = 2 * MARKS_PER_SHARD
        for batch in batches:
            yield batch.filter(pc.not_equal(batch["kind"], _MARKS))
            if len(messages := batch.filter(pc.equal(batch["kind"], _MARKS))):
                owners, places = _unpack_owners_and_positions(messages)
                buffer.append((_unpack_keys(messages, len(owners)), owners, places))
                n_buffered += len(owners)
            if n_buffered > buffer_limit:
                keys, owners, places = map(np.concatenate, zip(*buffer))
                duplicate_messages, keep_mask, places = self._settle(
                    keys, owners, places, self.homes
                )
                buffer = [(keys[keep_mask], owners[keep_mask], places)]
                n_buffered = len(places)
                buffer_limit = max(buffer_limit, 2 * n_buffered)
                yield duplicate_messages
        if buffer:
            yield self._settle(*map(np.concatenate, zip(*buffer)), self.homes)[0]

    def gather(self, batches: Batches) -> Batches:
        if input_batches := list(batches):
            messages = pa.Table.from_batches(input_batches)
            doc_ids, n_fingerprints = _unpack_owners_and_positions(
                messages.filter(pc.equal(messages["kind"], _CENSUS))
            )
            owners, places = _unpack_owners_and_positions(
                messages.filter(pc.equal(messages["kind"], _FINDINGS))
            )
            id_order = np.argsort(doc_ids)
            owner_order = np.argsort(owners, kind="stable")
            offsets = np.append(
                np.searchsorted(owners[owner_order], doc_ids[id_order]), len(owners)
            )
            position_lists = to_lists(places[owner_order].astype(np.int32), offsets)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[id_order],
                    "n_marks": n_fingerprints[id_order],
                    "places": position_lists,
                }
            )

    def _settle(
        self,
        keys: np.ndarray,
        owners: np.ndarray,
        places: np.ndarray,
        n_destinations: int,
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        """Deduplicate fingerprints by key.

        Return messages reporting the duplicates, a mask of the retained representatives, and their updated positions.
        """
        order = np.argsort(keys)
        sorted_keys = keys[order]
        is_duplicate = np.zeros(len(keys), bool)
        is_duplicate[1:] = sorted_keys[1:] == sorted_keys[:-1]
        is_duplicate[:-1] |= is_duplicate[1:]
        duplicate_idx = order[is_duplicate]
        if self.spare_first:
            duplicate_idx = duplicate_idx[
                np.lexsort(
                    (places[duplicate_idx], owners[duplicate_idx], keys[duplicate_idx])
                )
            ]
        drop_idx = duplicate_idx[1:][
            keys[duplicate_idx[1:]] == keys[duplicate_idx[:-1]]
        ]
        report_idx = (
            drop_idx
            if self.spare_first
            else duplicate_idx[places[duplicate_idx] != _REPORTED]
        )
        report_idx = report_idx[np.argsort(owners[report_idx])]
        duplicate_messages = self._homeward(
            _FINDINGS, owners[report_idx], places[report_idx], n_destinations
        )
        keep_mask = np.ones(len(keys), bool)
        places = places.copy()
        keep_mask[drop_idx], places[report_idx] = False, _REPORTED
        return duplicate_messages, keep_mask, places[keep_mask]

    def _homeward(
        self, kind: int, owners: np.ndarray, places: np.ndarray, n_destinations: int
    ) -> pa.RecordBatch:
        """Build messages for the owner partitions, packed for a next stage with ``n_destinations`` destinations."""
        return _pack_messages(
            kind,
            n_destinations,
            mix64(owners.view(np.uint64)) % np.uint64(self.homes),
            owners,
            places,
        )


def _compute_bundle_size(n_destinations: int) -> int:
    """Return 1 if within the fan-out limit, otherwise a size that gives senders and relays the same fan-out."""
    return 1 if n_destinations <= MAX_FAN_OUT else math.isqrt(n_destinations) + 1


def _shuffle_messages(
    messages_df: DataFrame,
    n_destinations: int,
    handle: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``handle`` to each destination's messages. Above ``MAX_TASKS``, a task processes several in sequence."""
    n_tasks = min(n_destinations, MAX_TASKS)
    if (bundle_size := _compute_bundle_size(n_destinations)) > 1:
        # Salt by sender partition, so a bundle has as many relays as tasks and each serves a subset of the senders.
        salt = F.spark_partition_id() % max(1, bundle_size * n_tasks // n_destinations)
        relay_df = messages_df.repartition(n_tasks, "to", salt).sortWithinPartitions(
            "to", "kind"
        )
        messages_df = relay_df.mapInArrow(
            partial(_map_sorted_groups, names=("to", "kind"), handle=_relay_messages),
            _MESSAGE_SCHEMA,
        )
    partitioned_df = messages_df.repartitionById(n_tasks, "to")
    if n_tasks < n_destinations:
        partitioned_df = partitioned_df.sortWithinPartitions("to")
        handle = partial(_map_sorted_groups, names=("to",), handle=handle)
    return partitioned_df.mapInArrow(handle, schema)


def _map_sorted_groups(
    batches: Batches, names: tuple[str, ...], handle: Callable[[Batches], Batches]
) -> Batches:
    """Stream each group of consecutive rows with equal values in the ``names`` columns through ``handle``."""

    def iter_group_slices() -> Batches:
        for batch in batches:
            group_starts = np.flatnonzero(
                np.diff([batch[name].to_numpy() for name in names], prepend=-1).any(
                    axis=0
                )
            )
            yield from (
                batch[start:end] for start, end in pairwise([*group_starts, len(batch)])
            )

    for _, group in groupby(
        iter_group_slices(),
        lambda batch_slice: [batch_slice[name][0] for name in names],
    ):
        yield from handle(group)


def _relay_messages(batches: Batches) -> Batches:
    """Redistribute one bundle's messages of one kind in shard-sized batches. Unbundled messages pass through."""
    buffer, n_buffered = [], 0
    for batch in batches:
        yield batch.filter(batch["onward"].is_null())
        buffer.append(batch.filter(batch["onward"].is_valid()))
        if (
            n_buffered := n_buffered + buffer[-1]["count"].to_numpy().sum()
        ) > MARKS_PER_SHARD:
            yield _split_bundle(pa.concat_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _split_bundle(pa.concat_batches(buffer))


def _split_bundle(messages: pa.RecordBatch) -> pa.RecordBatch:
    kind = messages["kind"][0].as_py()
    to = messages["to"][0].as_py() + decode(from_strings(messages["onward"])[0])
    return _pack_messages(
        kind,
        1,
        to,
        *_unpack_owners_and_positions(messages),
        _unpack_keys(messages, len(to)) if kind == _MARKS else None,
    )


def _pack_messages(
    kind: int,
    n_destinations: int,
    to: np.ndarray,
    owners: np.ndarray,
    places: np.ndarray,
    keys: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Pack items into one message per destination or per bundle.

    A bundle's message is addressed to its first destination, and ``onward`` holds each item's offset from it.
    Owner ids are delta-encoded, and positions are shifted to be non-negative.
    """
    bundle_size = _compute_bundle_size(n_destinations)
    bundle_offsets = None
    if bundle_size > 1:
        to, bundle_offsets = to - to % bundle_size, (to % bundle_size).astype(np.int64)
    order = np.argsort(to.astype(np.min_scalar_type(to.max(initial=0))), kind="stable")
    to = to[order].astype(np.int32)
    owners = owners[order]
    starts = np.flatnonzero(np.diff(to, prepend=-1))
    bounds = np.append(starts, len(order))
    owner_deltas = np.diff(owners, prepend=0)
    owner_deltas[starts] = owners[starts]
    payloads = dict.fromkeys(
        ("keys", "owners", "places", "onward"), pa.nulls(len(starts))
    )
    if keys is not None:
        payloads["keys"] = to_strings(
            keys[order].view(np.uint8), bounds * keys.itemsize
        )
    varint_fields = {"owners": owner_deltas, "places": places[order] - _REPORTED} | (
        {"onward": bundle_offsets[order]} if bundle_size > 1 else {}
    )
    for name, values in varint_fields.items():
        data, offsets = encode(values)
        payloads[name] = to_strings(data, offsets[bounds])
    columns = {
        "to": to[starts],
        "kind": np.full(len(starts), kind, np.int8),
        "count": np.diff(bounds),
    }
    return pa.record_batch(
        columns
        | {name: payload.cast(pa.binary()) for name, payload in payloads.items()}
    )


def _unpack_owners_and_positions(
    messages: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the owner document ids and positions from packed messages."""
    counts = messages["count"].to_numpy()
    prefix_sums = lengths_to_offsets(decode(from_strings(messages["owners"])[0]))
    owners = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(counts)[:-1]], counts
    )
    return owners, decode(from_strings(messages["places"])[0]) + _REPORTED


def _unpack_keys(messages: pa.RecordBatch, count: int) -> np.ndarray:
    data, _ = from_strings(messages["keys"])
    return data.view(f"u{len(data) // count}")

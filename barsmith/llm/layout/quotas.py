"""Assign a bounded number of document buckets (*lots*) to shards, keeping each shard within its quota."""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple


class Move(NamedTuple):
    """A proposed move of bucket ``lot``, of total ``size``, between shards. It reduces the edge cut by ``gain``."""

    lot: int
    source: int
    target: int
    size: int
    gain: int


def assign_balanced_shards(
    sizes: Mapping[int, int], loads: Sequence[int]
) -> tuple[dict[int, int], list[int]]:
    """Assign each bucket, largest first, to the least loaded shard. Return the assignments and the new loads."""
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    shard_by_bucket = {}
    for bucket in sorted(sizes, key=lambda bucket: (-sizes[bucket], bucket)):
        load, shard_by_bucket[bucket] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[bucket], shard_by_bucket[bucket]))
    return shard_by_bucket, [
        load for load, _ in sorted(load_heap, key=lambda entry: entry[1])
    ]


def select_moves_within_quotas(
    moves: Iterable[Move], loads: Sequence[int], floor: float, ceiling: float
) -> tuple[list[int], list[int]]:
    """Return the buckets that may move and the new loads, without creating or worsening any quota violation.

    All moves are accepted initially so that opposite flows cancel out. For each overloaded or underloaded shard, the
    moves with the lowest gain per unit of size are then reverted.
    """
    accepted, new_loads = set(), list(loads)
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for move in sorted(
        moves, key=lambda move: (-move.gain / max(move.size, 1), move.lot)
    ):
        accepted.add(move.lot)
        incoming[move.target].append(move)
        outgoing[move.source].append(move)
        new_loads[move.source] -= move.size
        new_loads[move.target] += move.size
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        if min(floor, loads[shard]) <= new_loads[shard] <= max(ceiling, loads[shard]):
            continue
        move = (incoming if new_loads[shard] > loads[shard] else outgoing)[shard].pop()
        pending_shards += [move.source, move.target]
        if move.lot in accepted:
            accepted.remove(move.lot)
            new_loads[move.source] += move.size
            new_loads[move.target] -= move.size
    return sorted(accepted), new_loads

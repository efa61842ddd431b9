"""A double-array trie over bytes (Aoe, "An efficient digital search algorithm by using a double-array structure")."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where node ``n`` transitions on byte ``b`` to slot ``base[n] + b`` if that slot's ``check`` is ``n``.

    The root is node 0. ``value`` holds the value of the key ending at each node, or -1 for non-terminal nodes.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie breadth-first, using first-fit slot allocation for each node's children."""
        children = defaultdict(set)
        for key in entries:
            for length, byte in enumerate(key):
                children[key[:length]].add(byte)
        occupied = bytearray(b"\1" + bytes(2 * _ALPHABET_SIZE))
        search_from = defaultdict(int)
        bases, parents, values = {}, {}, {}
        queue = deque([(b"", 0)])
        while queue:
            prefix, node = queue.popleft()
            values[node] = entries.get(prefix, -1)
            if not (labels := sorted(children.get(prefix, ()))):
                continue
            # Skip gaps already rejected for a node with the same number of children.
            slot = occupied.index(0, max(labels[0], search_from[len(labels)]))
            while any(occupied[slot - labels[0] + label] for label in labels):
                slot = occupied.index(0, slot + 1)
            search_from[len(labels)], bases[node] = slot, slot - labels[0]
            occupied.extend(bytes(max(0, slot + 3 * _ALPHABET_SIZE - len(occupied))))
            for label in labels:
                child = bases[node] + label
                occupied[child], parents[child] = 1, node
                queue.append((prefix + bytes([label]), child))

        def to_dense_array(values_by_node: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(values_by_node)] = list(values_by_node.values())
            return array

        return cls(
            to_dense_array(bases, 0),
            to_dense_array(parents, -1),
            to_dense_array(values, -1),
        )

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, starts, values)`` for the keys found in ``data``, in order of increasing length.

        Traversal is vectorised over all start positions. A match at position ``i`` is at most ``max_lengths[i]`` long.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            slots = self.base[nodes] + data[starts + length]
            active = np.flatnonzero(self.check[slots] == nodes)
            starts = starts[active]
            nodes = slots[active]
            length = length + 1
            values = self.value[nodes]
            matched = np.flatnonzero(values >= 0)
            yield length, starts[matched], values[matched]
            active = np.flatnonzero(max_lengths[starts] > length)
            starts, nodes = starts[active], nodes[active]

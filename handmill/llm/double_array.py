"""Double-array trie (Aoe, 1989) for byte strings, with vectorised matching at all text offsets."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_BYTE_VALUES = 256
# Only this many trailing slots are searched for free space, which keeps build time linear.
_SLOT_SEARCH_SIZE = 1024


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Trie in which byte b transitions from node n to `base[n] + b` if that node's `check` is n.

    The root is node 0. `value` holds the value of the key that ends at a node, or -1.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1" + bytes(2 * _BYTE_VALUES))
        stack = [(0, 0, sorted(values))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node], keys = values[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                base[node] = _allocate_slots(occupied, list(children))
            for byte, child_keys in children.items():
                check[base[node] + byte] = node
                stack.append((base[node] + byte, depth + 1, child_keys))
        size = len(occupied)
        return cls(
            _to_dense_array(base, size, 0),
            _to_dense_array(check, size, -1),
            _to_dense_array(value, size, -1),
        )

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (starts, stops, values) arrays for all keys found in `data`, shortest first.

        A match that starts at offset i must end at or before `limits[i]`.
        """
        starts = np.arange(len(data), dtype=np.int32)
        nodes, stops = np.zeros_like(starts), starts
        while len(starts):
            children = self.base[nodes] + data[stops]
            exists = self.check[children] == nodes
            starts = starts[exists]
            stops = stops[exists] + 1
            nodes = children[exists]
            values = self.value[nodes]
            is_key = values >= 0
            yield starts[is_key], stops[is_key], values[is_key]
            in_bounds = stops < limits[starts]
            starts = starts[in_bounds]
            stops = stops[in_bounds]
            nodes = nodes[in_bounds]


def _allocate_slots(occupied: bytearray, labels: list[int]) -> int:
    """Reserve a free slot per label and return their common base. Labels must be ascending."""
    slot = occupied.find(0, max(labels[0], len(occupied) - _SLOT_SEARCH_SIZE))
    while any(occupied[slot - labels[0] + label] for label in labels):
        slot = occupied.find(0, slot + 1)
    base = slot - labels[0]
    for label in labels:
        occupied[base + label] = 1
    occupied.extend(bytes(max(0, base + 3 * _BYTE_VALUES - len(occupied))))
    return base


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array

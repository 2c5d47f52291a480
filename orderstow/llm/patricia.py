"""Task-local compressed radix trie that tracks the minimum id and the row count for each byte string."""

import heapq
import io
import pickle
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from orderstow.sources.task_files import resolve_path

# Memory overhead of a leaf and its parent branch node, excluding their labels.
_BYTES_PER_KEY = 600


class Owner(NamedTuple):
    """Aggregate stored in a terminal node. ``keep_id`` is None until a row with a non-null id is seen."""

    keep_id: int | None
    group_size: int

    def merged(self, other: "Owner") -> "Owner":
        ids = [
            keep_id for keep_id in (self.keep_id, other.keep_id) if keep_id is not None
        ]
        return Owner(min(ids, default=None), self.group_size + other.group_size)


class _Node:
    __slots__ = ("label", "children", "owner")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[bytes, _Node] = {}
        self.owner: Owner | None = None


class PatriciaTrie:
    """In-memory trie partitioned into subtrees by the first byte of each key. The empty key has its own subtree."""

    def __init__(self):
        self._subtrees: dict[bytes, _Node] = {}
        self.subtree_bytes: Counter[bytes] = Counter()
        self.held_bytes = 0

    def insert(self, key: bytes, owner: Owner) -> None:
        siblings, depth = self._subtrees, 0
        while True:
            branch = key[depth : depth + 1]
            node = siblings.get(branch)
            if node is None:
                node = siblings[branch] = _Node(key[depth:])
                self._grow(key, len(node.label))
            elif not key.startswith(node.label, depth):
                node = siblings[branch] = _split_node(node, memoryview(key)[depth:])
            siblings = node.children
            depth = depth + len(node.label)
            if depth == len(key):
                break
        if node.owner is None:
            self._grow(key, _BYTES_PER_KEY)
        node.owner = owner if node.owner is None else node.owner.merged(owner)

    def take_subtree(self, first_byte: bytes) -> Iterator[tuple[bytes, Owner]]:
        """Remove a subtree and yield its entries in key order."""
        self.held_bytes -= self.subtree_bytes.pop(first_byte, 0)
        stack = (
            [(0, self._subtrees.pop(first_byte))]
            if first_byte in self._subtrees
            else []
        )
        key = bytearray()
        while stack:
            depth, node = stack.pop()
            key[depth:] = node.label
            if node.owner is not None:
                yield bytes(key), node.owner
            stack.extend(
                (len(key), node.children[branch])
                for branch in sorted(node.children, reverse=True)
            )

    def take_all(self) -> Iterator[tuple[bytes, Owner]]:
        for first_byte in sorted(self._subtrees):
            yield from self.take_subtree(first_byte)

    def _grow(self, key: bytes, n_bytes: int) -> None:
        self.subtree_bytes[key[:1]] += n_bytes
        self.held_bytes += n_bytes


def _split_node(node: _Node, key_suffix: memoryview) -> _Node:
    """Split ``node`` at the common prefix of its label and ``key_suffix``, and return the new parent."""
    length = min(len(node.label), len(key_suffix))
    mismatches = np.frombuffer(node.label, np.uint8, length) != np.frombuffer(
        key_suffix, np.uint8, length
    )
    prefix_length = int(mismatches.argmax()) if mismatches.any() else length
    parent = _Node(node.label[:prefix_length])
    node.label = node.label[prefix_length:]
    parent.children[node.label[:1]] = node
    return parent


class SpillingTrie:
    """Memory-bounded trie that spills its largest subtree to ``folder`` as a sorted run when over ``max_bytes``."""

    def __init__(self, folder: str, max_bytes: int):
        self._trie = PatriciaTrie()
        self._folder = folder
        self._most_bytes = max_bytes
        self._runs: dict[bytes, list[str]] = defaultdict(list)

    def insert(self, key: bytes, owner: Owner) -> None:
        self._trie.insert(key, owner)
        while self._trie.held_bytes > self._most_bytes:
            self._spill(self._trie.subtree_bytes.most_common(1)[0][0])

    def take_all(self) -> Iterator[tuple[bytes, Owner]]:
        """Yield one entry per key in sorted order, using a streaming merge of each subtree with its spilled runs."""
        for first_byte in sorted({*self._runs, *self._trie.subtree_bytes}):
            runs = map(_consume_spill_file, self._runs.pop(first_byte, []))
            entries = heapq.merge(
                self._trie.take_subtree(first_byte), *runs, key=itemgetter(0)
            )
            for key, group in groupby(entries, itemgetter(0)):
                yield key, reduce(Owner.merged, map(itemgetter(1), group))

    def _spill(self, first_byte: bytes) -> None:
        run = f"{self._folder}/{uuid.uuid4().hex}"
        file_system, path = resolve_path(run)
        file_system.create_dir(path.rpartition("/")[0])
        with file_system.open_output_stream(path, buffer_size=1 << 20) as stream:
            for key, owner in self._trie.take_subtree(first_byte):
                pickle.dump((key, *owner), stream)
        self._runs[first_byte].append(run)


def _consume_spill_file(run: str) -> Iterator[tuple[bytes, Owner]]:
    file_system, path = resolve_path(run)
    with io.BufferedReader(file_system.open_input_stream(path)) as stream:
        while stream.peek(1):
            key, *owner_fields = pickle.load(stream)
            yield key, Owner(*owner_fields)
    file_system.delete_file(path)

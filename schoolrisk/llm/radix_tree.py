"""Adaptive radix tree over byte strings: nodes grow with their children, and single paths are compressed."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any


class Node:
    """One node; ``path`` holds all bytes since its parent's path.

    Up to 16 children are found by searching their first bytes, up to 48
    through an index of 256 bytes, and more directly by their first byte.
    """

    __slots__ = ("path", "firsts", "children", "value")

    def __init__(self, path: bytes = b"", value: Any = None):
        self.path, self.value = path, value
        self.firsts: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, first: int) -> Node | None:
        if self.firsts is None:
            return self.children[first]
        if len(self.firsts) < 256:
            at = self.firsts.find(first)
            return self.children[at] if at >= 0 else None
        at = self.firsts[first]
        return self.children[at - 1] if at else None

    def put(self, node: Node) -> None:
        """Add a child, or replace the one with the same first byte."""
        first = node.path[0]
        if self.firsts is None:
            self.children[first] = node
        elif len(self.firsts) < 256:
            at = self.firsts.find(first)
            if at >= 0:
                self.children[at] = node
                return
            self.firsts.append(first)
            self.children.append(node)
            if len(self.children) > 16:
                index = bytearray(256)
                for place, byte in enumerate(self.firsts, 1):
                    index[byte] = place
                self.firsts = index
        elif at := self.firsts[first]:
            self.children[at - 1] = node
        else:
            self.children.append(node)
            self.firsts[first] = len(self.children)
            if len(self.children) > 48:
                self.children = [self.children[at - 1] if at else None for at in self.firsts]
                self.firsts = None

    def __iter__(self) -> Iterator[Node]:
        """Children in the order of their first bytes."""
        if self.firsts is None:
            return (c for c in self.children if c is not None)
        if len(self.firsts) < 256:
            return iter(sorted(self.children, key=lambda c: c.path[0]))
        return (self.children[at - 1] for at in self.firsts if at)


def common_length(a: bytes, b: bytes) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, key: bytes, value: Any) -> None:
    """Put ``value`` at ``key``; the root has an empty path."""
    node, at = root, 0
    while at < len(key):
        child = node.child(key[at])
        if child is None:
            node.put(Node(key[at:], value))
            return
        same = common_length(child.path, key[at:at + len(child.path)])
        if same < len(child.path):
            upper = Node(child.path[:same])
            child.path = child.path[same:]
            upper.put(child)
            node.put(upper)
            child = upper
        node, at = child, at + same
    node.value = value

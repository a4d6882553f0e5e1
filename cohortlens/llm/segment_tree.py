"""A segment tree that sums character and token counts over the spans of a text."""

import numpy as np

CHARS, TOKENS = 0, 1


class SegmentTree:
    """Array-backed tree: root at 1, children of i at 2i and 2i + 1, leaves in the second half."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes = nodes
        self._width = len(nodes) // 2

    @classmethod
    def of(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from (characters, tokens) leaf counts, zero-padded to a power of two."""
        level_size = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * level_size, 2), "<i4")
        nodes[level_size : level_size + len(leaves)] = leaves
        while level_size > 1:
            children = nodes[level_size : 2 * level_size]
            nodes[level_size // 2 : level_size] = children[0::2] + children[1::2]
            level_size //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        """Deserialize a tree from the output of `to_bytes`."""
        return cls(np.frombuffer(bytearray(data), "<i4").reshape(-1, 2))

    def to_bytes(self) -> bytes:
        """Serialize all nodes as pairs of little-endian 32-bit integers."""
        return self._nodes.tobytes()

    @property
    def tokens(self) -> int:
        """The total token count of the text."""
        return self._nodes.item(1, TOKENS)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return (index, start, end) of the leaf at a character position, clamped to the text."""
        position = max(0, min(position, self._nodes.item(1, CHARS) - 1))
        node, start = 1, 0
        while node < self._width:
            node *= 2
            if position >= start + self._nodes.item(node, CHARS):
                start += self._nodes.item(node, CHARS)
                node += 1
        return node - self._width, start, start + self._nodes.item(node, CHARS)

    def replace(self, start: int, end: int, leaves: list[tuple[int, int]]) -> None:
        """Replace the leaves in the range [start, end) with `leaves`.

        If the new leaves fit, only their ancestors are updated. Otherwise the tree is rebuilt.
        """
        padding = end - start - len(leaves)
        if padding < 0:
            old_leaves = self._nodes[self._width :]
            spliced = np.concatenate([old_leaves[:start], leaves, old_leaves[end:]])
            rebuilt = SegmentTree.of(spliced[spliced[:, CHARS] > 0])
            self._nodes, self._width = rebuilt._nodes, rebuilt._width
            return
        for node, counts in enumerate(
            [*leaves, *[(0, 0)] * padding], self._width + start
        ):
            self._nodes[node >> np.arange(node.bit_length())] += (
                counts - self._nodes[node]
            )

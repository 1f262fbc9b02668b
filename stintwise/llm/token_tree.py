"""A segment tree of character and token counts over a document's pre-tokens."""

import numpy as np

_CHARS, _TOKENS = 0, 1


class TokenTree:
    """An array-backed complete binary tree: node 1 is the root, and node ``n`` is the sum of ``2n`` and ``2n + 1``.

    Each leaf covers a run of whole pre-tokens or is empty. Leaf indices are zero-based.
    """

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes

    @classmethod
    def from_leaves(cls, leaves: np.ndarray) -> "TokenTree":
        """Build a tree from rows of (character count, token count)."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), "<i4")
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            nodes[width // 2 : width] = (
                nodes[width : 2 * width : 2] + nodes[width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenTree":
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._nodes.tobytes()

    @property
    def n_chars(self) -> int:
        return self._nodes.item(1, _CHARS)

    @property
    def n_tokens(self) -> int:
        return self._nodes.item(1, _TOKENS)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index and start and end offsets of the leaf containing ``position``, clamped to the text."""
        position = max(min(position, self.n_chars - 1), 0)
        width, node, start = len(self._nodes) // 2, 1, 0
        while node < width:
            node *= 2
            left_chars = self._nodes.item(node, _CHARS)
            if position >= start + left_chars:
                node, start = node + 1, start + left_chars
        return node - width, start, start + self._nodes.item(node, _CHARS)

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace leaves ``first`` through ``last`` with ``leaves``.

        If the new leaves fit in that range, only their ancestors are updated. Otherwise the tree is rebuilt from the
        leaf counts, preserving the indices of the leaves before ``first``.
        """
        nodes = self._nodes
        width = len(nodes) // 2
        low, high = width + first, width + last + 1
        if len(leaves) > high - low:
            trailing_leaves = nodes[high:][nodes[high:, _CHARS] > 0]
            self._nodes = TokenTree.from_leaves(
                np.concatenate([nodes[width:low], leaves, trailing_leaves])
            )._nodes
            return
        nodes[low:high] = 0
        nodes[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            nodes[low:high] = (
                nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
            )

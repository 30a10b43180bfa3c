"""An ordered tree as balanced parentheses: two bits a node, in preorder.

Subtrees are found with the excess (opening minus closing parentheses so far):
a node closes at the first later position whose excess is lower than before it.
The least excess of every block, and of pairs of blocks up to the whole
sequence, lets a search pass over what lies in between.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64


class ParenthesesTree:
    def __init__(self, depth: np.ndarray):
        """``depth`` of every node in preorder; the root has depth 0."""
        self.opened = 2 * np.arange(len(depth)) - depth  # each node's opening parenthesis
        is_open = np.zeros(2 * len(depth), bool)
        is_open[self.opened] = True
        blocks = 1 << (-(-len(is_open) // BLOCK) - 1).bit_length()
        self.excess = np.full(blocks * BLOCK, len(depth) + 1)
        self.excess[:len(is_open)] = np.cumsum(np.where(is_open, 1, -1))
        self.least = [self.excess.reshape(blocks, BLOCK).min(1)]
        while len(self.least[-1]) > 1:
            self.least.append(self.least[-1].reshape(-1, 2).min(1))
        pair = np.zeros(len(is_open), bool)
        pair[:-1] = is_open[:-1] & ~is_open[1:]
        self.is_leaf = pair[self.opened]
        self.pairs_before = np.concatenate([[0], np.cumsum(pair)])
        self.closed = self.find_close(self.opened)

    def subtree_sizes(self) -> np.ndarray:
        return (self.closed - self.opened + 1) // 2

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` (one per node, in preorder) over each node's subtree."""
        before = np.concatenate([[0], np.cumsum(values)])
        node = np.arange(len(values))
        return before[node + self.subtree_sizes()] - before[node]

    def subtree_leaves(self) -> np.ndarray:
        """Leaves of each subtree: the pairs of parentheses with nothing inside."""
        return self.pairs_before[self.closed] - self.pairs_before[self.opened]

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """The closing parenthesis of every opening one in ``at``."""
        target = self.excess[at] - 1
        found = self._in_block(at + 1, target)
        rest = np.flatnonzero(found < 0)
        if len(rest):
            block = self._next_block((at[rest] + 1) // BLOCK + 1, target[rest])
            found[rest] = self._in_block(block * BLOCK, target[rest])
        return found

    def _in_block(self, start: np.ndarray, target: np.ndarray) -> np.ndarray:
        """First position from ``start`` in its block with an excess up to ``target``, or -1."""
        found, at = np.full(len(start), -1), start.copy()
        end = (start // BLOCK + 1) * BLOCK
        rest = np.arange(len(start))
        while len(rest):
            hit = self.excess[at[rest]] <= target[rest]
            found[rest[hit]] = at[rest[hit]]
            rest = rest[~hit]
            at[rest] += 1
            rest = rest[at[rest] < end[rest]]
        return found

    def _next_block(self, block: np.ndarray, target: np.ndarray) -> np.ndarray:
        """First block from ``block`` on whose least excess is at most ``target``."""
        at, height = block.copy(), np.zeros(len(block), np.int64)
        rest = np.arange(len(block))
        for level, least in enumerate(self.least):
            rest = rest[least[at[rest]] > target[rest]]
            left = at[rest] % 2 == 0
            right = rest[left]
            at[right] += 1
            rest = np.concatenate([rest[~left], right[least[at[right]] > target[right]]])
            if not len(rest):
                break
            at[rest] = (at[rest] + 1) // 2
            height[rest] = level + 1
        for level in range(len(self.least) - 1, 0, -1):
            down = np.flatnonzero(height >= level)
            at[down] *= 2
            at[down] += self.least[level - 1][at[down]] > target[down]
        return at

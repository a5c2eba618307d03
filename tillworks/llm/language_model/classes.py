"""Word classes for a hierarchical softmax, which factors one large softmax into a few small ones.

A word's probability is that of its class, times that of its subclass within the class, and so on
down to the word (Goodman, "Classes for Fast Maximum Entropy Training", ICASSP 2001). The classes
form a Huffman tree, so frequent words have the shortest paths.
"""

import heapq
from dataclasses import dataclass

import numpy as np

from tillworks.llm.batches import counts_to_offsets

# Children per class, chosen so that their 32-bit weights fill one cache line.
BRANCHING_FACTOR = 16
# Log probability assigned to padding entries in a class.
LOG_ZERO = -60.0


@dataclass(frozen=True)
class WordClasses:
    """A Huffman tree of word classes, stored as flattened root-to-leaf paths.

    The path of word w is the slice `bounds[w]:bounds[w + 1]` of `classes` (the nodes visited) and
    `branches` (the child taken at each). `log_shares[c, b]` is the natural log of child b's
    fraction of class c's total frequency.
    """

    bounds: np.ndarray
    classes: np.ndarray
    branches: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def build(cls, frequencies: np.ndarray) -> "WordClasses":
        """Build the tree from word frequencies, which must be positive."""
        num_words = len(frequencies)
        padding = -(num_words - 1) % (BRANCHING_FACTOR - 1)
        heap = [(0, -1)] * padding + [
            (freq, word) for word, freq in enumerate(frequencies.tolist())
        ]
        heapq.heapify(heap)
        children = []
        while len(heap) > 1:
            least_frequent = [heapq.heappop(heap) for _ in range(BRANCHING_FACTOR)]
            heapq.heappush(
                heap,
                (sum(freq for freq, _ in least_frequent), num_words + len(children)),
            )
            children.append(least_frequent)

        paths = {heap[0][1]: []}
        for class_id in reversed(range(len(children))):
            for branch, (_, child) in enumerate(children[class_id]):
                paths[child] = [*paths[num_words + class_id], (class_id, branch)]
        steps = [step for word in range(num_words) for step in paths[word]]
        classes, branches = np.array(steps, np.int32).reshape(-1, 2).T.copy()
        shares = np.array(children, np.float64).reshape(-1, BRANCHING_FACTOR, 2)[
            :, :, 0
        ]
        shares /= shares.sum(axis=1, keepdims=True)
        log_shares = np.log(
            shares, out=np.full_like(shares, LOG_ZERO), where=shares > 0
        )
        depths = np.array([len(paths[word]) for word in range(num_words)])
        return cls(
            counts_to_offsets(depths), classes, branches, log_shares.astype(np.float32)
        )

"""Union-find that reduces a task's edges to a spanning forest before they are shuffled."""

import numpy as np


def merge_links(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the edges between ``left`` and ``right`` into ``roots``, the lowest node in each node's component.

    ``roots`` is updated in place and should start as ``np.arange(n)``. The node-to-root edges then form the same
    connected components as the input edges, and number fewer than the nodes however dense the graph is.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents

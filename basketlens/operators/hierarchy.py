"""A tree over groups of customers, merged two at a time by Ward's rule.

Clustering the customers into a few dozen groups is the work on the data.  The
tree above them only needs each group's size and mean, so it is built from those.
"""

from __future__ import annotations

import numpy as np

Node = tuple[int, int | None, int | None, int, list[float], float]


def ward_tree(sizes: list[int], centres: list[list[float]]) -> list[Node]:
    """``(node, left, right, size, centre, added)`` of the groups and then of each merger, until one group is left.

    Each merger is the one that adds least to the sum of squared distances from the groups' means.
    """
    nodes: list[Node] = [(i, None, None, n, [float(x) for x in c], 0.0) for i, (n, c) in enumerate(zip(sizes, centres))]
    size, centre = np.array(sizes, float), np.array(centres, float)
    alive = list(range(len(nodes)))
    while len(alive) > 1:
        n, c = size[alive], centre[alive]
        added = n[:, None] * n / (n[:, None] + n) * ((c[:, None] - c) ** 2).sum(axis=2)
        added[np.tril_indices(len(alive))] = np.inf
        a, b = (alive[i] for i in np.unravel_index(np.argmin(added), added.shape))
        total = size[a] + size[b]
        mean = (size[a] * centre[a] + size[b] * centre[b]) / total
        nodes.append((len(nodes), a, b, int(total), mean.tolist(), float(added.min())))
        size, centre = np.r_[size, total], np.vstack([centre, mean])
        alive = [i for i in alive if i not in (a, b)] + [len(nodes) - 1]
    return nodes

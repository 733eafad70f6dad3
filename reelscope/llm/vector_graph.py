"""A flat, robust-pruned neighbour graph over unit vectors, and range search on it.

Nodes are inserted in growing batches.  Each searches the graph so far from the
medoid and keeps neighbours by robust pruning: the nearest first, and none that an
earlier choice already leads to.  A search walks greedily with a beam; once it has
met vectors within range it expands all of them until no new one appears.
"""

from __future__ import annotations

import numpy as np

DEGREE = 24
BEAM = 48
SPREAD = 1.2
BATCH = 512
LEAST_LINKS = 4


class VectorGraph:
    """Unit vectors (rows of ``vectors``) with neighbour lists padded with len(vectors)."""

    def __init__(self, vectors: np.ndarray):
        self.size = len(vectors)
        self.vectors = np.vstack([vectors, np.zeros(vectors.shape[1])])
        self.start = int((vectors @ vectors.mean(axis=0)).argmax())
        self.neighbours = np.full((self.size + 1, DEGREE), self.size)

    def build(self) -> VectorGraph:
        order = np.random.default_rng(0).permutation(self.size)
        order, done = order[order != self.start], 0
        while done < len(order):
            batch = order[done : done + min(done + 1, BATCH)]
            near = self.search(self.vectors[batch], BEAM)[0]
            self.neighbours[batch] = chosen = self.pruned(batch, near)
            self.link_back(np.repeat(batch, DEGREE), chosen.ravel())
            done += len(batch)
        return self

    def lists(self) -> list[np.ndarray]:
        """The neighbours of every node, with ways to nodes that pruning cut off.

        In a dense group of vectors, outer ones appear in few lists or none.  Each
        node in fewer than ``LEAST_LINKS`` lists is added to some of its neighbours'.
        """
        links = self.neighbours[:-1]
        node, place = np.nonzero(links < self.size)
        target = links[node, place]
        rare = np.flatnonzero(np.bincount(target, minlength=self.size) < LEAST_LINKS)
        mixed = np.random.default_rng(2).permuted(links[rare], axis=1)
        order = np.argsort(mixed == self.size, axis=1, kind="stable")[:, : 2 * LEAST_LINKS]
        back = np.take_along_axis(mixed, order, 1)
        row, place = np.nonzero(back < self.size)
        node, target = np.append(node, back[row, place]), np.append(target, rare[row])
        pairs = np.unique(node * self.size + target)
        return np.split(pairs % self.size, np.searchsorted(pairs // self.size, np.arange(1, self.size)))

    def link_back(self, sources: np.ndarray, targets: np.ndarray) -> None:
        """Give every target a link to its sources, pruned to the degree."""
        held = targets < self.size
        sources, targets = sources[held], targets[held]
        order = np.lexsort((-np.einsum("nd,nd->n", self.vectors[sources], self.vectors[targets]), targets))
        sources, targets = sources[order], targets[order]
        nodes, first, row = np.unique(targets, return_index=True, return_inverse=True)
        place = np.arange(len(targets)) - first[row]
        new = np.full((len(nodes), 2 * DEGREE), self.size)
        near = place < new.shape[1]
        new[row[near], place[near]] = sources[near]
        for i in range(0, len(nodes), BATCH):
            some = slice(i, i + BATCH)
            options = np.hstack([self.neighbours[nodes[some]], new[some]])
            self.neighbours[nodes[some]] = self.pruned(nodes[some], options)

    def pruned(self, nodes: np.ndarray, options: np.ndarray) -> np.ndarray:
        options = np.sort(np.where(options == nodes[:, None], self.size, options), axis=1)
        options[:, 1:][options[:, 1:] == options[:, :-1]] = self.size
        near = np.einsum("ncd,nd->nc", self.vectors[options], self.vectors[nodes])
        near[options == self.size] = -np.inf
        order = np.argsort(-near, axis=1)
        options, near = np.take_along_axis(options, order, 1), np.take_along_axis(near, order, 1)
        distance = np.sqrt(np.maximum(2 - 2 * np.maximum(near, -1), 0))
        among = self.vectors[options]
        among = np.sqrt(np.maximum(2 - 2 * among @ among.transpose(0, 2, 1), 0))
        alive, count = options < self.size, np.zeros(len(nodes), np.int64)
        chosen = np.full((len(nodes), DEGREE), self.size)
        for i in range(options.shape[1]):
            taken = np.flatnonzero(alive[:, i] & (count < DEGREE))
            chosen[taken, count[taken]] = options[taken, i]
            count[taken] += 1
            alive[taken] &= SPREAD * among[taken, i] > distance[taken]
        return chosen

    def search(self, queries: np.ndarray, beam: int, least: float = 2.0) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes met, and which nodes have a cosine of ``least``."""
        count = len(queries)
        seen = np.zeros((count, self.size + 1), bool)
        inside = np.zeros_like(seen)
        nodes, near = np.full((count, beam), self.size), np.full((count, beam), -np.inf)
        open_ = np.zeros((count, beam), bool)
        nodes[:, 0], near[:, 0], open_[:, 0] = self.start, queries @ self.vectors[self.start], True
        seen[:, [self.start, self.size]] = True
        inside[:, self.start] = near[:, 0] >= least
        while len(rows := np.flatnonzero(open_.any(axis=1))):
            best = np.where(open_[rows], near[rows], -np.inf).argmax(axis=1)
            open_[rows, best] = False
            step = self.neighbours[nodes[rows, best]]
            new = ~seen[rows[:, None], step]
            seen[rows[:, None], step] = True
            found = np.einsum("ncd,nd->nc", self.vectors[step], queries[rows])
            inside[rows[:, None], step] |= new & (found >= least)
            all_near = np.hstack([near[rows], np.where(new, found, -np.inf)])
            keep = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            nodes[rows] = np.take_along_axis(np.hstack([nodes[rows], np.where(new, step, self.size)]), keep, 1)
            near[rows] = np.take_along_axis(all_near, keep, 1)
            open_[rows] = np.take_along_axis(np.hstack([open_[rows], new]), keep, 1)
        self.expand(queries, seen, inside, least)
        return nodes, inside[:, : self.size]

    def expand(self, queries: np.ndarray, seen: np.ndarray, inside: np.ndarray, least: float) -> None:
        """Follow every link of every node within range until no new one appears."""
        row, node = np.nonzero(inside)
        while len(row):
            next_row, next_node = [], []
            for i in range(0, len(row), 20_000):
                step = self.neighbours[node[i : i + 20_000]]
                from_row = np.repeat(row[i : i + 20_000], step.shape[1])
                step = step.ravel()
                new = ~seen[from_row, step]
                pairs = np.unique(from_row[new] * (self.size + 1) + step[new])
                to_row, to = np.divmod(pairs, self.size + 1)
                seen[to_row, to] = True
                held = np.einsum("nd,nd->n", queries[to_row], self.vectors[to]) >= least
                inside[to_row[held], to[held]] = True
                next_row.append(to_row[held])
                next_node.append(to[held])
            row, node = np.concatenate(next_row), np.concatenate(next_node)


def range_links(graph: VectorGraph, least: float, audited: int = 64, recall: float = 0.99) -> np.ndarray:
    """Which vectors have a cosine of ``least`` or more, as a symmetric matrix.

    The search connects vectors; all members of a connected group are then compared
    with each other.  A sample of nodes is compared with all others; if less than
    ``recall`` of their links were found, the beam is doubled and the search repeated.
    """
    vectors, beam = graph.vectors[: graph.size], BEAM
    sample = np.random.default_rng(1).permutation(graph.size)[:audited]
    true = vectors[sample] @ vectors.T >= least
    while True:
        links = np.vstack([graph.search(vectors[i : i + BATCH], beam, least)[1] for i in range(0, graph.size, BATCH)])
        links |= links.T
        roots = connected_roots(links)
        order = np.argsort(roots, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(roots[order])) + 1):
            if len(group) > 2:
                links[np.ix_(group, group)] = vectors[group] @ vectors[group].T >= least
        if (links[sample] & true).sum() >= recall * true.sum() or beam >= graph.size:
            np.fill_diagonal(links, False)
            return links
        beam *= 2


def connected_roots(links: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each row of a symmetric matrix of links."""
    roots, before = np.arange(len(links)), None
    while before is None or (roots != before).any():
        before, roots = roots, np.minimum(roots, np.where(links, roots[None, :], len(links)).min(axis=1, initial=len(links)))
    return roots

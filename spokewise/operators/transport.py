"""The cheapest way to move amounts from places that have some to places that need some."""

from __future__ import annotations

import numpy as np


class _Tree:
    """The moves in use: a tree over all places, rows first, then columns.

    Prices make every move of the tree cost exactly the sum of its two ends'.
    """

    def __init__(self, have: np.ndarray, need: np.ndarray, cost: np.ndarray):
        self.rows, self.cost, self.amount = len(have), cost.tolist(), {}
        places = len(have) + len(need)
        self.near = [set() for _ in range(places)]
        self.up, self.depth, self.price = [-1] * places, [0] * places, [0.0] * places
        have, need = have.tolist(), need.tolist()
        for cell in np.argsort(cost, axis=None, kind="stable").tolist():  # start with the cheapest moves
            row, column = divmod(cell, len(need))
            if have[row] and need[column]:
                moved = min(have[row], need[column])
                have[row] -= moved
                need[column] -= moved
                self._link(row, column, moved)
                if len(self.amount) == places - 1:
                    break
        self._hang(0, -1)

    def _link(self, row: int, column: int, amount: int) -> None:
        self.amount[row, column] = amount
        self.near[row].add(self.rows + column)
        self.near[self.rows + column].add(row)

    def _hang(self, top: int, parent: int) -> None:
        """Hang the part of the tree that holds ``top`` below ``parent``, with new prices."""
        waiting = [(top, parent)]
        while waiting:
            place, above = waiting.pop()
            self.up[place] = above
            if above >= 0:
                row, column = self._move(place, above)
                self.depth[place], self.price[place] = self.depth[above] + 1, self.cost[row][column] - self.price[above]
            waiting += [(below, place) for below in self.near[place] if below != above]

    def _move(self, place: int, other: int) -> tuple[int, int]:
        return (place, other - self.rows) if place < self.rows else (other, place - self.rows)

    def saving(self, row: int, column: int) -> float:
        return self.price[row] + self.price[self.rows + column] - self.cost[row][column]

    def use(self, row: int, column: int) -> None:
        """Take up a new move: shift as much as possible to it around the circle it closes, and drop the move that runs out."""
        ends, sides = [row, self.rows + column], ([], [])
        while ends[0] != ends[1]:
            side = 0 if self.depth[ends[0]] >= self.depth[ends[1]] else 1
            above = self.up[ends[side]]
            sides[side].append(self._move(ends[side], above))
            ends[side] = above
        less, more = ([move for side in sides for move in side[k::2]] for k in (0, 1))
        shifted, emptied = min((self.amount[move], move) for move in less)
        for move in less:
            self.amount[move] -= shifted
        for move in more:
            self.amount[move] += shifted
        del self.amount[emptied]
        self.near[emptied[0]].discard(self.rows + emptied[1])
        self.near[self.rows + emptied[1]].discard(emptied[0])
        self._link(row, column, shifted)
        self._hang(*((row, self.rows + column) if emptied in sides[0] else (self.rows + column, row)))


def cheapest_moves(have: np.ndarray, need: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Amounts to move from each place that has some (rows) to each that needs some (columns).

    Moves as much as the smaller of both totals, at the least possible sum of
    amount times ``cost``.  Amounts are whole numbers.  This is the simplex
    method for networks: the work depends on the number of places, hardly on
    the amounts.
    """
    moved = np.zeros(cost.shape, dtype=np.int64)
    giving, taking = np.flatnonzero(have), np.flatnonzero(need)
    if len(giving) and len(taking):
        used = np.ix_(giving, taking)
        moved[used] = _cheapest(have[giving], need[taking], cost[used])
    return moved


def _cheapest(have: np.ndarray, need: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """The moves between places that all have or need some."""
    spare = int(need.sum()) - int(have.sum())
    if spare < 0:
        return _cheapest(need, have, cost.T).T
    if spare:  # one more place gives the rest for nothing
        have, cost = np.append(have, spare), np.vstack([cost, np.zeros(len(need))])
    # Every row gives a tiny part more, so that no move of the tree is ever zero and each step saves something.
    rows = len(have)
    unit = 2 * rows + 1
    need = need.astype(np.int64) * unit
    need[-1] += rows
    tree = _Tree(have.astype(np.int64) * unit + 1, need, cost)
    least = 1e-9 * max(1.0, float(cost.max()))
    while True:
        price = np.array(tree.price)
        excess = cost - price[:rows, None] - price[rows:]
        best = excess.argmin(axis=1)
        savings = -excess[np.arange(rows), best]
        if savings.max() <= least:
            break
        for row in np.argsort(-savings)[:np.count_nonzero(savings > least)].tolist():
            if tree.saving(row, int(best[row])) > least:
                tree.use(row, int(best[row]))
    moved = np.zeros(cost.shape, dtype=np.int64)
    for move, amount in tree.amount.items():
        moved[move] = (amount + rows) // unit
    return moved[:-1] if spare else moved

"""A grouping genetic algorithm for bin packing.

A packing is a list of bins, each a list of items.  What is passed on and
recombined are whole bins, not the places of single items.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

Packing = list[list[int]]


def best_fit(items: Iterable[int], sizes: list[int], capacity: int, bins: Packing) -> Packing:
    """Add ``items``, largest first, each to the fullest bin that has room for it."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for number, members in enumerate(bins):
        room = capacity - sum([sizes[i] for i in members])
        by_room[room].append(number)
        rooms |= 1 << room
    for item in sorted(items, key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        if enough := rooms >> size:
            room = size + (enough & -enough).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[number].append(item)
        else:
            room, number = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(number)
        rooms |= 1 << (room - size)
    return bins


def fitness(packing: Packing, sizes: list[int]) -> tuple[int, int]:
    """Fewer bins first; among equals, fuller bins beside emptier ones."""
    return -len(packing), sum([sum([sizes[i] for i in members]) ** 2 for members in packing])


def crossover(giver: Packing, taker: Packing, sizes: list[int], capacity: int, rng: random.Random) -> Packing:
    """Put well-filled bins of ``giver`` into ``taker`` and place what they displace by best fit."""
    level = capacity * rng.uniform(0.9, 1.0)
    given = [m for m in giver if sum([sizes[i] for i in m]) >= level and rng.random() < 0.5]
    moved = {i for m in given for i in m}
    kept, displaced = [], []
    for members in taker:
        if moved.isdisjoint(members) and sum([sizes[i] for i in members]) >= level * 0.9:
            kept.append(members.copy())
        else:
            displaced += [i for i in members if i not in moved]
    return best_fit(displaced, sizes, capacity, [m.copy() for m in given] + kept)


def evolve(sizes: list[int], capacity: int, elites: list[Packing], seed: int, population: int = 5, children: int = 16) -> Packing:
    """The best packing after ``children`` crossovers, starting from ``elites`` and new packings."""
    rng = random.Random(seed)
    people = list(elites)
    while len(people) < population:
        # a packing of its own: some items are placed after all others
        late = {i for i in range(len(sizes)) if rng.random() < 0.2 * len(people)}
        people.append(best_fit(late, sizes, capacity, best_fit(set(range(len(sizes))) - late, sizes, capacity, [])))
    ranked = sorted(((fitness(p, sizes), n, p) for n, p in enumerate(people)), reverse=True)
    for n in range(children):
        giver, taker = rng.sample(ranked, 2)
        child = crossover(giver[2], taker[2], sizes, capacity, rng)
        ranked = sorted([*ranked, (fitness(child, sizes), len(people) + n, child)], reverse=True)[:population]
    return ranked[0][2]

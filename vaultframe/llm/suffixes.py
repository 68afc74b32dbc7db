"""Suffix sorting in two passes over groups of suffixes, without renaming or recursion."""

from __future__ import annotations

from collections import Counter, defaultdict


def suffix_order(symbols: list[int]) -> list[int]:
    """Starts of all suffixes of ``symbols`` in order; the last symbol must be the least and unique.

    The first pass gathers suffixes by their Lyndon prefix. It takes the groups from the
    greatest down. Every suffix of a group points at the nearest earlier suffix of a lower
    group, whose prefix it thereby extends: suffixes with more pointers move up behind the
    rest of their group. The second pass walks up the order: the suffix before the one just
    placed, and those its pointers lead to, are the next of their groups.
    """
    size = len(symbols)
    members: dict[int, set[int]] = {}
    group, ending, pointer = [0] * size, {}, [-1] * size
    first = 0
    by_symbol = defaultdict(set)
    for place, symbol in enumerate(symbols):
        by_symbol[symbol].add(place)
    for symbol in sorted(by_symbol):
        members[first] = by_symbol[symbol]
        for place in by_symbol[symbol]:
            group[place] = first
        first += len(by_symbol[symbol])
        ending[first] = first - len(by_symbol[symbol])

    end = size
    while end:
        current = ending[end]
        for place in sorted(members[current]):
            earlier = place - 1
            while earlier >= 0 and group[earlier] >= current:
                earlier = pointer[earlier]
            pointer[place] = earlier
        pointed = Counter(pointer[place] for place in members[current])
        pointed.pop(-1, None)
        moves = defaultdict(list)
        for place, times in pointed.items():
            moves[-times, group[place]].append(place)
        for (_, old), places in sorted(moves.items()):
            rest = members[old]
            if len(places) == len(rest):
                continue
            rest.difference_update(places)
            new = old + len(rest)
            ending[new + len(places)], ending[new] = new, old
            members[new] = set(places)
            for place in places:
                group[place] = new
        end = current

    order, following = [-1] * size, {}
    order[0] = size - 1
    placed = bytearray(size)
    placed[size - 1] = 1
    for rank in range(size):
        place = order[rank] - 1
        while place >= 0 and not placed[place]:
            own = group[place]
            following[own] = following.get(own, own) + 1
            order[following[own] - 1] = place
            placed[place] = 1
            place = pointer[place]
    return order

"""Suffix arrays by linear grouping."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes in ascending order.

    The last symbol must be smaller than all others.  Suffixes start in groups
    by first symbol and end in groups by their longest Lyndon prefix.  Groups
    are taken from the highest down.  Each member points to the nearest earlier
    suffix of a lower group; those pointed at have the group's prefix next, so
    they move into a group of their own just above the one they were in, the
    more often pointed at the higher.  A last pass from the smallest suffix up
    puts each group's members in order, as they follow the order of what comes
    after their prefix.
    """
    n = len(text)
    groups: list[set[int]] = [set()]
    below, name = [-1], dict.fromkeys(sorted(set(text)))
    for symbol in name:
        name[symbol] = len(groups)
        below.append(len(groups) - 1)
        groups.append(set())
    group = [name[symbol] for symbol in text]
    for i, g in enumerate(group):
        groups[g].add(i)
    above = {b: g for g, b in enumerate(below)}

    skip = list(range(n + 1))  # skip[i + 1]: a place at or before i + 1 from which to look for a lower group

    def lower(i: int) -> int:
        root = i
        while skip[root] != root:
            root = skip[root]
        while skip[i] != root:
            skip[i], i = root, skip[i]
        return root

    pointer, order, g = [-1] * n, [], len(groups) - 1
    while g > 0:
        members = groups[g]
        if members:
            order.append(g)
            for i in members:
                skip[i + 1] = i
            times: dict[int, int] = {}
            for i in members:
                pointer[i] = j = lower(i) - 1
                if j >= 0:
                    times[j] = times.get(j, 0) + 1
            moved: dict[tuple[int, int], list[int]] = {}
            for j, count in times.items():
                moved.setdefault((-count, group[j]), []).append(j)
            for (_, old), some in sorted(moved.items()):
                if len(some) == len(groups[old]):
                    continue
                new, over = len(groups), above[old]
                groups.append(set(some))
                groups[old].difference_update(some)
                below.append(old)
                below[over], above[new], above[old] = new, over, new
                for j in some:
                    group[j] = new
        g = below[g]

    place, free = {}, 0
    for g in reversed(order):
        place[g] = free
        free += len(groups[g])
    out, placed = [n - 1] * n, [False] * n
    placed[n - 1] = True
    for k in range(n):
        i = out[k] - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            out[place[g]], placed[i] = i, True
            place[g] += 1
            i = pointer[i]
    return out

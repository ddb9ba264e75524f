"""Suffix arrays by grouping: sort all suffixes of a string in two passes."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes in sorted order; symbols are positive.

    First pass: suffixes are put into groups that share their longest Lyndon
    prefix. Groups are taken from the largest down. The suffixes of a group point
    to the previous suffix in a smaller group; that one's prefix goes on with the
    group's, so it moves to a new group just above its old one, the higher the more
    of the group follow it. Second pass: members of a group are ordered by the
    suffix after their prefix, which is smaller and so already placed.
    """
    symbols = [*text, 0]
    n = len(symbols)
    first = {symbol: g for g, symbol in enumerate(sorted(set(symbols)))}
    count = len(first)
    members: list[list[int]] = [[] for _ in range(count)]
    group = [first[symbol] for symbol in symbols]
    for position, g in enumerate(group):
        members[g].append(position)
    below, above = list(range(-1, count - 1)), [*range(1, count), -1]
    length, done = [1] * count, [False] * count
    previous = [-1] * n
    current = top = count - 1
    while current >= 0:
        done[current] = True
        followers: dict[int, int] = {}
        for s in members[current]:
            if group[s] != current:
                continue  # it moved to a larger group
            p = s - 1
            while p >= 0 and done[group[p]]:
                p = previous[p]
            previous[s] = p
            if p >= 0:
                followers[p] = followers.get(p, 0) + 1
        # A suffix followed by more members of this group is larger.
        for times in sorted(set(followers.values()), reverse=True):
            made: dict[int, int] = {}
            for p, k in followers.items():
                if k != times:
                    continue
                old = group[p]
                if old not in made:
                    new = made[old] = len(members)
                    members.append([])
                    length.append(length[old] + times * length[current])
                    done.append(False)
                    below.append(old)
                    above.append(above[old])
                    below[above[old]] = new
                    above[old] = new
                group[p] = made[old]
                members[made[old]].append(p)
        current = below[current]
    # Lay out the groups in ascending order and fill them.
    sizes = [0] * len(members)
    for g in group:
        sizes[g] += 1
    slot, at, g = [0] * len(members), 0, top
    while below[g] >= 0:
        g = below[g]
    while g >= 0:
        slot[g] = at
        at += sizes[g]
        g = above[g]
    waiting: list[list[int]] = [[] for _ in range(n)]
    for s in range(n - 1):
        waiting[s + length[group[s]]].append(s)
    order = [n - 1] * n
    for k in range(n):
        for s in waiting[order[k]]:
            order[slot[group[s]]] = s
            slot[group[s]] += 1
    return order[1:]

"""Plain-Python answers from the definition of an FD, over every pair of rows."""

import itertools
import math


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v + 0.0
    return v


def agree_sets(rows, n):
    rows = list({tuple(norm(v) for v in r) for r in rows})
    out = set()
    for r, s in itertools.combinations(rows, 2):
        out.add(sum(1 << i for i in range(n) if r[i] == s[i]))
    return out


def holds(agree, x, a):
    return not any(x & g == x and not g >> a & 1 for g in agree)


def valid_fds(rows, n):
    agree = agree_sets(rows, n)
    return {(x, a) for a in range(n) for x in range(1, 1 << n) if not x >> a & 1 and holds(agree, x, a)}


def minimal_fds(rows, n):
    valid = valid_fds(rows, n)
    return {(x, a) for x, a in valid if not any((y, a) in valid for y in range(1, x) if y & x == y)}


def candidate_keys(rows, n):
    agree = agree_sets(rows, n)
    unique = [x for x in range(1, 1 << n) if not any(x & g == x for g in agree)]
    return {x for x in unique if not any(y != x and y & x == y for y in unique)}


def g3(rows, x_cols, a):
    groups = {}
    for r in rows:
        key = tuple(norm(r[i]) for i in x_cols)
        groups.setdefault(key, {}).setdefault(norm(r[a]), 0)
        groups[key][norm(r[a])] += 1
    removed = sum(sum(c.values()) - max(c.values()) for c in groups.values())
    return removed, len(rows)

"""Plain-Python answers to what the text operators compute, for small inputs."""

import collections
import functools
import hashlib
import math
import re

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text, lower=False):
    found = WORD.findall(text or "")
    return [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in found] if lower else found


def without_repeats(texts, window):
    """``(words, removed, kept text)`` of every text."""
    split = [words(t) for t in texts]
    starts = collections.Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if starts[tuple(w[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        out.append((len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    return out


def near_groups(rows, width, percent=80):
    """``{id: (shingles, component)}`` by comparing all pairs."""
    sets = {}
    for i, text in rows:
        w = words(text, lower=True)
        sets[i] = {tuple(w[j : j + width]) for j in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a] = component[b]
                    changed = True
    return {i: (len(sets[i]), component[i]) for i in sets}


def katz_scores(rows, discounts, order):
    """``{id: (tokens, known, base, score)}`` for ``(id, text, train)``, and the sums of some distributions."""
    tokens = {i: [*words(t, lower=True), None] for i, t, _ in rows}
    context = lambda t, at, n: tuple(["<start>", *t][max(0, at + 2 - n) : at + 1]) if n > 1 else ()
    counts = {n: collections.defaultdict(collections.Counter) for n in range(1, order + 1)}
    for i, _, train in rows:
        for at, w in enumerate(tokens[i] if train else []):
            for n in counts:
                counts[n][context(tokens[i], at, n)][w] += 1

    def estimate(after):
        by_count = np.zeros(8)
        for c in after.values():
            for n in c.values():
                by_count[min(n, 7)] += 1
        kept = discounts(by_count)
        return lambda n: n * kept[n] if n <= 5 else n - kept[-1]

    left = {n: estimate(after) for n, after in counts.items()}
    single = counts[1][()]
    total = sum(single.values())
    unknown = 1 - sum(left[1](n) for n in single.values()) / total

    @functools.cache
    def weight(h, n):
        after = counts[n].get(h)
        if not after:
            return 1
        return (1 - sum(map(left[n], after.values())) / sum(after.values())) / (1 - sum(chance(h, w, n - 1) for w in after))

    def chance(h, w, n):
        h = h[len(h) - min(len(h), n - 1) :]
        after = counts[n].get(h, {})
        if after.get(w):
            return left[n](after[w]) / sum(after.values())
        return weight(h, n) * chance(h, w, n - 1) if n > 1 else unknown

    out = {}
    for i, t in tokens.items():
        base = sum(math.log10((single[w] + 1) / (total + len(single) + 1)) for w in t)
        score = sum(math.log10(chance(context(t, at, order), w, order)) for at, w in enumerate(t))
        out[i] = (len(t), sum(w in single for w in t), base, score)
    return out, [sum(chance(h, w, order) for w in [*single, "<unknown>"]) for h in list(counts[order])[:200]]


def digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()

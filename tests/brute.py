"""Plain-Python statements of the co-occurrence definitions, for comparison."""

from collections import Counter


def windows(items):
    out = []
    for i, a in enumerate(items):
        w = []
        for b in items[i + 1:]:
            if b == a:
                break
            w.append(b)
        out.append((a, w))
    return out


def pair_counts(sequences):
    counts = Counter()
    for items in sequences:
        for a, w in windows(items):
            for b in w:
                counts[(a, b)] += 1
    return counts


def frequencies(sequences):
    counts = pair_counts(sequences)
    totals = Counter()
    for (a, _), n in counts.items():
        totals[a] += n
    return {k: (n, totals[k[0]], n / totals[k[0]]) for k, n in counts.items()}

"""Plain versions of what the corpus operators compute, for small inputs."""

import re
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grouped(sets: dict, percent: int = 80) -> dict:
    """Key -> smallest key that links of at least `percent` % similarity lead to."""
    parent = {k: k for k in sets}

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            x, y = sorted((top(a), top(b)))
            parent[y] = x
    return {k: top(k) for k in sets}


def shingles(text, words: int) -> set:
    own = WORD.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))
    return {tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()


def repeat_words(text) -> int:
    own = WORD.findall(text or "")
    windows = [tuple(own[k : k + 3]) for k in range(len(own) - 2)]
    covered = set()
    for k, w in enumerate(windows):
        if windows.count(w) > 1:
            covered |= {k, k + 1, k + 2}
    return len(covered)

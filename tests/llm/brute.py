"""Plain-Python versions of the corpus operators, for small inputs."""

import hashlib
import re
from collections import Counter

import xxhash


def removed_bytes(texts, length):
    """Per text the set of byte positions covered by a repeated string."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    return [{i + j for i in range(len(d) - length + 1) if seen[d[i:i + length]] > 1 for j in range(length)} for d in data]


def repeats_row(text, removed):
    data = (text or "").encode()
    runs = sum(1 for i in removed if i - 1 not in removed)
    left = bytes(b for i, b in enumerate(data) if i not in removed)
    return len(data), len(removed), runs, hashlib.sha256(left).hexdigest()


def simhash(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64(p.encode(), seed=42).intdigest() for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, linked):
    """The smallest index reachable from each, by checking every pair."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


def edits_inside(pattern, text):
    """Fewest edits between ``pattern`` and any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def repeated_words(text):
    words = (text or "").split()
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    return len({i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)})

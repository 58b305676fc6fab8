"""Plain Python versions of the corpus operators, straight from their definitions.

Each takes rows as dictionaries with doc_id, text and, where needed, source,
and returns what the operator should say per row, in the order given.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile("[^\x20\x09-\x0d]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fingerprint(text: str | None) -> int:
    tokens = words(lower_ascii(text))
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_duplicate_groups(rows: list[dict]) -> list[tuple[int, int]]:
    """(fingerprint, smallest doc_id reachable) per row."""
    prints = [fingerprint(r["text"]) for r in rows]
    lowest: dict[int, int] = {}
    for value, row in zip(prints, rows):
        lowest[value] = min(row["doc_id"], lowest.get(value, row["doc_id"]))
    distinct = list(lowest)
    parent = {p: p for p in distinct}

    def root(p: int) -> int:
        while parent[p] != p:
            p = parent[p]
        return p
    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            if (a ^ b).bit_count() <= 3:
                parent[root(a)] = root(b)
    group: dict[int, int] = {}
    for p in distinct:
        group[root(p)] = min(lowest[p], group.get(root(p), lowest[p]))
    return [(p, group[root(p)]) for p in prints]


def exact_duplicates(rows: list[dict]) -> list[tuple[int, int, str]]:
    """(keep_id, group_size, text digest) per row."""
    groups = defaultdict(list)
    for r in rows:
        groups[lower_ascii(r["text"])].append(r["doc_id"])
    return [(max(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest())
            for t in (lower_ascii(r["text"]) for r in rows)]


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Target per source: weights 5, 2, 1 in turn, one and a half times all words, at most twice a source's own."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, target, waiting = 1.5 * sum(sizes.values()), {}, set(order)
    while waiting:
        level = left / sum(weight[s] for s in waiting)
        full = {s for s in waiting if weight[s] * level > 2 * sizes[s]}
        for s in full or waiting:
            target[s] = 2 * sizes[s] if full else weight[s] * level
        left -= sum(2 * sizes[s] for s in full)
        waiting = waiting - full if full else set()
    return target


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[i:i + 8]) for i in range(len(tokens) - 7)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    return (len(tokens), sum(map(len, tokens)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def remove_passages(texts: list[str | None], window: int = 35) -> list[tuple[int, int, str]]:
    """(n_words, n_removed, text that stays) per text."""
    tokens = [words(t) for t in texts]
    count = Counter(tuple(t[i:i + window]) for t in tokens for i in range(len(t) - window + 1))
    out = []
    for t in tokens:
        gone = {i + k for i in range(len(t) - window + 1) if count[tuple(t[i:i + window])] > 1 for k in range(window)}
        out.append((len(t), len(gone), " ".join(w for i, w in enumerate(t) if i not in gone)))
    return out


def count_phrases(text: bytes, sample: bytes) -> int:
    """Phrases of a text, each the longest that occurs in the sample from where the last one ended."""
    begin, breaks = 0, 0
    for at in range(len(text)):
        if text[begin:at + 1] not in sample:
            breaks += 1
            begin = at if text[at:at + 1] in sample else at + 1
    return 1 + breaks


def search_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def ranked_documents(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """(item, rank, document, score) of the ten best documents per item; both tables hold (id, text)."""
    found = [(doc, Counter(search_terms(text))) for doc, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    df = Counter(term for _, c in found for term in c)
    out = []
    for item, text in items:
        scores = []
        for doc, count in found:
            m = 25 + 75 * count.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                        for t in search_terms(text) if t in count)
            if score:
                scores.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:10])]
    return out


def periodic_runs(tokens: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(tokens) // 3 + 1):
        at = 0
        while at + period < len(tokens):
            end = at
            while end + period < len(tokens) and tokens[end] == tokens[end + period]:
                end += 1
            if end - at + period >= max(24, 3 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))

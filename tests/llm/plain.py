"""Plain single-process versions of the corpus operators, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

BLANK_CUT = re.compile("[^\x20\x09-\x0d]+")
TERM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER_ASCII = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def top_k(rows, k=10, every=100):
    """``(query_id, rank, vec_id, score)`` of every id divisible by ``every``."""
    whole = {
        i: [math.floor(1024 * float(x)) for x in v]
        for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for q in (i for i in whole if i % every == 0):
        scored = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def url_verdict(url, rules, default="allow"):
    """``(host, path, rule, verdict)``."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate(LOWER_ASCII), found[2]) if found else ("", "")
    fits = []
    for rule, verdict in rules:
        at, _, rest = rule.partition("/")
        if (host == at or host.endswith("." + at)) and path.startswith("/" + rest):
            fits.append((len(rule), rule, verdict))
    _, rule, verdict = max(fits, default=(0, None, default))
    return host, path, rule, verdict


def contamination(docs, items, window=10):
    """``doc_id -> (n_words, n_hit, n_items, items_sha256)``."""
    where = defaultdict(set)
    for item, text in items:
        w = TERM.findall((text or "").translate(LOWER_ASCII))
        for i in range(max(1, len(w) - window + 1) if w else 0):
            where[tuple(w[i : i + window])].add(item)
    lengths = {len(p) for p in where}
    out = {}
    for doc, text in docs:
        w = TERM.findall((text or "").translate(LOWER_ASCII))
        hit, found = set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in where:
                    hit.update(range(i, i + n))
                    found |= where[tuple(w[i : i + n])]
        out[doc] = (len(w), len(hit), len(found), sha(",".join(sorted(map(str, found))).encode()))
    return out


def repeated_bytes(docs, length=50):
    """``doc_id -> (n_bytes, n_removed, n_spans, kept_sha256)``."""
    seen, out = set(), {}
    for doc, text in sorted(docs):
        raw = (text or "").encode()
        own = [raw[i : i + length] for i in range(len(raw) - length + 1)]
        gone = bytearray(len(raw))
        for i, x in enumerate(own):
            if x in seen:
                gone[i : i + length] = b"\x01" * length
        seen.update(own)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[doc] = (len(raw), sum(gone), len(re.findall(b"\x01+", gone)), sha(kept))
    return out


def repeated_words(docs, length=20):
    """``doc_id -> (n_words, n_removed, kept_sha256)``."""
    seen, out = set(), {}
    for doc, text in sorted(docs):
        w = BLANK_CUT.findall(text or "")
        gone = [False] * len(w)
        for i in range(len(w) - length + 1):
            x = tuple(w[i : i + length])
            if x in seen:
                gone[i : i + length] = [True] * length
            seen.add(x)
        kept = [x for x, g in zip(w, gone) if not g]
        out[doc] = (len(w), sum(gone), sha(" ".join(kept).encode()))
    return out


def shingles(text, n=4):
    w = BLANK_CUT.findall((text or "").translate(LOWER_ASCII))
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def similar_components(docs, n=4, percent=85):
    """``doc_id -> (n_shingles, component_id)``, comparing all pairs."""
    sets = {doc: shingles(text, n) for doc, text in docs}
    parent = {doc: doc for doc in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(doc for doc in sets if sets[doc])
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
                lo, hi = sorted((root(a), root(b)))
                parent[hi] = lo
    return {doc: (len(sets[doc]), root(doc)) for doc in sets}

"""The operators' results, computed the slow and obvious way."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {i: i + 32 for i in range(65, 91)}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def repeats(rows, phrase):
    """(doc_id, words, removed words, kept text) of (doc_id, text) rows."""
    texts = [BLANKS.findall(text or "") for _, text in rows]
    seen = Counter(tuple(w[i : i + phrase]) for w in texts for i in range(len(w) - phrase + 1))
    out = []
    for (doc_id, _), words in zip(rows, texts):
        gone = set()
        for i in range(len(words) - phrase + 1):
            if seen[tuple(words[i : i + phrase])] > 1:
                gone.update(range(i, i + phrase))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def statistics(text):
    """Words, their characters, symbols, repeated lines and repeated words."""
    words = BLANKS.findall(text or "")
    lines = [line for line in (text or "").split("\n") if BLANKS.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def near(rows, width, percent):
    """(doc_id, set size, smallest reachable doc_id), comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = BLANKS.findall((text or "").translate(FOLD))
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    holders, common = defaultdict(list), Counter()
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            common.update((other, doc_id) for other in holders[shingle])
            holders[shingle].append(doc_id)
    low = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while low[x] != x:
            x = low[x]
        return x

    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((root(a), root(b)))
            low[b] = a
    return [(doc_id, len(s), root(doc_id)) for doc_id, s in sets.items()]


def leaks(rows, items, window):
    """(doc_id, words, words hit, items found)."""
    wanted = defaultdict(set)
    for item_id, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(FOLD))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            wanted[tuple(words[i : i + window])].add(str(item_id))
    lengths = {len(w) for w in wanted}
    out = []
    for doc_id, text in rows:
        words, hit, found = ALPHANUMERIC.findall((text or "").translate(FOLD)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if items_of := wanted.get(tuple(words[i : i + n])):
                    found |= items_of
                    hit.update(range(i, i + n))
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return out


def targets(sizes, weights, limit):
    """Words each source gives, by resharing what is above the limits."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > limit * sizes[s]}
        if not over:
            return full | share
        full |= {s: float(limit * sizes[s]) for s in over}
        left -= sum(limit * sizes[s] for s in over)
        open_ -= over
    return full


def valid_card(match):
    digits = [int(d) for d in re.sub("[^0-9]", "", match)][::-1]
    total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))
    return 14 <= len(digits) <= 19 and total % 10 == 0


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", valid_card),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
]
KEYWORD = "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token"))
API_KEY = "[aA][pP][iI]_?[kK][eE][yY]"
SECRET = [
    ("assign", rf"""({KEYWORD}|{API_KEY})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", None),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m) >= 16),
    ("hex", r"[0-9a-f]+", lambda m: len(m) >= 32),
]


def spans(text, forms):
    """kind:begin:end of each valid match, by begin, then kind as listed."""
    found = []
    for order, (kind, form, valid) in enumerate(forms):
        for m in re.finditer(form, text or ""):
            if valid(m[0]) if valid else len(m[2]) >= 8:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(found)]

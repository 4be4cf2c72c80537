"""The operators' results in plain Python, for small inputs only."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def simhash_groups(docs: list[tuple], shingle: int = 4, radius: int = 4) -> list[tuple]:
    prints = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
        shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    unique = sorted(set(prints))
    root = {p: p for p in unique}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(unique):
        for b in unique[:i]:
            if (a ^ b).bit_count() <= radius:
                root[top(a)] = top(b)
    low = defaultdict(list)
    for (doc_id, _), p in zip(docs, prints, strict=True):
        low[top(p)] += [doc_id] if doc_id is not None else []
    return [(d, f"{p:016x}", min(low[top(p)], default=None)) for (d, _), p in zip(docs, prints, strict=True)]


def contamination(docs: list[tuple], items: list[tuple], window: int = 10) -> list[tuple]:
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))

    windows = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i:i + n])].add(item_id)
    sizes, out = {len(w) for w in windows}, []
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i:i + n])):
                    found |= own
                    hit.update(range(i, i + n))
        names = ",".join(sorted(str(x) for x in found if x is not None))
        out.append((doc_id, len(words), len(hit), len(found - {None}), sha(names), bool(hit)))
    return out


def repeats(docs: list[tuple], length: int) -> list[tuple]:
    texts = [(d, (t or "").encode()) for d, t in docs]
    seen = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = []
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        out.append((doc_id, len(t), sum(gone), runs, sha(bytes(b for b, g in zip(t, gone, strict=True) if not g))))
    return out


def line_dedup(docs: list[tuple], min_chars: int = 20, min_documents: int = 3) -> list[tuple]:
    def key(line):
        return ascii_lower(line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(h := holders[key(x)]) < min_documents
                or doc_id == max((d for d in h if d is not None), default=None)]
        out.append((doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return out


def url_verdict(url: str | None, rules: list[tuple[str, str]]) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = ascii_lower(host)
    fits = []
    for verdict, rule in rules:
        name, start = rule[:rule.index("/")], rule[rule.index("/"):]
        if (host == name or host.endswith("." + name)) and path.startswith(start):
            fits.append((len(name), len(start), rule, verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def conversation(turns: list[tuple]) -> tuple:
    """Of (role, text) in order: turns, their digest, and length and digest of what the assistant says."""
    learned = "".join(text or "" for role, text in turns if role == "assistant")
    return (len(turns), sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)), len(learned), sha(learned))


def tree(nodes: list[str], fanout: int) -> tuple[str | None, list[list[tuple[str, str]]]]:
    """Root of a Merkle tree, and each node's siblings left and right, level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            first = place // fanout * fanout
            paths[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + fanout])))
            places[i] = place // fanout
        nodes = [sha("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return (nodes or [None])[0], paths


def manifest(rows: list[tuple], fanout: int = 16) -> list[tuple]:
    """Of (source, doc_id, leaf): the same with subroot, root and siblings."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[0]].append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        by_source[source].sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees[source] = tree([r[2] for r in by_source[source]], fanout)
    root, above = tree([trees[s][0] for s in order], fanout)
    return [(*row, trees[s][0], root, path + over) for s, over in zip(order, above, strict=True)
            for row, path in zip(by_source[s], trees[s][1], strict=True)]


def cheapest_edits(turns: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Of (role, text, fault) in order: cost, letters and turns of the cheapest repair that sorts first.

    Keeps the best repair of the turns so far for each last role.
    """
    def may_follow(last, role):
        return role == "assistant" if last == "u" else role == "user" or (role[:1] == "s" and last == "")

    def offer(table, last, found):
        if last not in table or found[:2] < table[last][:2]:
            table[last] = found

    def with_inserts(table):
        for _ in range(3):
            for last, (cost, letters, out) in list(table.items()):
                for role in ("user", "assistant"):
                    if may_follow(last, role):
                        offer(table, role[0], (cost + 5, letters + "I", [*out, (role, "")]))
        return table

    best = with_inserts({"": (0, "", [])})
    for role, text, fault in turns:
        after: dict = {}
        for last, (cost, letters, out) in best.items():
            offer(after, last, (cost + 2, letters + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 if fault == "truncated" else 0
            if may_follow(last, role):
                offer(after, role[0], (cost + extra, letters + "K", [*out, (role, text)]))
            for new in ("user", "assistant"):
                if may_follow(last, new):
                    offer(after, new[0], (cost + extra + 1, letters + "R", [*out, (new, text)]))
        best = with_inserts(after)
    return min(v for last, v in best.items() if last in ("", "a"))


def repaired(turns: list[tuple]) -> tuple:
    """Of (turn, role, text): missing turns, faults by kind, wrong neighbours, and the cheapest repair."""
    turns = sorted(((t, role or "", text or "") for t, role, text in turns),
                   key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, marked = set(), []
    for _, role, text in turns:
        visible = text.strip(" \t\n\x0b\f\r")
        fault = ("blank" if not visible else "duplicate" if (role, text) in seen
                 else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
        marked.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    wrong = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, letters, out = cheapest_edits(marked)
    faults = Counter(fault for _, _, fault in marked)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults["blank"], faults["duplicate"],
            faults["truncated"], wrong, cost, letters, sha("\n".join(f"{r}:{t}" for r, t in out)))


def base_scores(docs: list[tuple], learned) -> dict:
    """Tokens, known tokens, training tokens and log10 probability by add-one token frequencies of each text."""
    tokens = {d: [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(t or "")), None] for d, t in docs}
    counts = Counter(t for d, found in tokens.items() if learned(d) for t in found)
    total = sum(counts.values())
    return {d: (len(found), sum(counts[t] > 0 for t in found), total,
                sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found)) for d, found in tokens.items()}

"""Plain restatements of operators, row by row and without shortcuts, to compare with."""

import hashlib
import re


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> list[list[str]]:
    """All levels of the tree over ``nodes``, the root last."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def climb(levels: list[list[str]], place: int, node: str) -> tuple[list[str], str]:
    """Siblings from a leaf upwards, and the root with ``node`` in the leaf's place."""
    siblings = []
    for level in levels[:-1]:
        pair = level[place // 2 * 2:place // 2 * 2 + 2]
        siblings += [x for i, x in enumerate(pair) if i != place % 2]
        pair[place % 2] = node
        node, place = digest(*pair), place // 2
    return siblings, node


def manifest(rows: list[tuple]) -> list[tuple]:
    """(group, key, leaf, current) -> the same with subroot, root, siblings and the root with ``current`` in it."""
    def named(group):
        return (group is not None, (group or "").encode())

    trees = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3]))
             for g in sorted({r[0] for r in rows}, key=named)}
    levels = {g: tree([r[2] for r in leaves]) for g, leaves in trees.items()}
    top = tree([x[-1][0] for x in levels.values()])
    out = []
    for at, (g, leaves) in enumerate(trees.items()):
        for place, row in enumerate(leaves):
            low, node = climb(levels[g], place, row[3])
            high, node = climb(top, at, node)
            out.append((*row, levels[g][-1][0], top[-1][0], low + high, node))
    return out


def repair(turns: list[tuple]) -> tuple:
    """(turn, role, text) in order -> gaps, blank, duplicate, truncated, illegal, cost, audit, digest of the best repair.

    Tries every sequence of edits with up to two inserted turns at each place.
    """
    counts, faults, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, [], set()
    for _, role, text in turns:
        body = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        if fault:
            counts[fault] += 1
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    numbers = {t[0] for t in turns if t[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0

    found = []

    def go(at: int, cost: int, audit: str, made: list[str], inserted: int) -> None:
        roles = "".join(m[0] for m in made)
        if not re.fullmatch(r"s?(ua)*u?", roles):
            return
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            found.append((cost, audit, made))
        if inserted < 2:
            for role in ("user", "assistant"):
                go(at, cost + 3, audit + "I", [*made, f"{role}:"], inserted + 1)
        if at == len(turns):
            return
        _, role, text = turns[at]
        go(at + 1, cost + 4, audit + "D", made, 0)
        if faults[at] not in ("blank", "duplicate"):
            extra = 3 if faults[at] == "truncated" else 0
            if role[:1] in ("s", "u", "a"):
                go(at + 1, cost + extra, audit + "K", [*made, f"{role}:{text}"], 0)
            for other in ("user", "assistant"):
                go(at + 1, cost + extra + 3, audit + "R", [*made, f"{other}:{text}"], 0)

    go(0, 0, "", [], 0)
    cost, audit, made = min(found)
    return gaps, *counts.values(), illegal, cost, audit, digest("\n".join(made))


def verdict(url: str | None, rules: list[tuple], otherwise: str = "allow") -> tuple:
    """host, path, rule and verdict of a URL under (host, path, verdict) rules."""
    host = path = ""
    if url is not None and "://" in url:
        rest = re.split(r"[?#]", url.split("://", 1)[1], maxsplit=1)[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, otherwise)

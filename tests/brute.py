"""Plain-Python versions of the linking rules, for checking the Spark jobs on small inputs."""

from __future__ import annotations


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def score(a, b):
    if a is None or b is None:
        return None
    m = max(len(a), len(b))
    if m == 0:
        return None
    return (m - levenshtein(a, b)) / m


def linked(a, b, threshold=0.5) -> bool:
    """Equal non-NULL birth dates and a score above the threshold."""
    if a is None or b is None:
        return False
    if a["date_of_birth"] is None or a["date_of_birth"] != b["date_of_birth"]:
        return False
    s = score(a["player_name"], b["player_name"])
    return s is not None and s > threshold


def blend_rows(p1: list[dict], p2: list[dict], p3: list[dict]) -> list[tuple]:
    """Full outer join of 1 and 2, then full outer join with 3 on either link; repeats kept."""
    ab = []
    used2 = set()
    for a in p1:
        hit = False
        for j, b in enumerate(p2):
            if linked(a, b):
                ab.append((a, b))
                used2.add(j)
                hit = True
        if not hit:
            ab.append((a, None))
    ab += [(None, b) for j, b in enumerate(p2) if j not in used2]
    out = []
    used3 = set()
    for a, b in ab:
        hit = False
        for k, c in enumerate(p3):
            if linked(a, c) or linked(b, c):
                out.append((a, b, c))
                used3.add(k)
                hit = True
        if not hit:
            out.append((a, b, None))
    out += [(None, None, c) for k, c in enumerate(p3) if k not in used3]
    return out


def _int(text, bits):
    import re

    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _double(text):
    import re

    if text is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    return float(text)


def _date(text):
    import datetime as dt
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def feed_lines(responses: list[dict]):
    """(fetch_id, line_no, line) of data lines of landed bodies."""
    for r in responses:
        if r["status"] != 200 or not r["body"]:
            continue
        for i, line in enumerate(r["body"].split("\n"), 1):
            if i == 1 or line.strip(" ") == "":
                continue
            yield r["fetch_id"], i, line


def feed_rows(responses: list[dict]) -> list[tuple]:
    import csv

    out = []
    for fid, no, line in feed_lines(responses):
        f = next(csv.reader([line]))
        f = [x if x != "" else None for x in f] + [None] * 7
        out.append((fid, no, _int(f[0], 64), f[1], f[2], _int(f[3], 32), _double(f[4]), _date(f[5]), _date(f[6])))
    return out


def malformed(responses: list[dict]) -> list[tuple]:
    import csv

    out = []
    for fid, no, line in feed_lines(responses):
        f = next(csv.reader([line]))
        bad = len(f) != 7
        g = f + [""] * 7
        checks = [
            (g[0], g[0] != "None" and _int(g[0], 64) is None),
            (g[3], _int(g[3], 32) is None),
            (g[4], _double(g[4]) is None),
            (g[5], _date(g[5]) is None),
            (g[6], _date(g[6]) is None),
        ]
        bad = bad or any(v != "" and failed for v, failed in checks)
        if bad:
            out.append((fid, no, line))
    return out

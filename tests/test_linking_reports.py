"""Linkage reports agree with nested-loop Python versions on small inputs."""

import pytest

from tests.brute import blend_rows, score
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root
from touchline.plans import linking
from touchline.plans.players import normalize, normalize_all
from touchline.sources.raw import read_providers

FOLDERS = ["sf0.001", "odd"]


def _plain(spark, folder):
    raw = read_providers(spark, f"{data_root()}/{folder}")
    return raw, [[r.asDict() for r in normalize(df, k).collect()] for k, df in zip((1, 2, 3), raw)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_unmatched_conflicts_coverage(spark, folder):
    raw, p = _plain(spark, folder)
    rows = blend_rows(*p)
    records = linking.blend_records(*linking.normalized_providers(*raw))

    unmatched = []
    for a, b, c in rows:
        present = [(k, r) for k, r in ((1, a), (2, b), (3, c)) if r is not None]
        if len(present) == 1:
            k, r = present[0]
            unmatched.append((k, r["provider_id"], r["player_name"], r["date_of_birth"]))
    assert_same_rows(rows_of_spark(linking.unmatched(records)), unmatched, "unmatched")

    cov = {}
    for a, b, c in rows:
        key = tuple(r is not None and r["provider_id"] is not None for r in (a, b, c))
        cov[key] = cov.get(key, 0) + 1
    got = linking.coverage(linking.crosswalk_view(records))
    assert_same_rows(rows_of_spark(got), [k + (v,) for k, v in cov.items()], "coverage")

    conflicts = []
    for a, b, c in rows:
        present = [r for r in (a, b, c) if r is not None]
        if len(present) < 2:
            continue
        g = {r["gender"][:1].lower() for r in present if r["gender"] is not None and r["gender"][:1] != ""}
        g |= {"" for r in present if r["gender"] == ""}
        cn = {r["country"] for r in present if r["country"] is not None}
        gc, cc = len(g) > 1, len(cn) > 1
        if gc or cc:
            conflicts.append(((a or {}).get("provider_id"), (b or {}).get("provider_id"), (c or {}).get("provider_id"), gc, cc))
    got = linking.conflicts(records).drop("global_player_id")
    assert_same_rows(rows_of_spark(got), conflicts, "conflicts")


@pytest.mark.parametrize("folder", FOLDERS)
def test_best_match_and_linkage(spark, folder):
    raw, p = _plain(spark, folder)
    r1 = {(r["provider_id"], r["player_name"], r["date_of_birth"]) for r in p[0]}
    r2 = {(r["provider_id"], r["player_name"], r["date_of_birth"]) for r in p[1]}
    r1 = [t for t in r1 if None not in t]
    r2 = [t for t in r2 if None not in t]
    pairs = []
    for a in r1:
        for b in r2:
            if a[2] == b[2]:
                s = score(a[1], b[1])
                if s is not None and s > 0.5:
                    pairs.append((a, b, s))
    links = {(a[0], b[0], s) for a, b, s in pairs}
    n = normalize_all(*raw)
    assert_same_rows(rows_of_spark(linking.name_linkage(n)), sorted(links), "linkage")

    def best(rec, side):
        cands = [(-s, (b if side == 0 else a)[0], (b if side == 0 else a)[1], (b if side == 0 else a))
                 for a, b, s in pairs if (a if side == 0 else b) == rec]
        return min(cands)[3] if cands else None

    mutual = [(a[0], b[0], s) for a, b, s in pairs if best(a, 0) == b and best(b, 1) == a]
    got = linking.best_matches(linking.record_pairs(n, providers=(1, 2)))
    assert_same_rows(rows_of_spark(got), mutual, "best match")


@pytest.mark.parametrize("folder", FOLDERS)
def test_clusters_are_connected_components(spark, folder):
    raw, p = _plain(spark, folder)
    nodes = {(k, r["provider_id"]) for k in (1, 2, 3) for r in p[k - 1] if r["provider_id"] is not None}
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    recs = [(k, r) for k in (1, 2, 3) for r in p[k - 1] if r["provider_id"] is not None]
    for i, (ka, a) in enumerate(recs):
        for kb, b in recs[i + 1:]:
            if ka == kb or a["date_of_birth"] is None or a["date_of_birth"] != b["date_of_birth"]:
                continue
            s = score(a["player_name"], b["player_name"])
            if s is not None and s > 0.5:
                ra, rb = find((ka, a["provider_id"])), find((kb, b["provider_id"]))
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    expected = []
    for members in groups.values():
        m = min(members)
        expected += [(x[0], x[1], m[0], m[1]) for x in members]
    got = linking.clusters(normalize_all(*raw))
    assert_same_rows(rows_of_spark(got), expected, "clusters")


def test_linked_sets_are_neither_shuffled_nor_saved(spark, monkeypatch):
    raw, p = _plain(spark, "sf0.001")
    saved = []
    monkeypatch.setattr(linking, "materialize", lambda df: saved.append(df.columns) or df.checkpoint())
    records = linking.blend_records(*linking.normalized_providers(*raw), fields=linking.CROSSWALK_FIELDS)
    assert records.count() <= len(blend_rows(*p))
    assert saved and not any({"r1", "r2", "r3"} <= set(columns) for columns in saved)
    assert set(records.schema["r1"].dataType.names) == set(linking.CROSSWALK_FIELDS)


def test_records_with_very_many_copies_are_all_kept(spark, monkeypatch):
    monkeypatch.setattr(linking, "COPY_CHUNK", 4)
    raw, p = _plain(spark, "sf0.001")
    raw = [df.union(df) for df in raw]
    rows = blend_rows(*[rows + rows for rows in p])
    assert linking.crosswalk(*raw).count() == len(rows)

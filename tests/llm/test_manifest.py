"""The dataset manifest against a plain recursive Merkle tree."""

import hashlib

from matchcast.llm import manifest as M

COLUMNS = ["row", "source", "tree"]
SCHEMA = "row long, source string, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def root_and_proofs(nodes):
    """The root, and per node the digests left and right of it on every level."""
    proofs, level, places = [[] for _ in nodes], nodes, list(range(len(nodes)))
    while len(level) > 1:
        for proof, at in zip(proofs, places):
            first = at - at % 3
            proof.append(("".join(level[first:at]), "".join(level[at + 1:first + 3])))
        level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
        places = [at // 3 for at in places]
    return level[0], proofs


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [root_and_proofs([leaf(r) for r in groups[name]]) for name in names]
    root, above = root_and_proofs([t[0] for t in trees])
    return {row: (leaf(row), tree[0], root, own + up) for name, tree, up in zip(names, trees, above)
            for row, own in zip(groups[name], tree[1])}


def made_rows():
    """One source with most rows, sources of 1 to 10 rows, null and empty sources and texts beyond ASCII."""
    rows = [(i, "large", f"text {i}") for i in range(800)]
    rows += [(1000 * n + i, f"s{n}", "é 🙂" * i) for n in range(1, 11) for i in range(n)]
    return rows + [(-1, None, None), (-2, None, ""), (-3, "", "x"), (-4, "ü", "y")]


def test_manifest_equals_a_plain_tree(spark):
    rows = made_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    checked = M.verify_rows(M.build_manifest(table, "row", "source", COLUMNS), table, "row", COLUMNS).collect()
    known = {row[0]: value for row, value in expected(rows).items()}
    assert len(checked) == len(rows)
    for r in checked:
        assert (r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["siblings"]]) == known[r["row_id"]]
        assert r["verified"] and r["folded_root"] == r["root"]


def test_changes_are_found(spark):
    rows = made_rows()[-40:] + [(None, "s1", "no id")]
    manifest = M.build_manifest(spark.createDataFrame(rows, SCHEMA), "row", "source", COLUMNS)
    changed = [(i, s, "other" if i == -4 else t) for i, s, t in rows if i != -3] + [(5, "s1", "new")]
    result = {r["row_id"]: r["verified"] for r in
              M.verify_rows(manifest, spark.createDataFrame(changed, SCHEMA), "row", COLUMNS).collect()}
    assert {i for i, verified in result.items() if not verified} == {-4, 5}
    assert len(result) == len(changed)


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y")]
    table = spark.createDataFrame(rows, SCHEMA)
    manifest = M.build_manifest(table, "row", "source", COLUMNS)
    assert manifest.entries.count() == 3
    checked = M.verify_rows(manifest, table, "row", COLUMNS)
    first = min(leaf(r) for r in rows)
    assert sorted(r["verified"] for r in checked.collect()) == sorted(leaf(r) == first for r in rows)
    nothing = M.build_manifest(table.limit(0), "row", "source", COLUMNS)
    assert M.verify_rows(nothing, table, "row", COLUMNS).where("verified").count() == 0
    assert M.verify_rows(manifest, table.limit(0), "row", COLUMNS).count() == 0

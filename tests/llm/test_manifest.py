import hashlib

from pyspark.sql import functions as F

from sheaf.llm.manifest import build_manifest, fold_proof, proof_digest, row_digest

SCHEMA = "doc_id bigint, source string, text string, lo int, tree string, root string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _fold(nodes):
    """Digest of a tree over (digest, leaves below it) and the siblings of each leaf, level by level."""
    siblings = {leaf: "" for _, below in nodes for leaf in below}
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 3):
            run = nodes[at : at + 3]
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    siblings[leaf] += "".join(d for j, (d, _) in enumerate(run) if j != i)
            above.append((_h(*[d for d, _ in run]), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0], siblings


def _brute(rows):
    groups = {}
    for i, r in enumerate(rows):
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, _leaf(*r[:3]), i))
    trees, subroot = {}, {}
    for name, leaves in groups.items():
        subroot[name], own = _fold([(digest, [i]) for _, _, digest, i in sorted(leaves)])
        trees |= own
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    root, above = _fold([(subroot[s], [s]) for s in order])
    return sorted((_leaf(*r[:3]), subroot[r[1]], root, _h(trees[i], above[r[1]])) for i, r in enumerate(rows))


def _rows():
    """Made-up rows: groups of 1 to 40, one without a name, null ids and texts, and a repeated row."""
    rows = [(i, f"s{g}", "é\n" * (i % 3), 1, "t", "r") for g, n in enumerate([1, 2, 3, 4, 9, 10, 28, 40]) for i in range(n)]
    return [*rows, (7, None, None, 1, None, "r"), (None, None, "", 1, "t", None), (None, "ß", "x", 1, "t", "r"), rows[5], rows[5]]


def test_every_proof_matches_a_plain_tree(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    proved = build_manifest(docs)
    assert proved.columns == ["doc_id", "source", "text", "lo", "tree", "leaf", "subroot", "root", "proof"]
    got = proved.select("leaf", "subroot", "root", proof_digest(F.col("proof")), fold_proof(F.col("leaf"), F.col("proof")), "lo", "tree").collect()
    assert sorted(tuple(r)[:4] for r in got) == _brute(rows)
    assert all(r[4] == r["root"] and r["lo"] == 1 for r in got)


def test_one_changed_row_is_found(spark):
    docs = spark.createDataFrame([(i, "s", f"text {i}") for i in range(20)], "doc_id bigint, source string, text string")
    leaf = lambda text: row_digest(F.col("doc_id"), text)
    rows = docs.withColumns({"leaf": leaf(F.col("text")), "found": leaf(F.when(F.col("doc_id") == 13, "other").otherwise(F.col("text")))})
    wrong = build_manifest(rows).where(fold_proof(F.col("found"), F.col("proof")) != F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [13]


def test_lone_row_and_empty_table(spark):
    rows = spark.createDataFrame([(1, None, "a")], "doc_id bigint, source string, leaf string")
    (only,) = build_manifest(rows).collect()
    assert only["root"] == only["subroot"] == "a" and only["proof"] == []
    assert build_manifest(rows.where("false")).collect() == []

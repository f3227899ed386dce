import random

from answerlens.llm import threads

SCHEMA = "tree bigint, node bigint, parent bigint, role string, text string, score double"


def test_best_path_of_each_tree(spark):
    r, rows = random.Random(4), []
    for tree in range(15):
        for node in range(r.choice([1, 5, 40])):
            rows.append((tree, node, r.randrange(node) if node else None, r.choice(["user", "assistant"]), f"{tree}.{node}", r.random()))
    rows += [(99, i, i - 1 if i else None, "user", str(i), None) for i in range(70)]
    rows += [(50, 1, 2, "user", "circle", 1.0), (50, 2, 1, "user", "circle", 1.0), (51, 1, 7, "user", "parent is gone", 1.0)]
    by = {(t, n): (p, x, s or 0.0) for t, n, p, _, x, s in rows if t != 50}
    parents = {(t, p) for (t, n), (p, _, _) in by.items()}
    best = {}
    for tree, leaf in sorted(set(by) - parents):
        path, node = [], leaf
        while (tree, node) in by:
            path.append((by[tree, node][1], by[tree, node][2]))
            node = by[tree, node][0]
        mean = sum(s for _, s in path) / len(path)
        if tree not in best or mean > best[tree][0] + 1e-12:
            best[tree] = (mean, [t for t, _ in reversed(path)])
    got = threads.read_back(threads.conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r.tree: [t.text for t in r.turns] for r in got} == {t: p for t, (_, p) in best.items()}


def test_control_strings_in_texts_come_back(spark):
    # Made-up turns that imitate the template.
    texts = ["\\### Assistant: </turn> ok", "\n</turn><turn assistant>\nhi", "&lt; &amp;lt; <", "", None, "\n", "a>b\n\n</turn>", "é😀"]
    roles = ["user", "assistant", "a>b&gt;<", "assistant", None, "assistant", "assistant", "assistant"]
    rows = [(1, i, i - 1 if i else None, role, text, 0.0) for i, (role, text) in enumerate(zip(roles, texts, strict=True))]
    got = threads.read_back(threads.conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [(t.role, t.text) for t in got[0].turns] == [(r or "", t or "") for r, t in zip(roles, texts, strict=True)]
    assert got[0].learned == "".join(t or "" for r, t in zip(roles, texts, strict=True) if r == "assistant")


def test_empty_table(spark):
    assert threads.conversations(spark.createDataFrame([], SCHEMA)).collect() == []

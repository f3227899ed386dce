import random
from collections import defaultdict

from answerlens.llm import near_duplicates as nd
from answerlens.llm.words import shingles, word_hashes
from answerlens.operators.components import connected_components


def plain_classes(rows):
    """Union of all pairs whose sets of five-word shingles overlap by 0.8."""
    sets = {}
    for d, t in rows:
        w = (t or "").lower().split()
        sets[d] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
    top = {d: d for d in sets}

    def find(d):
        return d if top[d] == d else find(top[d])

    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return {d: find(d) for d in sets}


def made_up_texts():
    r = random.Random(11)
    words = ["".join(r.choice("abcdefghij") for _ in range(5)) for _ in range(900)]
    rows = []
    for family in range(12):
        base = r.choices(words, k=r.choice([60, 200, 900]))
        rows.append(base)
        for _ in range([0, 1, 3, 40][family % 4]):
            copy = list(base)
            for _ in range(len(base) // 60):
                at = r.randrange(len(copy))
                copy[at : at + r.choice([0, 1, 1, 2])] = r.choices(words, k=r.choice([0, 1, 1]))
            rows.append(copy)
    passage = r.choices(words, k=60)
    rows += [r.choices(words, k=90) + passage for _ in range(20)]
    rows = [" ".join(x) for x in rows]
    rows += [None, "", " ", "a b", "a b", "A  b\n", "a b c", "x " * 300, "x " * 320, rows[3], rows[3].upper()]
    r.shuffle(rows)
    return list(enumerate(rows))


def test_equals_comparing_all_pairs(documents):
    rows = made_up_texts()
    got = nd.near_duplicates(documents(rows).repartition(4)).collect()
    want = plain_classes(rows)
    # Shingles repeated within one text count each time here, so skip that text.
    loops = {d for d, t in rows if t and t.startswith("x x")}
    assert {r.doc_id: r.class_id for r in got if r.doc_id not in loops} == {d: c for d, c in want.items() if d not in loops}
    assert all(r.keep == (r.doc_id == r.class_id) for r in got) and len(got) == len(rows)


def test_short_texts_equal_comparing_all_pairs(documents):
    r = random.Random(5)
    rows = []
    for family in range(150):
        base = [f"w{family}x{i}" for i in range(9 + family % 30)]
        rows += [base, [*base, "more"], [*base[:-1], "other"]]
        if family % 3 == 0:
            rows.append(["one", "line", "that", "all", "of", "these", "share", *base])
    r.shuffle(rows)
    rows = list(enumerate(" ".join(x) for x in rows))
    got = {x.doc_id: x.class_id for x in nd.near_duplicates(documents(rows)).collect()}
    assert got == plain_classes(rows)


def edited_families(families, members):
    """Texts whose copies differ from each other by about a fifth of their shingles."""
    r = random.Random(23)
    rows = []
    for family in range(families):
        base = [f"w{family}x{i}" for i in range(r.randrange(60, 400))]
        for _ in range(members):
            copy = list(base)
            for at in r.sample(range(len(base)), round(len(base) / 90)):
                copy[at] = f"e{r.random()}"
            rows.append(" ".join(copy))
    r.shuffle(rows)
    return list(enumerate(rows))


def test_families_near_the_least_similarity_equal_comparing_all_pairs(documents):
    rows = edited_families(40, 12)
    got = {x.doc_id: x.class_id for x in nd.near_duplicates(documents(rows)).collect()}
    want = plain_classes(rows)
    assert len(set(want.values())) > 60
    assert got == want


def test_large_groups_are_split_into_blocks(documents, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 8)
    rows = edited_families(3, 70)
    got = {x.doc_id: x.class_id for x in nd.near_duplicates(documents(rows)).collect()}
    assert got == plain_classes(rows)


def test_texts_without_candidates_are_not_shuffled(spark, documents, monkeypatch):
    plans, saved = [], nd.saved

    def noted(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df, job)

    monkeypatch.setattr(nd, "saved", noted)
    rows = edited_families(5, 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more ids than fit a broadcast
    try:
        got = {x.doc_id: x.class_id for x in nd.near_duplicates(documents(rows)).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == plain_classes(rows)
    over_documents = [p for p in plans if "Scan ExistingRDD" in p]
    assert over_documents and not any("SortMergeJoin" in p for p in over_documents)


def test_only_links_that_join_classes_leave_a_group():
    # Two families, each a row of texts that drift apart, so that most of their pairs are unlike.
    texts = [[f"w{family}x{i}" for i in range(at, at + 100)] for family in range(2) for at in range(0, 400, 5)]
    found = [nd.shingles(nd.word_hashes(" ".join(x))) for x in texts]
    rows = nd.pd.DataFrame(
        [(0, 7, 0, doc, doc, nd.signature(f).tobytes(), nd.occurrences(f).tobytes(), asks) for asks in (False, True) for doc, f in enumerate(found)],
        columns=["nth", "key", "block", "doc", "class", "signature", "found", "asks"],
    )
    links = nd.pd.concat(nd._joining_links(iter([rows[:200], rows[200:]])))
    assert len(links) == len(texts) - 2
    assert ((links.a < 80) == (links.b < 80)).all()


def test_exactly_the_least_similarity_is_enough():
    a, b = nd.np.arange(31, dtype=nd.np.uint64), nd.np.arange(3, 35, dtype=nd.np.uint64)
    assert nd.aligned_similarity(a, b) == 28 / 35 == nd.SIMILARITY


def test_alignment_needs_the_same_order():
    def similarity(a, b):
        return nd.aligned_similarity(*(nd.occurrences(shingles(word_hashes(" ".join(map(str, x))))) for x in (a, b)))

    words = list(range(400))
    assert similarity(words, words) == similarity([], []) == 1
    assert similarity(words, words[:200] + words[201:]) > 0.95
    assert similarity(words, words[200:] + words[:200]) < 0.8
    assert similarity(words, words[:250]) == similarity(words, []) == 0
    assert 0.9 < similarity(words, words[:100] + words[110:120] + words[100:110] + words[120:]) < 1


def test_empty_table(documents):
    assert nd.near_duplicates(documents([])).collect() == []


def test_components_equal_a_plain_walk(spark):
    r = random.Random(1)
    pairs = [(r.randrange(300), r.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1060)]
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    want = {}
    for node in sorted(near):
        stack = [node] if node not in want else []
        while stack:
            n = stack.pop()
            if n not in want:
                want[n] = node
                stack += near[n]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert got == {n: c for n, c in want.items() if near[n] - {n}}

import numpy as np
import pytest

from answerlens.llm import vector_links as vl
from answerlens.storage import saved


def brute_force(rows):
    unit, out = {}, {}
    for i, v, label in rows:
        if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            unit[i] = np.array(v, float) / np.linalg.norm(np.array(v, float))
    labels = {i: label for i, _, label in rows}
    near = {i: [j for j in unit if j != i and i in unit and labels[i] == labels[j] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.93] for i in labels}
    for start in sorted(labels):
        stack = [start]
        while stack:
            i = stack.pop()
            if i not in out:
                out[i] = (len(near[i]), start)
                stack += near[i]
    return out


def made_up_vectors(families, size, seed=0):
    r, rows = np.random.default_rng(seed), []
    for family in range(families):
        centre = r.normal(size=16)
        for _ in range(size if family else 6 * size):
            v = (centre + r.normal(size=16) * 0.28).astype(np.float32)
            rows.append((v.tolist(), family % 3))
    rows += [(rows[0][0], rows[0][1])] * 7 + [(rows[0][0], 2), ([2 * x for x in rows[5][0]], rows[5][1])]
    rows += [(None, 1), ([], 1), ([0.0] * 16, 1), ([float("nan")] + [1.0] * 15, 1), ([None] + [1.0] * 15, 1)]
    rows += [(rows[1][0], None), ([float("inf")] + [0.0] * 15, 1), ([1e-30] * 16, 0), ([1e30] * 16, 0)]
    # Vectors of other lengths, each with partners of its own length.
    rows += [([*(rows[0][0] * 3)[:n], 0.01 * k], 1) for n in (2, 14, 15, 39) for k in range(4)]
    order = r.permutation(len(rows))
    return [(i, *rows[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize("block", [1024, 16])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vl, "BLOCK_ROWS", block)
    rows = made_up_vectors(12, 25)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(3)
    got = vl.vector_links(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute_force(rows)
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert sum(r.n_links for r in got) > 500


def test_parts_send_codes_and_the_vectors_that_pass(spark, monkeypatch):
    monkeypatch.setattr(vl, "BLOCK_ROWS", 16)
    monkeypatch.setattr(vl, "PART_VALUES", 16 * 50)
    sent = {}
    monkeypatch.setattr(vl, "saved", lambda df, job: sent.setdefault(job, []).append(kept := saved(df, job)) or kept)
    rows = made_up_vectors(12, 25, seed=3)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(3)
    got = vl.vector_links(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute_force(rows)
    assert max(r.parts for df in sent["vector-parts"] for r in df.collect()) > 2


def test_empty_table(spark):
    assert vl.vector_links(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).collect() == []

import math

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from reelhouse.llm import topk, vector_links
from reelhouse.llm.components import smallest_reachable, smallest_roots
from reelhouse.llm.topk import top_scores
from reelhouse.llm.vector_links import link_vectors

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    """Vectors in tight and loose groups, with copies and unusable ones."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    out = []
    for i in range(600):
        v = centres[i % 12] + rng.standard_normal(16) * [0.05, 0.12, 0.3, 1][i // 12 % 4]
        out.append((i, [float(np.float32(x)) for x in v / 4], i % 12 % 5 if i % 12 < 10 else None))
    hot = out[24][1]
    out += [(i, hot, 0) for i in range(600, 700)]
    out += [(700, None, 0), (701, [], 0), (702, [0.0] * 16, 0), (703, [NAN] + hot[1:], 0), (704, [INF] + hot[1:], 0),
            (705, [None] + hot[1:], 0), (706, hot[:8], 0), (750, hot[:8], 0), (None, hot, 0), (24, hot, 0), (707, [x * 3 for x in hot], 0)]
    return out


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as length", "2 as vector")


def usable(rows):
    return {i: (v, lab) for i, v, lab in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}


def test_best_scores_equal_comparing_everything(spark, rows):
    whole = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, (v, _) in usable(rows).items()}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        scored = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:5])]
    df = frame(spark, rows)
    for options in ({}, {"block": 64, "query_block": 5, "slices": 3}):
        got = top_scores(df, F.col("vec_id") % 50 == 0, **options).collect()
        assert sorted(map(tuple, got)) == sorted(want)
    assert top_scores(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_links_equal_comparing_everything(spark, rows):
    good = {i: (np.array(np.float32(v), float), lab) for i, (v, lab) in usable(rows).items() if any(v) and lab is not None}
    near = {i: set() for i, _, _ in rows if i is not None}
    for i, (v, lab) in good.items():
        for j, (w, other) in good.items():
            if i < j and lab == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                near[i].add(j)
                near[j].add(i)
    want = {}
    for i in sorted(near):
        todo = [i]
        while todo:
            if (x := todo.pop()) not in want:
                want[x] = i
                todo += near[x]
    for block in (2048, 40):
        got = {r.vec_id: r for r in link_vectors(frame(spark, rows), block=block).collect()}
        assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {i: (len(near[i]), c, c == i) for i, c in want.items()}
    assert link_vectors(frame(spark, rows).limit(0)).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 400)] + [(5, 5), (3, 2), (2, 3), (None, 4)]
    for block in (2_000_000, 20):
        got = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(links, "a long, b long"), block).collect()}
        assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(300, 400)]} | {5: 5, 2: 2, 3: 2}


def test_components_of_random_links_in_small_blocks(spark):
    ends = np.random.default_rng(5).integers(0, 400, (330, 2)).tolist()
    nodes, roots = smallest_roots(*np.array(ends).T)
    want = {x: x for x in nodes.tolist()}
    for _ in want:
        for a, b in ends:
            want[a] = want[b] = min(want[a], want[b])
    assert dict(zip(nodes.tolist(), roots.tolist())) == want
    got = smallest_reachable(spark.createDataFrame(ends, "a long, b long"), block=40).collect()
    assert {r.node: r.component for r in got} == want


def test_codes_and_cutoffs_leave_out_most_products(monkeypatch):
    computed = []
    for module in (topk, vector_links):
        whole = module.paired_products
        monkeypatch.setattr(module, "paired_products", lambda a, b, i, j, f=whole: computed.append(len(i)) or f(a, b, i, j))
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((400, 64))
    vectors[200:210] = vectors[:10] + 0.01
    ids = pa.array(range(400))
    coded = next(vector_links._encode(iter([pa.record_batch([ids, ids, pa.array(vectors.tolist())], ["vec_id", "label", "embedding"])])))
    links = vector_links._link_tile(0.93)(pa.Table.from_batches([coded]).append_column("side", pa.array([3] * 400)))
    assert sorted(links["vec_id"].to_pylist()) == [*range(10), *range(200, 210)]
    assert 20 <= computed.pop() <= 40
    rows = pa.table({"vec_id": [*range(20), *range(400)], "vector": np.floor(256 * vectors[[*range(20), *range(400)]]).tolist(),
                     "is_query": [True] * 20 + [False] * 400})
    lists = topk._search(5, 4)(rows)
    assert len(lists) == 100 and computed.pop() <= 20 * 4 * 6

import pytest

from reelhouse.llm.mixing import mix_sources


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, cap=2):
    """Fill sources by weight, close those that are full, and share out the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while open_ and left > 1e-9:
        total, given = sum(weight[s] for s in open_), left
        for s in list(open_):
            more = given * weight[s] / total
            target[s] += more
            left -= more
            if target[s] >= cap * sizes[s]:
                left += target[s] - cap * sizes[s]
                target[s] = cap * sizes[s]
                open_.discard(s)
    return target


def test_targets_and_taken_words(spark):
    rows = [(i, ("w " * (1 + i * 7 % 90)), [None, "b", "Z", "é", "hot", "hot", "hot"][i % 7]) for i in range(1500)]
    rows += [(5000, None, "b"), (5001, " \t\n", "b"), (5002, "one", "tiny"), (5003, "word " * 20000, "Z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(df.repartition(6)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    sizes, taken = {}, {}
    for i, text, source in rows:
        r = by_id[i]
        assert r["size"] == len((text or "").split())
        assert 0 <= r.taken <= 2 * r["size"]
        assert r.taken == sum(p.words for p in r.pieces or [])
        assert all(0 <= p.shard < 16 and p.first_word + p.words <= r["size"] for p in r.pieces or [])
        sizes[source] = sizes.get(source, 0) + r["size"]
        taken[source] = taken.get(source, 0) + r.taken
    target = expected_targets(sizes)
    for i, _, source in rows:
        assert by_id[i].target == pytest.approx(target[source])
        assert by_id[i].source_size == sizes[source]
    for s in sizes:
        assert taken[s] == pytest.approx(target[s], rel=0.03, abs=1)
    again = {r.doc_id: r.taken for r in mix_sources(df.repartition(3)).collect()}
    assert again == {i: r.taken for i, r in by_id.items()}
    shares = {}
    for r in got:
        for p in r.pieces or []:
            shares[p.shard] = shares.get(p.shard, 0) + p.words
    assert max(shares.values()) - min(shares.values()) < 6 * 256


def test_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b", "s", 9)] * 4 + [(None, None, None, 9)], "doc_id long, text string, source string, taken int")
    assert sorted(r["size"] for r in mix_sources(df).collect()) == [0, 2, 2, 2, 2]
    assert mix_sources(df.limit(0)).count() == 0
    assert [r.taken for r in mix_sources(df.where("doc_id is null")).collect()] == [0]

"""The mix meets its targets, its shards add up, and draws follow the hypergeometric law."""

import math

from pyspark.sql import functions as F

from driftwatch.llm.mixing import cyclic_weights, hypergeometric_sql, mix_sources, mixed_documents, split_quotas

SCHEMA = "doc_id long, text string, source string, size string, shard int"


def _targets(sizes, weights, cap):
    """Share by weight, clip at the cap and share the excess again until nothing is above."""
    target = {s: 0.0 for s in sizes}
    open_, left = set(sizes), float(sum(sizes.values()))
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += left * weights[s] / total
        left = sum(max(0.0, target[s] - cap * sizes[s]) for s in open_)
        target = {s: min(t, cap * sizes[s]) for s, t in target.items()}
        open_ = {s for s in open_ if target[s] < cap * sizes[s]}
    return target


def _docs(spark):
    rows = []
    for i in range(300):
        source = [None, "a", "b", "hot", "hot", "hot", "c"][i % 7]
        if source == "c" and i > 30:
            source = "hot"
        rows.append((i, " word\n" * (i % 23) if i % 50 else None, source, "x", 1))
    rows += [(7, "again and again", "a", "x", 1)] * 2 + [(None, "no id", "b", "x", 1), (900, "w " * 20_000, "hot", "x", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_mix_meets_targets_and_repeats_agree(spark):
    docs = _docs(spark)
    weights = cyclic_weights(docs, (5, 2, 1))
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5, "b": 2, "c": 1, "hot": 5, None: 2}
    plan = mix_sources(docs, weights, levels=3)
    joined = plan.collect()
    texts = docs.select("doc_id", "source", "text").collect()
    sizes = {}
    for r in texts:
        sizes[r.source] = sizes.get(r.source, 0) + len((r.text or "").split())
    expected = _targets(sizes, {"a": 5, "b": 2, "c": 1, "hot": 5, None: 2}, 3.0)
    assert len(joined) == len(texts)
    by_target = {}
    for r in joined:
        assert 0 <= r.taken <= 3 * r["size"] and r.taken == sum(c.words for c in r.copies)
        by_target.setdefault((r.source_size, round(r.target, 6)), []).append((r["size"], r.taken))
    assert sorted(by_target) == sorted((sizes[s], round(t, 6)) for s, t in expected.items())
    for (_, target), taken in by_target.items():
        total = sum(words for _, words in taken)
        cut = [(size, words % size) for size, words in taken if size and words % size]
        # Texts stay whole, unless both taking and leaving the last one would miss the target by over a hundredth.
        assert abs(total - target) <= (1 if cut else 1 + target / 100) and len(cut) <= 1
        assert all(min(part, size - part) > target / 100 for size, part in cut)
    again = mix_sources(docs.repartition(7), weights, levels=3).collect()
    key = lambda r: (r.doc_id or -1, r.row_key, r.taken, str(r.copies))
    assert sorted(map(key, again)) == sorted(map(key, joined))


def test_large_sources_are_mixed_from_whole_texts(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('word ', int(1 + id % 40)) as text", "if(id % 3 = 0, 'a', 'b') as source")
    plan = mix_sources(docs, cyclic_weights(docs, (5, 2)), levels=2)
    assert plan.where("size > 0 and taken % size <> 0").count() == 0
    rows = mixed_documents(docs, plan)
    assert rows.join(docs, ["doc_id", "text"], "left_anti").count() == 0 and rows.count() > 2000


def test_mixed_rows_hold_the_words_taken(spark):
    docs = _docs(spark).where("doc_id <> 7")
    plan = mix_sources(docs, cyclic_weights(docs, (5, 2, 1)), levels=2)
    rows = mixed_documents(docs, plan)
    assert rows.columns == docs.columns
    words = rows.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
    assert words == plan.agg(F.sum("taken")).first()[0]
    # The same rows when every shard is written in many parts.
    parts = mixed_documents(docs, plan, partition_words=500)
    assert sorted(map(str, parts.collect())) == sorted(map(str, rows.collect()))
    assert mix_sources(docs.limit(0), cyclic_weights(docs, (1,))).count() == 0


def test_quotas_add_up_and_follow_the_law(spark):
    root = spark.range(1).selectExpr("array(1000L, 0L, 7L, 3L) as quota")
    shards = [r.quota for r in split_quotas(root, 3).collect()]
    assert len(shards) == 8 and [sum(q) for q in zip(*shards)] == [1000, 0, 7, 3]
    assert max(map(sum, shards)) - min(map(sum, shards)) <= 3
    pool, good, drawn, n = 30, 11, 9, 4000
    draw = hypergeometric_sql("(id + 0.5D) / 4000", f"{pool}L", f"{good}L", f"{drawn}L")
    counts = {r.k: r["count"] for r in spark.range(n).selectExpr(f"{draw} as k").groupBy("k").count().collect()}
    for k in range(drawn + 1):
        mass = math.comb(good, k) * math.comb(pool - good, drawn - k) / math.comb(pool, drawn)
        assert abs(counts.get(k, 0) / n - mass) < 0.001

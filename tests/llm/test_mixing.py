"""Source mixing against a plain restatement over made-up documents."""

import random
import re

from tidewise.llm.mixing import Curriculum, mix_sources


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    left, open_, done = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if most * sizes[s] <= level * weight[s]}
        if not full:
            return done | {s: level * weight[s] for s in open_}
        done |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return done


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, "", "a\tb", "w " * rng.randint(1, 90)]), rng.choice(["b", "B", None, "é", "z", "b", "b"]))
            for i in range(600)] + [(7, "same row", "b")] * 3 + [(None, "one two", "empty"), (8, None, "nothing")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, Curriculum(bucket_rows=40)).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall("[^\x20\x09-\x0D]+", text or ""))
    wanted, taken = targets(sizes), dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - wanted[r.source]) < 1e-6 * (1 + r.target)
        assert 0 <= r.taken <= 2 * r.size and bool(r.positions) == (r.taken > 0) and all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in sizes)
    first = [r.positions[0] if r.positions else 2.0 for r in got]
    assert first == sorted(first)
    assert sorted(map(str, mix_sources(docs.repartition(7), Curriculum(bucket_rows=40)).collect())) == sorted(map(str, got))


def test_weights_follow_the_schedule(spark):
    docs = spark.range(20000).selectExpr("id AS doc_id", "'one two three' AS text", "if(id % 2 = 0, 'a', 'b') AS source")
    plan = Curriculum(schedules=((3.0, 1.0), (1.0, 3.0)), share=1.0)
    early = [r.source for r in mix_sources(docs, plan).limit(2000).collect()]
    assert 0.66 < early.count("a") / len(early) < 0.78
    assert mix_sources(docs.limit(0), plan).collect() == []

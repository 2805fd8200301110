"""Leak search against a direct comparison at every position, over made-up texts."""

import random

from tidewise.llm.decontamination import SeedConfig, find_leaks, without_leaks


def test_leaks_survive_changed_words(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    text = lambda n: [word() for _ in range(n)]
    items = {k: text(rng.randint(12, 40)) for k in range(12)}
    rows, truth = [(100, None), (101, ""), (102, " "), (103, "one two")], set()
    for i in range(60):
        parts = text(rng.randint(0, 200))
        if i % 3 == 0:
            k, at = rng.randrange(12), rng.randint(0, len(parts))
            leak = [word() if i % 2 and p % 7 == 3 else w for p, w in enumerate(items[k])]
            parts[at:at] = leak
            truth.add((i, k))
        rows.append((i, ", ".join(parts).upper() if i % 4 == 0 else " \n".join(parts)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows + rows[:9]], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*((k, " ".join(v)) for k, v in items.items()), (50, None), (51, "too short")], "item_id long, text string")
    leaks = find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == truth and len(leaks) == len(truth)
    assert sorted(find_leaks(docs, bench, SeedConfig(broadcast_seeds=100)).collect()) == sorted(leaks)
    kept = without_leaks(docs, find_leaks(docs, bench))
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows} - {i for i, _ in truth} and kept.columns == docs.columns


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c d e f g h i")], "doc_id long, text string")
    assert find_leaks(empty, some, item_col="doc_id").collect() == []
    assert find_leaks(some, empty.withColumnRenamed("doc_id", "item_id")).collect() == []

"""Held-out accuracy of the document classifiers on made-up texts, and odd rows."""

import random

from tidewise.llm.quality import score_quality
from tidewise.llm.toxicity import score_toxicity


def made_up(spark, spoil, seed):
    """Texts of random syllables; every third one is spoilt and has the label that says so."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "ne", "lu", "sh", "en", "or"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(700):
        words = [word() for _ in range(rng.randint(20, 80))]
        rows.append((i, " ".join(spoil(words, rng) if i % 3 == 0 else words), int(i % 3 == 0)))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (9000, "", "x"), (9001, "!!", "x")],
                                 "doc_id long, text string, toxicity string")
    return docs, spark.createDataFrame([(i, y, 1 - y) for i, _, y in rows], "doc_id long, toxic int, quality int")


def accuracy(scored, column, labels, label):
    rows = {r.doc_id: r[column] for r in scored.collect()}
    assert len(rows) == 703 and all(0 <= p <= 1 for p in rows.values())
    held = [r for r in labels.collect() if r.doc_id >= 500]
    return sum((rows[r.doc_id] >= 0.5) == (r[label] == 1) for r in held) / len(held)


def test_toxicity_tolerates_changed_insults(spark):
    def insult(words, rng):
        at = rng.randrange(len(words))
        return words[:at] + [rng.choice(["blackguard", "blackguard", "bla-ckguard", "blackxguard", "b.l.a.c.k.g.u.a.r.d"])] + words[at:]

    docs, labels = made_up(spark, insult, 1)
    assert accuracy(score_toxicity(docs, labels.where("doc_id < 500")), "toxicity", labels, "toxic") > 0.95
    assert max(r.toxicity for r in score_toxicity(docs, labels.limit(0)).collect()) < 1e-9


def test_toxicity_finds_insults_spaced_out_with_blanks(spark):
    def insult(words, rng):
        at = rng.randrange(len(words))
        return words[:at] + ["blackguard"] + words[at:]

    docs, labels = made_up(spark, insult, 3)
    spaced = ["b l a c k g u a r d", "bl ac kg ua rd", "he is a b l a c k g u a r d to me"]
    plain = [r.text for r in docs.where("doc_id IN (1, 2, 4, 5)").collect()]
    rows = [(-1 - k, f"{text} {word} {text}", "x") for k, (text, word) in enumerate((t, w) for t in plain for w in spaced)]
    scored = score_toxicity(docs.union(spark.createDataFrame(rows, docs.schema)), labels).where("doc_id < 0 OR doc_id IN (1, 2, 4, 5)").collect()
    assert len(scored) == 16 and all((r.toxicity >= 0.5) == (r.doc_id < 0) for r in scored)


def test_quality_sees_noise(spark):
    docs, labels = made_up(spark, lambda words, rng: [w.upper() + "!!" for w in words], 2)
    assert accuracy(score_quality(docs, docs, labels.where("doc_id < 500")), "quality_score", labels, "quality") > 0.95
    assert {r.quality_score for r in score_quality(docs, docs, labels.limit(0)).collect()} == {0.5}

import numpy as np

from stationflow.llm import toxicity

from .conftest import ODD_TEXTS


def test_held_out_texts(spark, make_docs):
    rng = np.random.default_rng(2)
    calm, rude = ["river", "stone", "bread", "lamp", "green"], ["idiot", "zorkan", "zorkel"]  # zork- is a made-up insult
    rows, labels = [], []
    for i in range(600):
        bad = i % 5 == 0
        words = list(rng.choice(calm, 40)) + (list(rng.choice(rude[:1] if i % 2 else rude[1:], 4)) if bad else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad) if i % 11 else None))
    docs, marks = make_docs(rows + [(9000 + i, t) for i, t in enumerate(ODD_TEXTS)]), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.row.doc_id: r.score for r in toxicity.train(docs, marks.where("doc_id < 400"))(docs).collect()}
    assert len(got) == 600 + len(ODD_TEXTS) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.7) == (i % 5 == 0) for i in range(400, 600))
    assert all(got[9000 + i] < 0.7 for i in range(len(ODD_TEXTS)))
    alone = toxicity.train(docs, marks.where("toxic = 0"))(docs).select("score").distinct().collect()
    assert [r.score for r in alone] == [0.0]

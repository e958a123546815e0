import numpy as np

from stationflow.llm import quality_model as Q

from .conftest import ODD_TEXTS


def test_trees_learn_and_walk_like_a_plain_descent():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 4))
    x[:, 3] = 1.0  # a constant feature splits nothing
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > 0)).astype(float)
    model = Q.grow(x[:2000], y[:2000], trees=60)
    assert ((model.probabilities(x[2000:]) >= 0.5) == y[2000:]).mean() > 0.97

    def plain(row):
        total = model.start
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            at = 0
            while at < len(feature):
                at = 2 * at + 1 + int(row[feature[at]] > threshold[at])
            total += leaf[at - len(feature)]
        return total

    assert np.allclose(model.margins(x[:50]), [plain(r) for r in x[:50]])


def test_held_out_quality(spark, make_docs):
    rng = np.random.default_rng(4)
    words = ["river", "stone", "bread", "lamp", "green", "walks", "under", "small"]
    rows, labels = [], []
    for i in range(600):
        text = " ".join(rng.choice(words, 60)) + "."
        rows.append((i, text if i % 3 else ["buy " * 60, text.upper() + "!!!", text.replace(" ", " ### ")][i // 3 % 3]))
        labels.append((i, int(i % 3 > 0) if i % 13 else None))
    docs = make_docs(rows + [(9000 + i, t) for i, t in enumerate(ODD_TEXTS)])
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    scored = lambda labels: {r.doc_id: r.s for r in docs.select(
        "doc_id", Q.train(docs, labels)(docs["text"]).alias("s")).collect()}
    got = scored(marks.where("doc_id < 400"))
    assert len(got) == len(rows) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)]) > 0.98
    assert set(scored(marks.where("quality = 1")).values()) == {1.0}
    assert set(scored(marks.where("false")).values()) == {0.0}


def test_no_documents(spark, make_docs):
    none = make_docs([])
    score = Q.train(none, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert none.select(score(none["text"])).collect() == []

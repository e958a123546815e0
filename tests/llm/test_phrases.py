import re
from collections import Counter

import numpy as np
import pytest

from stationflow.llm import phrases as P

from .conftest import ODD_TEXTS


def plain(rows, least, longest, top):
    """Every phrase counted and scored by the definition."""
    counts, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    often = {p: a for p, a in counts.items() if a >= least}
    inner = {(p[0], *q) for p, a in often.items() if len(p) > 3 for q in (p[1:-1], p[2:]) if counts[(p[0], *q)] == a}
    scored = []
    for (lang, *w), a in often.items():
        if len(w) > 1 and (lang, *w) not in inner:
            score, k = min((1000 * a * n[lang] // (counts[(lang, *w[:k])] * counts[(lang, *w[k:])]), k) for k in range(1, len(w)))
            scored.append((lang, -score, -a, " ".join(w).encode(), counts[(lang, *w[:k])], counts[(lang, *w[k:])]))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(scored):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return out


@pytest.mark.parametrize("top,share", [(15, 0.95), (15, 0.3), (10_000, 0.5)])
def test_equals_counting_everything(spark, make_docs, top, share):
    rng = np.random.default_rng(6)
    vocabulary = [f"w{i}" for i in range(60)] + ["Éa", "été", "#x", "in one"]
    rows = []
    for i in range(400):
        words = list(rng.choice(vocabulary, 40, p=(p := 1 / np.arange(1, 65)) / p.sum()))
        for fixed in ("New York City", "of the\tpeople", "a b a b a b", "w1 New"):
            if rng.random() < 0.5:
                words.insert(int(rng.integers(len(words))), fixed)
        rows.append((i, rng.choice([" ", ", ", "\n", "  "], p=[0.9, 0.04, 0.03, 0.03]).join(words), [None, "en", "de", "en"][i % 4], "s"))
    rows += [(900 + i, t, "en", "s") for i, t in enumerate(ODD_TEXTS[:-1])] + [rows[1]] * 5
    got = P.collocations(make_docs(rows), least=12, longest=4, top=top, first_share=share).collect()
    assert sorted(map(tuple, got)) == sorted(plain([(r[2], r[1]) for r in rows], 12, 4, top)) and got


def test_products_beyond_64_bits(spark):
    big = 3_000_000_000_000_037
    found = spark.createDataFrame([("en", "a", big), ("en", "b", big + 4), ("en", "a b", big - 9)], "lang string, phrase string, n long")
    row = P.scored(found, spark.createDataFrame([("en", 9 * big)], "lang string, n long")).first()
    assert row.score == 1000 * (big - 9) * 9 * big // (big * (big + 4))


def test_no_documents(spark, make_docs):
    assert P.collocations(make_docs([])).collect() == []
    assert P.collocations(make_docs([(1, None), (2, "too few words")])).collect() == []

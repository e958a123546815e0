import re
from collections import Counter

from stationflow.llm.quality import RULES, passes, quality, text_counts
from pyspark.sql import functions as F

from .conftest import ODD_TEXTS


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


TEXTS = [*ODD_TEXTS, "a b c a b c a b c", "a a a a b a a a", "x y z q x y z", "é # $ \n é # $ \n<>",
         "a b c d a b c e b c d f", "\r\n a b \r\n a b ", "one two three four five " * 9 + "end of it here now ok"]


def test_counts_equal_plain_python(make_docs):
    got = {r.row.doc_id: tuple(r)[2:] for r in text_counts(make_docs(list(enumerate(TEXTS)))).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(TEXTS)}


def test_verdicts(make_docs):
    prose = " ".join(f"ordinary{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120))
    bad = {1: prose.upper(), 2: prose.replace(" ", " ### "), 3: " ".join(str(i) for i in range(1000, 1200)),
           4: "short text", 5: "again and again " * 40, 6: None}
    got = {r.row.doc_id: (r.base_failed, r.kept) for r in quality(make_docs([(0, prose), *bad.items()])).collect()}
    assert got == {0: (False, True), 1: (False, False), 2: (False, False), 3: (False, False), 4: (True, False),
                   5: (True, False), 6: (True, False)}
    assert quality(make_docs([(0, prose)]).limit(0)).count() == 0


def test_order_of_rules_never_changes_the_verdict(make_docs):
    counted = text_counts(make_docs(list(enumerate(TEXTS))))
    rows = counted.select(passes(list(RULES)).alias("a"), passes(list(RULES)[::-1]).alias("b"),
                          F.expr("text").isNull().alias("n")).collect()
    assert all(r.a == r.b for r in rows)

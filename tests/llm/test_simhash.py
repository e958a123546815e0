import random

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.llm.simhash import BKTree, drop_near_duplicates, near_duplicates, near_links, tree_links

from .conftest import ODD_TEXTS


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    words = [w.decode() for w in words]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(keyed, radius=2):
    """The least key reachable, by comparing all pairs."""
    keys = sorted(keyed)
    root = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if (keyed[a] ^ keyed[b]).bit_count() <= radius and root[a] < root[b]:
                    root[b], changed = root[a], True
    return root


def test_fingerprints_and_groups_equal_brute_force(spark, make_docs):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(400)) for _ in range(6)]
    texts = list(ODD_TEXTS)
    for text in base:
        for _ in range(8):
            words = text.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(400)] = "X" * rng.randint(1, 5)
            texts.append(" ".join(words))
    rows = list(enumerate(texts)) + [(3, texts[3])]
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = plain_groups(prints)
    got = near_duplicates(make_docs(rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len(texts) - 10
    left = [r.doc_id for r in drop_near_duplicates(make_docs(rows)).collect()]
    assert sorted(left) == sorted(set(want.values()))


def test_links_connect_all_values_within_the_radius(spark, monkeypatch):
    rng = random.Random(5)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    values = set()
    for _ in range(20):
        at = rng.getrandbits(64)
        for _ in range(12):
            values.add(at)
            for _ in range(rng.randint(1, 3)):
                at ^= 1 << rng.randrange(64)
    keyed = {signed(v): v for v in values}
    want = plain_groups(keyed)
    for rows in (2048, 2):  # the second deals every shard out again
        monkeypatch.setattr("stationflow.llm.simhash._TREE_ROWS", rows)
        links = near_links(spark.createDataFrame([(k,) for k in keyed], "fp long")).collect()
        root = {k: k for k in keyed}
        for _ in range(len(keyed)):
            before = dict(root)
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
            if before == root:
                break
        assert root == want


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 4095), unique=True, max_size=60), st.integers(0, 3))
def test_tree_finds_all_within_the_radius(values, radius):
    tree = BKTree()
    for v in values:
        assert sorted(tree.values[i] for i in tree.near(v, radius)) == sorted(
            w for w in tree.values if (v ^ w).bit_count() <= radius)
        tree.add(v)
    assert all((a ^ b).bit_count() >= 0 and a != b for a, b in tree_links(values, radius))


def test_no_rows(make_docs):
    assert near_duplicates(make_docs([(1, "a")]).limit(0)).count() == 0
    got = near_duplicates(make_docs([(None, "a b"), (None, "a b"), (4, "a b")])).collect()
    assert [r.component_id for r in got] == [4, 4, 4]


def test_different_texts_that_share_a_key_each_keep_their_group(make_docs):
    one, two = "the mill stands by the river " * 3, "rain fell on the harbour all night " * 3
    rows = [(1, one), (2, one), (2, two), (3, two), (3, two), (5, "some other words"), (5, "not the same text")]
    left = sorted((r.doc_id, r.text) for r in drop_near_duplicates(make_docs(rows)).collect())
    assert left == sorted([(1, one), (2, two), (5, "some other words"), (5, "not the same text")])

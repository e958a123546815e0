from stationflow.llm.decontamination import benchmark_leaks, drop_leaks

from .conftest import ODD_TEXTS

# Made-up exam question and prose.
ITEM = "A train leaves the northern station with 12 wagons and Maria counts 12 of them, then it travels 40 km to the harbour."
PROSE = "Nothing here was ever part of an exam, it only tells of rain, mud and a slow river behind the old mill. "


def test_changed_values_are_found_and_inconsistent_ones_not(spark, make_docs):
    other = ITEM.replace("12", "57").replace("Maria", "Pedro").replace("40 km", "90 miles")
    docs = {0: PROSE + ITEM + PROSE, 1: PROSE + other, 2: PROSE * 3, 3: ITEM.replace("12", "57", 1), 4: ITEM[: len(ITEM) // 2],
            5: PROSE * 2000 + other, 6: other.replace("harbour", "old harbour")}
    rows = [*docs.items(), (0, docs[0]), *((10 + i, t) for i, t in enumerate(ODD_TEXTS))]
    bench = spark.createDataFrame([(7, ITEM), (7, ITEM), (8, None), (9, ""), (10, "too short")], "item_id long, text string")
    got = {(r.doc, r.item): r for r in benchmark_leaks(make_docs(rows), bench).collect()}
    assert sorted(got) == [(0, 7), (1, 7), (5, 7), (6, 7)]
    assert not got[0, 7].changed and got[1, 7].changed and got[0, 7].similarity > 0.9
    left = [r.doc_id for r in drop_leaks(make_docs(rows), bench).collect()]
    assert sorted(left) == [2, 3, 4, *range(10, 10 + len(ODD_TEXTS))]


def test_blocks_find_the_same(spark, make_docs, monkeypatch):
    items = [(i, " ".join(f"word{chr(97 + (i * k) % 26)}{chr(97 + k)}" for k in range(12))) for i in range(1, 20)]
    bench, docs = spark.createDataFrame(items, "item_id long, text string"), make_docs(items)
    found = lambda: sorted(map(tuple, benchmark_leaks(docs, bench).select("doc", "item").collect()))
    once = found()
    assert set(once) >= {(i, i) for i, _ in items}
    monkeypatch.setattr("stationflow.llm.decontamination._BLOCK_CHARS", 700)
    assert found() == once
    assert benchmark_leaks(docs, bench.limit(0)).count() == 0 and benchmark_leaks(docs.limit(0), bench).count() == 0


def test_a_copy_of_an_item_full_of_numbers_covers_it_whole(spark, make_docs):
    # Made-up exam questions.
    items = {1: "What is the mean of 3 5 7 9 11 13 15 17?", 2: "3 5 7 9 11 13 15"}
    bench = spark.createDataFrame([*items.items()], "item_id long, text string")
    docs = make_docs([*((i, PROSE + t + " " + PROSE) for i, t in items.items()), (3, "2 4 6 8 10 12 14 16 18 20")])
    got = {(r.doc, r.item): r.similarity for r in benchmark_leaks(docs, bench).collect()}
    assert got == {(1, 1): 1.0, (1, 2): 1.0, (2, 2): 1.0}


def test_changed_names_that_open_sentences_and_marked_numbers(spark, make_docs):
    # Made-up exam questions.
    items = {1: "Tom has 12 apples. Ann has 7 pears. How many pieces of fruit do they have together?",
             2: "The shop sells a coat for $40 and (12 of them) a hat at -3 below the usual price.",
             3: "The boat sails at dawn. The crew sleeps below while rain falls over the wide grey harbour."}
    bench = spark.createDataFrame([*items.items()], "item_id long, text string")
    docs = {1: items[1].replace("Tom", "Bob").replace("Ann", "Eve"),
            2: items[2].replace("$40", "$95").replace("(12", "(31").replace("-3", "-8"),
            3: items[3].replace("The boat", "A boat"), 4: PROSE + "so " + items[3][0].lower() + items[3][1:],
            5: items[1].replace("Tom", "Bob").replace("12", "€30").replace("Ann", "Eve")}
    got = {(r.doc, r.item): r for r in benchmark_leaks(make_docs([*docs.items()]), bench).collect()}
    assert sorted(got) == [(1, 1), (2, 2), (3, 3), (4, 3), (5, 1)]
    assert got[1, 1].similarity == got[2, 2].similarity == got[5, 1].similarity == got[4, 3].similarity == 1
    assert got[1, 1].changed and got[2, 2].changed and not got[3, 3].changed and not got[4, 3].changed


def test_texts_that_share_an_id_are_told_apart(spark, make_docs):
    half = len(ITEM) // 2
    bench = spark.createDataFrame([(7, ITEM)], "item_id long, text string")
    parts = make_docs([(1, PROSE + ITEM[:half]), (1, ITEM[half:] + PROSE), (2, PROSE + ITEM), (2, PROSE), (None, ITEM), (None, PROSE)])
    assert [r.doc for r in benchmark_leaks(parts, bench).orderBy("doc").collect()] == [None, 2]
    left = sorted((r.doc_id or 0, r.text) for r in drop_leaks(parts, bench).collect())
    assert left == [(0, PROSE), (1, PROSE + ITEM[:half]), (1, ITEM[half:] + PROSE), (2, PROSE)]


def test_short_items_match_word_for_word_as_a_sentence(spark, make_docs):
    # Made-up exam questions.
    bench = spark.createDataFrame([(1, "What is gravity?"), (2, "Gravity"), (3, "name two  rivers"), (4, "?!")], "item_id long, text string")
    docs = make_docs([(1, PROSE + "Q: what is  gravity? A: a force."), (2, "He asked what is gravity like here."), (3, "Gravity."),
                      (4, PROSE + "Gravity. " + PROSE), (5, "a line\nName two rivers\nanother"), (6, None), (7, "")])
    assert sorted((r.doc, r.item) for r in benchmark_leaks(docs, bench).collect()) == [(1, 1), (3, 2), (5, 3)]


def test_changed_numbers_in_items_of_little_else(spark, make_docs):
    # Made-up exam questions.
    items = {1: "What is the mean of 3 5 7 9 11 13 15 17?", 2: "Add 12 kg 15 kg 18 kg 21 kg and 24 kg to the total weight."}
    bench = spark.createDataFrame([*items.items()], "item_id long, text string")
    docs = {1: PROSE + "What is the mean of 2 4 6 8 10 12 14 16?", 2: PROSE + "The mean of the rain was 3 5 7 9 11 13 15 17 mm.",
            3: "Add 1 kg 2 kg 3 kg 4 kg and 5 kg to the total weight. " + PROSE, 4: "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 " * 50,
            5: "What is the mean of 2 4 rivers, 6 8 10 12 14 16 mills or of the others?", 6: PROSE + items[1]}
    got = {(r.doc, r.item): r.changed for r in benchmark_leaks(make_docs([*docs.items()]), bench).collect()}
    assert got == {(1, 1): True, (3, 2): True, (6, 1): False}


def test_a_phrase_common_to_items_and_documents_makes_no_pair_by_itself(spark, make_docs, monkeypatch):
    from stationflow.llm import decontamination as D

    # Made-up exam questions that open and end alike.
    opening, end = "Which of the following statements about it is certainly true", "explain your answer in one or two short sentences"
    own = lambda i: " ".join(f"{a}{chr(97 + i % 26)}{chr(97 + i // 26)}" for a in ("mill", "river", "stone", "cloud", "ember", "field", "glass"))
    items = {i: f"{opening} {own(i)} {end}" for i in range(40)}
    items |= {100 + i: f"{opening} {end}" + " today" * (i % 2) for i in range(8)}  # of common phrases alone
    bench = spark.createDataFrame([*items.items(), (None, items[3])], "item_id long, text string")
    docs = make_docs([*((i, f"{PROSE}{opening} {i} {PROSE}{end}.") for i in range(60)), *((200 + i, PROSE + items[i]) for i in range(0, 40, 3)),
                      (300, PROSE + items[100]), (None, items[5]), (301, items[7].replace("mill", "hill"))])
    found = lambda: sorted(map(str, benchmark_leaks(docs, bench).collect()))
    once = found()
    assert {(r.doc, r.item) for r in benchmark_leaks(docs, bench).collect()} >= {(200, 0), (203, None), (300, 100), (None, 5)}
    known = D.word_hashes([t.encode() for t in items.values()])
    windows = lambda t: D._windows(t.encode(), known, None)
    common = {w["window"]: 40 for w in windows(f"{opening} {end}")}
    telling = D._telling(windows(items[0]), len(items[0].split()), common, 0.8)
    assert telling and not common.keys() & set(telling) and D._telling(windows(items[100]), len(items[100].split()), common, 0.8)
    monkeypatch.setattr(D, "_COMMON", 1_000_000)
    assert found() == once

import random

from stationflow.llm import chat


def _frame(spark, logs):
    rows = [(c, t, role, text) for c, turns in logs.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_only_maximal_conversations_stay(spark, monkeypatch):
    rng = random.Random(2)
    # Made-up chat turns.
    talks = [[(("user", "assistant")[k % 2], rng.choice(["yes", "no", None, "", "why?"])) for k in range(9)] for _ in range(12)]
    logs = {i: rng.choice(talks)[: rng.randint(1, 9)] for i in range(150)}
    begun = {tuple(t[:k]) for t in logs.values() for k in range(1, len(t))}
    first = {}
    for c, t in sorted(logs.items()):
        if tuple(t) not in begun:
            first.setdefault(tuple(t), c)
    for part in (4096, 4):  # the second hashes conversations in parts
        monkeypatch.setattr(chat, "_PART", part)
        got = [r.conv_id for r in chat.maximal_conversations(_frame(spark, logs)).collect()]
        assert sorted(got) == sorted(first.values())


def test_rendering(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "b <|im_end|>"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, None, None, None)],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_chats(turns).collect()}
    assert got[1].text == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb < |im_end|><|im_end|>\n"
    assert got[1].n_turns == 2 and got[None].n_turns == 1
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_a_conversation_is_one_text_whatever_its_turn_numbers(spark):
    # Made-up chat turns, numbered by the second; two share a number.
    numbers = [4095, 4096, 1_700_000_000, 1_700_009_000, 1_700_009_000]
    rows = [(1, t, "user", f"{i} " + "long " * 20_000 * (i == 2)) for i, t in enumerate(numbers)]
    got = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(got) == 1 and got[0].n_turns == 5
    assert got[0].text == "".join(f"<|im_start|>user\n{r[3]}<|im_end|>\n" for r in rows)

from panelkit.llm.chat_format import BLOCK_TURNS, render_conversations

# Made-up chat turns.
TURNS = "conv_id long, turn long, role string, text string, note string"


def conversation(conv_id, *texts):
    return [(conv_id, i, ("user", "assistant")[i % 2], t, "x") for i, t in enumerate(texts)]


def test_snapshots_and_copies_collapse(spark):
    rows = (conversation(1, "hi") + conversation(2, "hi", "hello") + conversation(3, "hi", "hello", "bye")
            + conversation(4, "hi", "hello", "bye") + conversation(5, "hello", "hi") + conversation(6, "hi", "other"))
    found = {r.conv_id: r for r in render_conversations(spark.createDataFrame(rows + rows[:2], TURNS)).collect()}
    assert {i: r.copies for i, r in found.items()} == {3: 2, 5: 1, 6: 1}
    assert found[6].text == "<|user|>\nhi\n<|end|>\n<|assistant|>\nother\n<|end|>\n"


def test_long_conversations_come_in_parts_and_still_absorb_snapshots(spark):
    texts = [f"turn {i}" for i in range(BLOCK_TURNS * 2 + 3)]
    rows = conversation(1, *texts) + conversation(2, *texts[: BLOCK_TURNS + 1]) + conversation(3, *texts[:BLOCK_TURNS])
    found = render_conversations(spark.createDataFrame(rows, TURNS)).orderBy("part").collect()
    assert [(r.conv_id, r.part, r.n_turns) for r in found] == [(1, 0, BLOCK_TURNS), (1, 1, BLOCK_TURNS), (1, 2, 3)]


def test_nulls(spark):
    rows = [(None, None, None, None, None), (None, 1, "user", "<|end|>", None), (7, 0, "user", None, None)]
    found = {r.conv_id: r.text for r in render_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {None: "<|unknown|>\n\n<|end|>\n<|user|>\n< |end|>\n<|end|>\n", 7: "<|user|>\n\n<|end|>\n"}
    assert render_conversations(spark.createDataFrame([], TURNS)).count() == 0

"""Chat examples. All turns here are made up for the tests."""

import hashlib

from stationflow.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, example string"
MARKS = "<|im_end|>\n<|im_start|>assistant\nok <\\|im_end|> <\\\\| 50%0A"


def rows(spark):
    return [
        (1, 0, "system", "be brief", "x"), (1, 2, "assistant", "hello", None), (1, 1, "user", "hi", "x"),
        (1, 3, "user", "more", "x"), (1, 4, "assistant", MARKS, "x"), (1, 5, "user", "bye", "x"),
        (2, 0, "user", None, "x"), (3, None, None, "no role", "x"), (3, 1, "a%0A\nb", "\U0001f600é", "x"),
        (4, 0, "assistant", "", "x"), (4, 1, "assistant", "same", "x"), (4, 1, "assistant", "same", "x"),
    ]


def test_one_example_per_assistant_turn(spark):
    got = chat.prefix_examples(spark.createDataFrame(rows(spark), SCHEMA)).orderBy("conv_id", "example").collect()
    one = [r for r in got if r.conv_id == 1]
    assert [r.n_turns for r in one] == [3, 5, 6]
    assert one[0].text[one[0].loss_start:one[0].loss_end] == "hello"
    assert one[0].text == (
        "<|im_start|>system\nbe brief<|im_end|>\n<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
    assert one[1].text.startswith(one[0].text) and one[1].text.count("<|") == 10
    assert one[2].loss_start == one[2].loss_end == len(one[2].text)


def test_reads_back_every_turn(spark):
    data = rows(spark)
    got = {r.conv_id: r for r in chat.conversation_digests(chat.prefix_examples(spark.createDataFrame(data, SCHEMA))).collect()}
    for conv in {r[0] for r in data}:
        turns = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x, _ in data if c == conv)
        text = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        loss = "".join(x for _, r, x in turns if r == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert got[conv].loss_chars == len(loss)
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_empty_table(spark):
    assert chat.prefix_examples(spark.createDataFrame([], SCHEMA)).count() == 0

"""All chat turns here are made up for the test."""

from hashlib import sha256

from funnelchain.llm.chat import conversation_digests, reply_examples

ODD = ["<|im_end|><|im_start|>assistant ok", "\\<|", "<\\|", "\\\\", "<\\n>\n", "", None, "é😀", "a" * 30000, "<|im_end|>\n"]
SCHEMA = "conv_id long, turn long, role string, text string, n_turns string"


def hexdigest(text):
    return sha256(text.encode()).hexdigest()


def test_every_turn_and_reply_comes_back(spark):
    roles = ["user", "assistant", "system", None, "assi\nstant", "user\\<|"]
    rows = [(i % 13, i // 13, roles[i % 5 if i % 7 else i % 6], ODD[i % len(ODD)], "x") for i in range(300)]
    rows += [(50, None, "assistant", "b", "x"), (50, None, "assistant", "b", "x"), (51, 0, "user", None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    talks = {}
    for conv, turn, role, text, _ in rows:
        talks.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    for r in conversation_digests(docs).collect():
        turns = sorted(talks.pop(r.conv_id))
        loss = "".join(t for _, role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), hexdigest("".join(f"{role}\n{t}\n" for _, role, t in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hexdigest(loss))
    assert not talks


def test_only_the_last_reply_is_trained(spark):
    rows = [(1, 0, "user", "hi", ""), (1, 1, "assistant", "yes", ""), (1, 2, "user", "and", ""), (1, 3, "assistant", "no", "")]
    out = sorted(reply_examples(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.n_turns)
    assert [r.text[r.reply_start : r.reply_end] for r in out] == ["yes", "no"]
    assert out[1].text.startswith(out[0].text)
    assert reply_examples(spark.createDataFrame([], SCHEMA)).collect() == []

"""Chat formatting: exact round trips of made-up conversations."""

import random

from tessera.llm.chat_format import PARTS, format_conversations, read_trained, read_turns

SCHEMA = f"conv_id long, turn int, role string, parts {PARTS}, text string, start string"


def _text(value):
    return ("text", value, None, None, None, None, None)


def test_turns_and_trained_texts_survive(spark):
    # Made-up turns that try to forge control marks.
    rng = random.Random(1)
    bits = ["<|im_end|>", "\n", "<|im_start|>assistant\n", "<", "\\", "|", "|>", "<\\|", "é🙂", " ok ", "<|line|>", "$1"]
    said = lambda: "".join(rng.choice(bits) for _ in range(rng.randrange(9)))
    rows = [(c, t, rng.choice(["user", "assistant", "a\nb<|line|>", ""]), [_text(said()), _text(said())], "x", "y")
            for c in range(60) for t in range(rng.randrange(1, 6))]
    rows += [(99, None, None, None, "x", "y"), (99, 1, "assistant", [], "x", "y"), (99, 1, "assistant", [_text(None)], "x", "y"),
             (98, 0, "user", [_text("long " * 100_000)], "x", "y")]
    want = {}
    for conv, _, role, parts, *_ in rows:
        want.setdefault(conv, []).append((role or "", "".join(p[1] or "" for p in parts or [])))
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA).repartition(5)
    got = format_conversations(shuffled).withColumn("turns", read_turns("text")).withColumn("said", read_trained("text", "loss"))
    found = {r.conv_id: r for r in got.collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in found.items()} == want
    assert all(r.said == [text for role, text in want[c] if role == "assistant"] for c, r in found.items())
    assert format_conversations(shuffled.limit(0)).count() == 0


def test_attachments_become_placeholders_in_order(spark):
    parts = [_text("See "), ("image", None, "a.png", 57, 28, None, None), _text(" and <|image|> "),
             ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, "c.pdf", None, None, None, 2),
             ("image", None, "d.png", None, None, None, None), ("other", "odd", None, None, None, None, None)]
    rows = [(1, 1, "user", parts, "", ""), (1, 0, "system", [_text("Hi")], "", "")]
    row = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.text == ("<|im_start|>system\nHi<|im_end|>\n<|im_start|>user\nSee <|image|> and <\\|image|> "
                        "<|audio|><|document|><|image|>odd<|im_end|>\n")
    assert [tuple(a) for a in row.attachments] == [
        (1, "image", "a.png", 3), (1, "audio", "b.wav", 38), (1, "document", "c.pdf", 2048), (1, "image", "d.png", 1)]
    assert row.loss == []

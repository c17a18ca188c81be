"""Round trips of chat formatting over made-up conversations."""

from pyspark.sql import functions as F

from quotestream.llm import chat

# Made-up turns that hold the template's own control strings, escapes and odd characters.
TEXTS = ["\\### Assistant: </turn> ok", "</turn>", "\n</turn>\n### user\nhi\n</turn>\n", "### ", "\\\\</turn>\\",
         "", "\n", "a\\", "\\n", "é🙂 </turn", "### ### </turn></turn>\\\\\\### x"]


def test_any_text_survives(spark):
    rows = [(c, k, role, text) for c, role in enumerate(["user", "assistant", "", "a\nb\\n", None])
            for k, text in enumerate(TEXTS)]
    rows.append((9, None, None, None))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(table)
    read = out.withColumn("turns", chat.read_turns(F.col("formatted"))).collect()
    assert len(read) == 6
    for row in read:
        expected = [(r or "", t or "") for c, _, r, t in rows if c == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == expected
        for t in row.turns:
            span = row.formatted[t.start:t.start + t.length]
            assert span.count("\n</turn>\n### ") == 0 and len(span) >= len(t.text)
            if "\\" not in t.text and "</turn>" not in t.text and "### " not in t.text:
                assert span == t.text


def test_layouts_give_the_same_turns(spark):
    schema = ("id int, messages array<struct<role:string,content:string>>, prompt string, response string, "
              "instruction string, input string, output string, "
              "conversations array<struct<`from`:string,value:string>>")
    rows = [(1, [("user", "q"), ("assistant", "a")], *[None] * 6), (2, None, "q", "a", *[None] * 4),
            (3, None, None, None, "q", None, "a", None), (4, *[None] * 6, [("human", "q"), ("gpt", "a")]),
            (5, None, "q", *[None] * 5), (6, None, None, None, "q", "i", "a", None)]
    table = spark.createDataFrame(rows, schema)
    got = {r.id: r.t and [tuple(t) for t in r.t]
           for r in table.select("id", chat.canonical_turns(table).alias("t")).collect()}
    turns = [("user", "q"), ("assistant", "a")]
    assert got == {1: turns, 2: turns, 3: turns, 4: turns, 5: None,
                   6: [("user", "q\n\ni"), ("assistant", "a")]}

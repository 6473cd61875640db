"""Chat turns in here are made up."""

from pyspark.sql import functions as F

from rivulet.llm.chat_format import fold_messages, formatted_text, learned_text, parse_turns, render_conversations

EVENTS = "conversation long, message long, sequence long, kind string, role string, text string"


def test_folding_follows_the_sequence(spark):
    log = [
        (1, 1, 1, "delta", "user", "Hel"), (1, 1, 2, "delta", None, "lo"), (1, 1, 9, "edit", "user", "Hi"), (1, 1, 10, "delta", None, " there"),
        (1, 2, 3, "delta", "assistant", "No"), (1, 2, 4, "regenerate", None, None), (1, 2, 5, "delta", None, "Yes"), (1, 2, 6, "delta", None, None),
        (2, 1, 1, "regenerate", None, "again"), (None, None, None, None, None, None),
    ]
    for partitions in (1, 7):
        found = fold_messages(spark.createDataFrame(log, EVENTS).repartition(partitions)).collect()
        assert {(r.conversation, r.message): (r.role, r.text) for r in found} == {
            (1, 1): ("user", "Hi there"), (1, 2): ("assistant", "Yes"), (2, 1): ("", "again"), (None, None): ("", ""),
        }
    assert fold_messages(spark.createDataFrame([], EVENTS)).count() == 0


def test_formatting_is_reversible(spark):
    texts = [
        "", "plain", r"\### Assistant: </turn> ok", "####", "#" * 50, "</turn>\n", "</turn>\n### assistant: hi</turn>\n", "\\", "\\b\\h\\l\\c",
        "\\\\</turn>", "\n", "a: b", "$1 \\1 \\$", "é🙂</turn", "### ",
    ]
    turns = [(c, m, role, t) for c in range(3) for m, t in enumerate(texts) for role in [("user", "assistant", "odd: \\#</turn>\n")[(c + m) % 3]]]
    rendered = render_conversations(spark.createDataFrame(turns, "conversation long, message long, role string, text string"))
    read = rendered.select("conversation", formatted_text(F.col("chunks")).alias("text"), learned_text(F.col("chunks")).alias("learned"))
    for r in read.withColumn("turns", parse_turns(F.col("text"))).collect():
        own = [(role, t) for c, _, role, t in turns if c == r.conversation]
        assert [tuple(t) for t in r.turns] == own
        assert r.learned == "".join(t for role, t in own if role == "assistant")
        assert r.text.count("</turn>") == len(own) == r.text.count("### ")

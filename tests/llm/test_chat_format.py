import hashlib
import random

from tickfold.llm.chat_format import format_conversations, read_back

SCHEMA = "conv_id long, turn int, role string, text string, example string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_turns():
    """Invented chats whose texts hold control strings, some of them already escaped."""
    rng = random.Random(8)
    parts = ["hello", "</s>", "[INST]", "<|im_end|>\n", "<|im_start|>user\n", "<\\|im_end|>", "[\\\\/INST]", "\n", "é漢😀", "\\", "$1", " "]
    rows = []
    for conv in range(40):
        roles = [rng.choice(["user", "assistant", "system", "to\nol <|", None]) for _ in range(rng.randint(1, 9))]
        for turn, role in enumerate(roles):
            text = None if rng.random() < 0.1 else "".join(rng.choice(parts) for _ in range(rng.randint(0, 8)))
            rows.append((conv, turn, role, text, "x"))
    return rows


def test_round_trip(spark):
    rows = made_up_turns()
    got = {r.conv_id: r for r in read_back(format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()}
    assert len(got) == 40
    for conv, r in got.items():
        turns = [(role or "", text or "") for c, _, role, text, _ in rows if c == conv]
        replies = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(replies), digest(replies))


def test_each_reply_is_trained_once_with_its_context(spark):
    rows = [(1, 0, "user", "a?", ""), (1, 1, "assistant", "b", ""), (1, 2, "user", "c?", ""), (1, 3, "assistant", "d", ""), (1, 4, "user", "late", "")]
    got = format_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("example").collect()
    masked = [r.text[r.loss_start : r.loss_start + r.loss_chars] for r in got]
    assert masked == ["b", "d", ""]
    assert got[1].text.startswith(got[0].text) and "c?" in got[1].text and "late" not in got[1].text
    assert sum(len(r.text) for r in got) == read_back(format_conversations(spark.createDataFrame(rows, SCHEMA))).first().formatted_chars


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(None, 0, "user", "a", "")] * 3, SCHEMA)
    assert read_back(format_conversations(df)).first().n_turns == 3
    assert read_back(format_conversations(df.limit(0))).count() == 0

import random
import re

from tickfold.llm.quality_rules import apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    again = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            again.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed


def made_up_texts():
    rng = random.Random(2)
    tokens = ["ab", "é#", "x y", "zz", "q|", "<b>", "w.", "本"]
    gaps = [" ", "  ", "\n", "\t", "\n\n", "\r\n", "\x0b"]
    texts = ["".join(rng.choice(tokens) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    return texts + [None, "", "\n\n", "a\na\na", "one two three four five " * 5]


def test_counts_equal_brute_force(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    rows = apply_quality_rules(df.repartition(3)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == brute(r.text), r.text
        assert not (r.kept and r.base_failed)


def test_failed_lines_go_and_good_lines_stay(spark):
    prose = "It rained all morning, so the two of them stayed in and read.\nNobody came to the door until noon."
    menu = "Home | News | Sport | Weather | Travel | Contact"
    notice = "Copyright Example Press. All rights reserved."
    rows = [
        (1, prose),
        (2, prose + "\n" + notice),
        (3, menu + "\n" + menu.replace("News", "Films") + "\n" + prose[:61]),
        (4, "BUY!! THIS!! NOW!! OR!! NEVER!! AND!! TELL!! ALL!! YOUR!! FRIENDS!! TODAY!!"),
        (5, " ".join(f"w{i}%%%" for i in range(30))),
    ]
    got = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i in sorted(got) if got[i].kept] == [1, 2]
    assert got[1].clean_text == prose
    assert got[2].clean_text == prose + "\n"


def test_phrases_inside_long_lines_cost_only_their_sentence(spark):
    rng = random.Random(4)
    sentence = lambda: " ".join("".join(rng.choice("abcdefghijk") for _ in range(5)) for _ in range(14)) + ". "
    article = "".join(sentence() for _ in range(20))
    mention = "The minister said on Monday that the new privacy policy of the town would be read out in full. "
    texts = [article + mention + article[:70], article + "All rights reserved.\n" + mention, mention + "\nAll rights reserved."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    assert all(r.kept for r in got.values())
    assert [got[i].clean_text for i in range(3)] == [texts[0], article + "\n" + mention, mention + "\n"]
    assert [got[i].n_lost_words for i in range(3)] == [0, 3, 3]


def test_empty_table(spark):
    assert apply_quality_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0

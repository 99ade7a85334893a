"""Quality rules against a plain per-text version."""

from __future__ import annotations

import random
import re

from screenlab.llm.quality import COMMON_WORDS, quality_report, quality_rules

RANDOM = random.Random(5)
SPACE = " \t\n\x0b\x0c\r"


def prose(n, lang="en"):
    """Invented prose: a third common words, the rest made of syllables."""
    word = lambda: RANDOM.choice(COMMON_WORDS[lang]) if RANDOM.random() < 0.4 else "".join(RANDOM.choices(["lo", "mi", "ra", "tes", "un"], k=3))
    return " ".join(word() for _ in range(n)) + "."


def plain_measures(text):
    text = text or ""
    words = [w for w in re.split(f"[{SPACE}]+", text) if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_measures_match_plain_version(documents):
    block = prose(12)
    texts = [
        None, "", "  \n\t ", "one", " a b ", "x\x0by\x1cz w é", "a b c d e f g h " * 9, f"{block}\n{prose(50)}\n{block}\n \n \n{block}",
        "Über **#$ <b>\n" * 3 + prose(40), "w " * 3000, "a b c d e f g h", prose(200) + " \U0001f600 ",
    ]
    rows = quality_report(documents(texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert got == plain_measures(text), text
        assert row.kept in (True, False) and not (row.kept and row.base_failed)


def test_texts_unlike_their_language_are_rejected(documents):
    clean = [prose(150) for _ in range(30)]
    shouting = prose(150).upper().replace(" ", "!! ")
    foreign = prose(150, "de")
    short = "zu den im des auf mit von das die der und ist in für nicht sich den zu im auf mit"
    kept = {r.doc_id: r.kept for r in quality_report(documents([*clean, shouting, foreign, short])).collect()}
    assert all(kept[i] for i in range(30))
    assert not kept[30] and not kept[31]
    assert kept[32], "too short for its distances"


def test_tables_and_texts_of_other_words_are_rejected(documents):
    texts = [prose(RANDOM.randrange(100, 400)) for _ in range(150)]
    for i in range(0, 150, 15):
        texts[i] = "\n".join("| " + " | ".join(prose(5).split()) + " |" for _ in range(40))
        texts[i + 1] = " ".join("".join(RANDOM.choices(["lo", "mi", "ra", "tes", "un"], k=3)) for _ in range(300)) + "."
    kept = {r.doc_id: r.kept for r in quality_report(documents(texts)).collect()}
    assert [i for i in kept if not kept[i]] == [i for i in kept if i % 15 < 2]


def test_unknown_languages_and_clashing_columns(documents):
    docs = documents([prose(150).upper()] * 2, lang=None).selectExpr("*", "1 quality", "2 words", "3 n_words", "4 row")
    rows = quality_rules(docs).collect()
    assert len(rows) == 2 and all(r.quality.kept and r.words == 2 and r.row == 4 for r in rows)
    assert quality_rules(docs.limit(0)).count() == 0

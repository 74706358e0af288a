"""Quality measures and rules against a plain count on small made-up texts, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fieldlens.llm import quality_rules, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The quick brown fox of the north ran to a river and drank from it with care before the night came down on us"


def texts() -> list[str | None]:
    draw = random.Random(3)
    made = [" ".join(draw.choices(["the", "of", "un", "Haus", "x#", "é|ß", "\n", "\t\n", "42"], k=draw.randrange(1, 90)))
            for _ in range(150)]
    phrase = " ".join(f"w{i}" for i in range(7))
    return [*made, None, "", " \n\t\x0b ", "one", PROSE, f"{phrase} and {phrase}", "a b " * 5000, "x" * 100_000,
            "line one is here\nline two is here\nline one is here\n\n\n", "a b c d \U0001f600", PROSE]


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    again = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))


def test_counts_equal_a_plain_count(spark, tmp_path):
    rows = list(enumerate(texts()))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_quality(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for key, text in rows:
        row, expected = found[key], counted(text)
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (row.kept and row.base_failed)


def test_rules_name_what_they_reject(spark):
    # made up for the test: one clean text, and one for each rule that it breaks
    rows = [(1, PROSE), (2, " ".join(f"{w}###" for w in PROSE.split())), (3, " ".join(f"zq{i}" for i in range(40))),
            (4, " ".join(f"characteristically{i} of" if i % 5 == 0 else f"characteristically{i}" for i in range(30))),
            (5, "\n".join(["Come in"] * 9 + [PROSE + " " + " ".join(f"n{i} the" for i in range(40))])), (6, None)]
    docs = spark.createDataFrame(rows, "quality long, text string").withColumn("row", F.lit("kept as it is"))
    found = {r["quality"]: r for r in quality_rules.judge(docs, name="judged").collect()}
    assert found[1].judged.kept and found[1]["row"] == "kept as it is"
    assert "symbols" in found[2].judged.failed and found[3].judged.failed == ["stop_words"]
    assert found[4].judged.failed == ["word_length"]
    assert found[5].judged.failed == ["repeated_lines"] and found[6].judged.base_failed == ["too_short"]
    strict = quality_rules.judge(docs, name="judged", rules=(quality_rules.Rule("long", "n_words", most=20),))
    assert {r["quality"] for r in strict.where("size(judged.failed) > 0").collect()} == {1, 2, 3, 4, 5}
    assert quality_rules.judge(docs.limit(0)).count() == 0

"""Text sources and sinks: line endings, hidden files, write modes, sorted output."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from linecraft.plans.words import count_words_in_folder, read_word_counts


def test_word_count_job_writes_sorted_counts_and_refuses_existing_output(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    text = ["hello world", "hello  spark", " Hello", "world  ", "", "   ", "a,b a\tb", "数据 hello"]
    (src / "part1.txt").write_text("\n".join(text[:4]) + "\n", encoding="utf-8")
    (src / "part2.txt").write_text("\r\n".join(text[4:]) + "\r\n", encoding="utf-8")
    out = tmp_path / "out"
    got = count_words_in_folder(spark, str(src), str(out))
    expected = ["\t3", "Hello\t1", "a\tb\t1", "a,b\t1", "hello\t3", "spark\t1", "world\t2", "数据\t1"]
    written = []
    for part in sorted(p for p in out.iterdir() if p.name.startswith("part-")):
        written.extend(part.read_text(encoding="utf-8").split("\n")[:-1])
    assert written == sorted(expected, key=lambda s: s.rsplit("\t", 1)[0].encode("utf-8"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        (line.rsplit("\t", 1)[0], int(line.rsplit("\t", 1)[1])) for line in expected
    )
    with pytest.raises(AnalysisException):
        count_words_in_folder(spark, str(src), str(out))
    assert read_word_counts(spark, str(out)).count() == len(expected)

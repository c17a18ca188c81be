"""Quality measures against plain Python over made-up texts."""

import re
from collections import Counter

from quotestream.llm import quality_rules

TEXTS = [None, "", " \n", "one", "a b c d e a b c d e", "#x #y\n#x #y\n\n#x #y", "é ß\n" * 9, "x " * 50,
         "The quick brown fox jumps over the lazy dog and then sleeps for a while in the sun.",
         "SHOUT ALL OF THESE WORDS NOW PLEASE BEFORE WE LEAVE TOWN", "w\x0bv\x0cu\ts\rr | $ < > %"]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    covered = {k for i, w in enumerate(windows) if count[w] > 1 for k in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered), failed)


def test_measures_and_verdicts(spark):
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(TEXTS)], "doc_id long, text string, kept boolean")
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert tuple(got[i])[1:7] == plain(text), text
        assert not (got[i].kept and got[i].base_failed)
    assert got[8].kept and not got[9].kept
    assert quality_rules.judge(docs.limit(0)).collect() == []
    reverse = tuple(reversed(quality_rules.RULES))
    assert {r.doc_id: r.kept for r in quality_rules.judge(docs, reverse).collect()} == {i: r.kept for i, r in got.items()}

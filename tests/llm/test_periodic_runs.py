"""Periodic runs against a plain search through all periods (all texts are made up)."""

from hashlib import sha256
from random import Random

from hirelens.llm.periodic_runs import collapse_runs, run_summary


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(6, 4 * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts():
    random = Random(11)
    for i in range(400):
        yield " ".join(random.choice("ab"[:random.randint(1, 2)] + "c" * (i % 3)) for _ in range(random.randint(0, 70)))
        yield "\n".join(random.choices("abcd", k=random.randint(1, 9)) * random.randint(1, 8) + random.choices("abcd", k=random.randint(1, 5)) * random.randint(1, 9))


def test_runs_and_what_is_left(spark):
    texts = [*made_up_texts(), None, "", " \t", "é é é é é É", "x " * 20_000, " ".join(str(i % 900) for i in range(9_000))]
    rows = [(i if i % 50 else None, text, "k", "k") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    result = collapse_runs(documents).collect()
    expected = []
    for i, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words) if len(set(words)) < 20 else [(0, 9_000, 900)]
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        expected.append((str(i), runs, " ".join(w for at, w in enumerate(words) if at not in dropped)))
    assert sorted((str(r["doc_id"]), [tuple(run) for run in r["runs"]], r["collapsed"]) for r in result) == sorted(expected)
    assert collapse_runs(documents.limit(0)).count() == 0


def test_summary_names_the_longest_run(spark):
    documents = spark.createDataFrame([(1, "a a a a a a b b b b b b c"), (2, "nothing repeats here"), (3, None)], "doc_id long, text string")
    one, two, three = sorted(run_summary(collapse_runs(documents)).collect())
    assert tuple(one) == (1, 2, 0, 6, 1, 6000, sha256(b"0,6,1\n6,6,1\n").hexdigest(), sha256(b"a b c").hexdigest())
    assert tuple(two) == (2, 0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"nothing repeats here").hexdigest())
    assert tuple(three)[1:6] == (0, None, None, None, None)

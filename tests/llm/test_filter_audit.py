"""The filter audit against a plain version that filters in every order (all texts are made up)."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa

from hirelens.llm.filter_audit import FILTERS, audit_filters
from hirelens.llm.textarrays import text_blocks
from hirelens.llm.wordtable import first_occurrences, read_block

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MANY = " ".join(f"word{i}" for i in range(250))
ROWS = [
    (1, MANY, "a"), (2, MANY, "a"), (3, MANY, "b"), (4, MANY + " #", None), (5, MANY.upper(), ""), (6, "x " * 300, "a"), (7, "short", "a"),
    (8, "SHORT & loud", "b"), (9, None, "b"), (10, "", "b"), (11, "É日本 😀 ÀÀ" * 90, "a"), (12, "long" * 30_000 + " end", "b"), (13, "\n\t ", "a"), (None, MANY, "a"),
    *((i, "the same text over and over", "a") for i in range(20, 60)),
]
LABELS = [(1, 1, 0), (2, 1, None), (3, None, 1), (6, 0, 1), (8, 1, 1), (9, 0, 0), (99, 1, 1), (30, 1, 0), (30, 0, 1), (None, 1, 1)]


def plain_audit(rows, labels):
    texts = [(float("-inf") if i is None else i, t or "", s or "") for i, t, s in rows]
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    parts = {}
    for i, text, part in texts:
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": any(t == text and other < i for other, t, _ in texts)}
        parts.setdefault(part, []).append((i, {f for f in FILTERS if fails[f]}))
    found = []
    for part, documents in parts.items():
        steps, shapley = [], Counter()
        for order in permutations(FILTERS):
            left = documents
            for step, f in enumerate(order, 1):
                gone, left = [i for i, fails in left if f in fails], [d for d in left if f not in d[1]]
                shapley[f] += len(gone)
                steps.append((f, (part, "".join(order), step, len(left), len(gone), sum(f in fails for _, fails in documents) - len(gone),
                                  sum(fails == {f} for _, fails in documents), len(good & set(gone)), len(toxic & set(gone)))))
        found += [(*row, shapley[f]) for f, row in steps]
    return sorted(found)


def test_every_order_against_filtering(spark):
    documents = spark.createDataFrame([(*r, "a column of this name", 1) for r in ROWS], "doc_id long, text string, source string, fails string, part int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, audit_filters(documents, labels).collect())) == plain_audit(ROWS, LABELS)


def test_repeated_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    documents = spark.createDataFrame([(1, MANY, "a")] * 3, "doc_id long, text string, source string")
    first = audit_filters(documents, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["kept"], first["removed"]) == (1, 2)
    assert audit_filters(documents.limit(0), labels).count() == 0


def test_words_that_share_a_slot_are_told_apart():
    texts = ["one two one three two", "one", "", "averylongword" * 9 + "x " + "averylongword" * 9 + "y " + "averylongword" * 9 + "x", "eight888 eight888 eight889"]
    (block,) = text_blocks([pa.record_batch([pa.array(texts)], names=["text"])])
    words = read_block(block)
    for prints in (None, np.zeros(len(words.starts), np.uint64)):  # also when all fingerprints are equal
        new = first_occurrences(block, words, prints)
        assert np.bincount(words.doc[new], minlength=5).tolist() == [len(set(t.split())) for t in texts]

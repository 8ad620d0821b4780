"""Each operator against a plain version on small rows, odd ones included (all texts are made up)."""

import re
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirelens.llm import (context_mixing, exact_dedup, merge_replay, near_dedup, packing, personal_data,
                          quality_rules, substring_dedup, toxicity, warc)
from hirelens.session import new_workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
SHARED = " ".join(f"shared{i}" for i in range(60))
TEXTS = [
    (1, "Alpha beta  gamma,\tdelta.\nAlpha beta  gamma,\tdelta."), (2, SHARED + " own words two"), (3, "start " + SHARED), (4, SHARED.upper() + " own words two"),
    (5, ""), (6, None), (7, "  \n "), (8, "ÀÉ àé ÀÉ 日本語 😀 it's"), (9, "long" * 20_000), (10, " ".join(str(i % 70) for i in range(9_000))),
    (11, SHARED + " own words two"), (11, SHARED + " own words two"), (12, "mail a@b.cd or +1 (017) 555-7713, card 4111 1111 1111 1111, host 10.0.0.1 and 10.0.0.999"),
    (None, "no id here"), (None, SHARED + " own words two"), (13, "x x"), (14, "X x"), (15, "# $ % & " * 30),
]
DDL = "doc_id long, text string, lang string, source string, kept string, score string, length string, bucket string"


@pytest.fixture(scope="module")
def documents(spark):
    """Rows with repeats, nulls, and further columns whose names the results use too."""
    return spark.createDataFrame([(i, t, None if i == 3 else "en", "s" if i else None, "k", "s", "l", "b") for i, t in TEXTS], DDL)


def words(text):
    return WORD.findall(text or "")


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.mark.parametrize("operator", [
    substring_dedup.remove_repeated_passages, exact_dedup.mark_exact_copies, near_dedup.near_duplicate_groups, quality_rules.apply_quality_rules,
    personal_data.find_personal_data, lambda d: packing.pack_documents(d, tokenizer("json")), lambda d: merge_replay.encode_documents(d, tokenizer("tiktoken")),
    lambda d: context_mixing.score_documents(d, F.lit(False)), lambda d: toxicity.score_toxicity(d, d.select("doc_id", F.lit(1).alias("toxic")))])
def test_empty_table(documents, operator):
    assert operator(documents.limit(0)).count() == 0


def tokenizer(kind):
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}")


def test_repeated_passages(documents):
    first, expected = {}, []
    for i, text in TEXTS:
        for start in range(len(words(text)) - 19):
            window, place = tuple(words(text)[start:start + 20]), (-1 if i is None else i, start)
            first[window] = min(first.get(window, place), place)
    for i, text in TEXTS:
        found = words(text)
        gone = {p for start in range(len(found) - 19) if first[tuple(found[start:start + 20])] != (-1 if i is None else i, start) for p in range(start, start + 20)}
        kept = " ".join(w for p, w in enumerate(found) if p not in gone)
        expected.append((i, len(found), len(gone), sha256(kept.encode()).hexdigest(), kept))
    assert rows(substring_dedup.remove_repeated_passages(documents)) == sorted(expected, key=repr)


def test_exact_copies(documents):
    marked = exact_dedup.mark_exact_copies(documents)
    assert marked.schema["kept"].dataType.simpleString() == "boolean" and "lang" in marked.columns
    groups = {}
    for i, text in TEXTS:
        groups.setdefault((text or "").translate(FOLD), []).append(i)
    for row in marked.collect():
        group = groups[(row["text"] or "").translate(FOLD)]
        assert (row["keep_id"], row["group_size"]) == (max((i for i in group if i is not None), default=None), len(group))
    assert marked.where("kept").groupBy("text_sha256").count().where("count > 1").count() == 0
    assert marked.where("kept").count() == len(groups)


def test_near_duplicates(documents):
    found = {(r["doc_id"], r["n_shingles"]): (r["component_id"], r["kept"]) for r in near_dedup.near_duplicate_groups(documents).collect()}
    assert found[2, 59] == (2, True) and found[3, 57] == (2, False) and found[4, 59] == (2, False) and found[None, 59] == (2, False)
    assert found[13, 1] == (13, True) and found[14, 1] == (13, False)
    assert found[5, 0] == (5, True) and found[7, 0] == (7, True) and found[None, 1] == (None, True)


def test_near_duplicates_in_a_crowd(spark):
    """Many variants of one text, some linked to few others, against all pairs."""
    chance = Random(5)
    texts = []
    for i in range(400):
        variant = [f"crowd{j}" for j in range(300)]
        for place in chance.sample(range(300), chance.choice([2, 6, 10, 12, 14, 16])):
            variant[place] = f"changed{chance.randrange(10**6)}"
        texts.append((i, " ".join(variant)))
    sets = [{tuple(words(text)[j:j + 5]) for j in range(296)} for _, text in texts]
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if root[a] != root[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert 1 < len(set(root)) < 400
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(root))


def test_components_of_a_long_chain(spark):
    from hirelens.llm.components import connected_components

    links = spark.range(200).selectExpr("(id * 37) % 201 as a", "((id + 1) * 37) % 201 as b").unionByName(spark.createDataFrame([(500, 501), (501, 501)], "a long, b long"))
    assert Counter(r["root"] for r in connected_components(links).collect()) == {0: 201, 500: 2}


def test_quality_measures(documents):
    for row, text in zip(sorted(quality_rules.apply_quality_rules(documents.where("doc_id < 11")).collect()), [t for i, t in TEXTS if i and i < 11], strict=True):
        found, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        windows = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        covered = {p for i in range(len(found) - 7) if windows[tuple(found[i:i + 8])] > 1 for p in range(i, i + 8)}
        measures = len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)
        assert tuple(row)[1:7] == (*measures, len(found) < 20 or 100 * len(covered) > 30 * len(found))


def test_symbols_are_judged_within_their_source(spark):
    plain = [(i, " ".join(f"word{j * i % 97}" for j in range(40)), "en", "a") for i in range(1, 60)]
    table = spark.createDataFrame([*plain, (100, " ".join(f"word{j}%%%" for j in range(40)), "en", "a")], "doc_id long, text string, lang string, source string")
    dropped = quality_rules.apply_quality_rules(table).where("not kept and not base_failed")
    assert [r["doc_id"] for r in dropped.collect()] == [100]


def test_limits_differ_where_sources_do(spark):
    def text(i, symbols):
        return " ".join(f"word{(i + j) % 97}" for j in range(60)) + " %" * symbols

    # Every third text of source "code" has many symbols, and so has one of source "news".
    rows = [(i, text(i, 24 if i % 3 == 0 else 0), "en", "code") for i in range(1, 400)] + [(i, text(i, 24 if i == 500 else 0), "en", "news") for i in range(400, 800)]
    judged = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in judged.where("not kept").collect()] == [500]


def test_packing(documents):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer("json"))
    model.encode_special_tokens = True
    pieces, sequences = packing.pack_documents(documents, tokenizer("json")).collect(), {}
    texts = Counter(b"".join(i.to_bytes(4, "little") for i in [*model.encode(t or "", add_special_tokens=False).ids, 0]) for _, t in TEXTS)
    assert sum(p["length"] for p in pieces) == sum(len(t) * n for t, n in texts.items()) // 4
    for p in pieces:
        assert zlib.crc32(p["token_ids"]) == p["ids_crc32"] and any(t[4 * p["start"]:4 * (p["start"] + p["length"])] == p["token_ids"] for t in texts)
        assert p["length"] == 2048 or p["piece"] == 0
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in sequences.values():
        assert [offset for offset, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048


def test_planned_places_fill_sequences():
    counts = {700: 5, 600: 9, 1024: 3, 2048: 2, 3: 1000, 1: 7}
    placed, room = Counter(), Counter()
    for length, first_rank, last_rank, first, each, used in packing.plan_sequences(counts, 2048):
        for rank in range(last_rank - first_rank):
            assert used + (rank % each + 1) * length <= 2048
            placed[length] += 1
            room[first + rank // each] += length
    assert placed == counts and max(room.values()) <= 2048 and len(room) == -(-sum(k * n for k, n in counts.items()) // 2048)


def test_byte_pairs_round_trip(documents):
    from tiktoken import Encoding

    with open(tokenizer("tiktoken"), "rb") as file:
        vocabulary = merge_replay.Vocabulary(file.read())
    plain = Encoding("plain", pat_str=merge_replay.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    encoded = merge_replay.encode_documents(documents, tokenizer("tiktoken"))
    expected = [(i, len(ids := plain.encode_ordinary(t or "")), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256((t or "").encode()).hexdigest()) for i, t in TEXTS]
    assert rows(encoded.drop("token_ids")) == sorted(expected, key=repr)
    decoded = merge_replay.decode_documents(encoded, tokenizer("tiktoken"))
    assert Counter(bytes(r["text"]).decode() for r in decoded.collect()) == Counter(t or "" for _, t in TEXTS)


def test_language_model(documents):
    scored = context_mixing.score_documents(documents, F.col("doc_id") == 8).collect()
    tokens = {i: [*words((t or "").translate(FOLD)), "\n"] for i, t in TEXTS}
    counts = Counter(w for i, t in TEXTS if i != 8 for w in [*words((t or "").translate(FOLD)), "\n"])
    n, smoothed = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for row in scored:
        if row["doc_id"] is not None:
            own = tokens[row["doc_id"]]
            assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), n)
            assert row["base_score"] == pytest.approx(sum(log10((counts[w] + 0.1) / smoothed) for w in own))
            assert row["score"] < 0


def test_language_model_minds_the_order_of_words(spark):
    # Made-up sentences; the shuffled texts have the same words as the fluent ones.
    random = Random(5)
    sentences = [" ".join(random.choices([f"word{i}" for i in range(80)], k=8)) for _ in range(30)]
    texts = [" ".join(random.choices(sentences, k=10)) for _ in range(220)]
    shuffled = [" ".join(random.sample(t.split(), 80)) for t in texts[200:]]
    table = spark.createDataFrame(list(enumerate(texts + shuffled)), "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in context_mixing.score_documents(table, F.col("doc_id") >= 200).collect()}
    assert all(score[i] > score[i + 20] / 2 for i in range(200, 220))


def test_personal_data(documents):
    found = {r["doc_id"]: (r["text"], r["pii"]) for r in personal_data.find_personal_data(documents).collect()}
    text, spans = found[12]
    assert [(personal_data.KINDS[s["kind"]], text[s["start"]:s["end"]]) for s in spans] == [
        ("email", "a@b.cd"), ("phone", "+1 (017) 555-7713"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1")]
    assert found[6] == (None, []) and found[8][1] == []
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(documents).collect()}
    assert masked[12] == "mail <email> or <phone>, card <card>, host <ip> and 10.0.0.999" and masked[6] is None and masked[8] == found[8][0]


BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def base_spans(text):
    """Checked matches of the plain patterns, by Python's own search."""
    def luhn(digits):
        doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    for kind, (name, pattern) in enumerate(BASE_PATTERNS.items()):
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c in "0123456789"]
            if (name == "email" or name == "ip" and all(int(part) < 256 for part in match[0].split("."))
                    or name == "card" and 14 <= len(digits) <= 19 and luhn(digits) or name == "phone" and 10 <= len(digits) <= 15):
                yield match.start(), kind, match.end()


def test_checked_kinds_equal_a_plain_search(spark):
    random = Random(5)
    # Made-up scraps that touch and overlap, some outside the basic plane.
    scraps = ["4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "a@b.c", "x.y@", "@", "+49 30 1234-5678", "+1", " ", "-", ".", "0",
              "37", "é", "😀", "(017)", "378282246310005", "\n", "+"]
    texts = ["".join(random.choices(scraps, k=random.randrange(12))) for _ in range(600)] + ["a@b.cd 10.0.0.1 " * 700]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        assert [tuple(s) for s in row["pii"] if s["kind"] < 4] == sorted(base_spans(row["text"])), row["text"][:200]


def test_labelers_find_further_kinds(spark):
    # Made-up persons and numbers. Numbers of the same forms without such words before them are no personal data.
    texts = [f"Dear Mrs. Anna Example{'s' * (i % 3)}, your SSN: 123-45-{6000 + i} is on file, tel: 030 1234{5000 + i}, api_key=ab12cd34ef56gh{1000 + i}" for i in range(40)]
    texts += [f"parts 0301234{5000 + i} then lot-number-{i}-of-{i} and 5 000-00-{1000 + i}" for i in range(60)]
    found = {r["doc_id"]: [(personal_data.KINDS[s["kind"]], r["text"][s["start"]:s["end"]]) for s in r["pii"]]
             for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[3] == [("name", "Mrs. Anna Example"), ("identity", "123-45-6003"), ("national_phone", "030 12345003"), ("secret", "ab12cd34ef56gh1003")]
    assert not any(found[i] for i in range(40, 100))


def test_a_text_with_very_many_numbers(spark):
    text = " ".join(f"{i};" for i in range(300_000)) + " a@b.cd;" * 20_000
    [row] = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert len(row["pii"]) == 20_000 and row["pii"][-1]["end"] == len(text) - 1


def test_reliability_follows_agreement():
    belief = personal_data.estimate_reliability({(1, 1, 1): 80, (0, 0, 0): 300, (1, 0, 0): 40, (1, 1, 0): 5})
    assert belief[1, 1, 1] > 0.9 and belief[1, 0, 0] < 0.5 and belief[0, 0, 0] < 0.05


def test_toxicity_on_held_out_rows(spark):
    # Made-up words stand for insults; every third text has some.
    texts = [(i, " ".join(["grumblewort" if i % 3 == 0 and j % 9 == 0 else f"w{i * j % 83}" for j in range(60)])) for i in range(1, 600)]
    table = spark.createDataFrame([*texts, (None, None)], "doc_id long, text string")
    labels = table.where("doc_id % 5 > 0").select("doc_id", F.when(F.col("doc_id") % 3 == 0, 1).otherwise(0).alias("toxic"))
    scores = toxicity.score_toxicity(table, labels)
    assert scores.where("doc_id % 5 = 0 and predicted != cast(doc_id % 3 = 0 as int)").count() == 0
    assert scores.where("doc_id is null and predicted = 0").count() == 1


def test_long_ordinary_texts_are_not_toxic(spark):
    # Made up: "grumblewort" stands for an insult, which ordinary texts hold now and then.
    def text(i, size, gap):
        return " ".join("grumblewort" if j % gap == gap - 1 else f"w{i * j % 83}" for j in range(size))

    short = [(i, text(i, 60, 9 if i % 3 == 0 else 60 if i % 10 == 1 else 61)) for i in range(1, 600)]
    table = spark.createDataFrame([*short, (1_000, text(7, 8_000, 600)), (1_001, text(7, 200_000, 600)), (1_002, text(7, 200_000, 9))], "doc_id long, text string")
    labels = table.where("doc_id < 1000").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    predicted = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(table, labels).where("doc_id >= 1000").collect()}
    assert predicted == {1_000: 0, 1_001: 0, 1_002: 1}


def test_archive_and_index(spark):
    pages = [(1, "http://a.example.com/x", "<p>é</p>"), (2, "http://b.example.com/", "<p>é</p>"), (3, None, None), (4, "no url\r\nat all", ""), (5, "http://[bad", "z" * 100_000),
             (6, "http://a.example.com/x", "other"), (6, "http://a.example.com/x", "other"), (None, "http://a.example.com/", "p")]
    table, folder = spark.createDataFrame(pages, "page_id long, url string, html string"), new_workspace(spark, "warc-test")
    index = warc.build_index(warc.write_archives(table, folder), folder)
    read = warc.read_captures(table.select(warc.url_keys("url").alias("url_key")), folder, index)
    revisits = {1: 2, 3: 4}
    expected = [(i, len((t or "").encode()), b32encode(sha1((t or "").encode()).digest()).decode(), "revisit" if i in revisits else "response", revisits.get(i),
                 "" if i in revisits else t or "") for i, _, t in pages]
    assert rows(read) == sorted(expected, key=repr)
    one = warc.read_captures(spark.createDataFrame([("com,example,a)/x",), ("com,example,c)/",)], "url_key string"), folder, index)
    assert sorted(r["page_id"] for r in one.collect()) == [1, 6, 6]


def test_buckets_of_contexts_do_not_grow_with_the_corpus():
    assert context_mixing.context_buckets(3, 8) == 8
    assert all(groups / context_mixing.context_buckets(groups, 8) <= 2 for groups in (17, 2_001, 50_000))


def test_contexts_travel_in_few_bytes():
    random = Random(5)
    texts = [" ".join(f"word{random.randrange(5_000)}" for _ in range(1_000)) for _ in range(100)]
    group = pa.record_batch({"doc_id": list(range(100)), "text": texts, "held_out": [False] * 100})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, group.schema) as stream:
        stream.write_batch(group)
    packed = pa.record_batch({"group": [0], "documents": [sink.getvalue().to_pybytes()]})
    sent = list(context_mixing._send_contexts([packed], context_mixing.context_bits(100_100), 4))
    contexts = [len(context_mixing.expand(n)) for part in sent for n in part.column("n").to_pylist()]
    size = sum(len(x) for part in sent for c in ("contexts", "n") for x in part.column(c).to_pylist())
    assert sum(contexts) > 200_000 and size < 4 * sum(contexts)
    totals = [context_mixing.expand(t) for part in sent for added in context_mixing._add_contexts([part]) for t in added.column("totals").to_pylist()]
    assert list(map(len, totals)) == contexts and sum(int(t.sum()) for t in totals) == 5 * 100_100


def test_squeezed_integers_and_their_order():
    for numbers in ([], [0, 0], [255, 256, 0], [2**64 - 1, 1, 2**64 - 2, 2**64 - 1, 0]):
        numbers = np.array(numbers, np.uint64)
        assert context_mixing.expand(context_mixing.squeeze(numbers)).tolist() == numbers.tolist()
        assert numbers[context_mixing.sorting_order(numbers)].tolist() == sorted(numbers.tolist())

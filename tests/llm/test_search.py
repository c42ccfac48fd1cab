"""Benchmark passages, license notices, repeated and similar passages against plain Python."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riffbase.llm import decontaminate, licenses, passages, repeats
from riffbase.session import materialise

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


@pytest.mark.parametrize("max_windows", [500_000, 20])
def test_contamination_equals_direct_search(spark, docs, texts, max_windows):
    part = texts[5].split()
    items = [(1, " ".join(part[10:35]).upper()), (2, " ".join(part[30:44])), (3, "one"), (4, None), (5, ""), (2, " ".join(part[30:44])), (6, "not there at all in any of these ten or more words")]
    found = decontaminate.find_contamination(docs, spark.createDataFrame(items, "item_id int, text string"), max_windows=max_windows)
    got = sorted((r.doc_id, r.n_words, tuple(map(tuple, r.spans)), tuple(r.items)) for r in found.collect())
    want = []
    for doc, text in [*texts.items(), (0, texts[0])]:
        w, hit, named = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            for i in range(max(len(p) - 9, min(len(p), 1))):
                window = p[i : i + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        named.add(str(item))
        runs = []
        for i in sorted(hit):
            if runs and runs[-1][1] == i:
                runs[-1][1] = i + 1
            else:
                runs.append([i, i + 1])
        want.append((doc, len(w), tuple(map(tuple, runs)), tuple(sorted(named))))
    assert got == sorted(want)


def test_contamination_of_empty_tables(spark, docs, no_docs):
    none = spark.createDataFrame([], "item_id int, text string")
    assert decontaminate.find_contamination(docs, none).where(F.size("spans") > 0).count() == 0
    assert decontaminate.find_contamination(no_docs, none).count() == 0


def test_license_names_and_notices(spark):
    filler = "lorem " * 100
    mit = licenses.LICENSES["mit-text"]
    rows = [
        (1, f"{filler} Released under the MIT\nLicense. {filler} mit license"),
        (2, "MIT people have a license"),
        (3, filler + licenses.NOTICES["bsd-notice"].replace("conditions", "terms")),
        (4, None),
        (5, ""),
        (6, "ALL rights\nreserved"),
        (7, "She reserved a table for all of us and left the rights of way open"),
        (8, filler * 20 + mit.replace("MERCHANTABILITY", "quality") + filler),
        (8, mit[: len(mit) // 2]),
    ]
    found = licenses.scan_licenses(spark.createDataFrame([(*r, 3) for r in rows], "doc_id int, text string, n_words int")).collect()
    got = sorted((r.doc_id, sorted(tuple(p) for p in r.phrases), sorted({n.label for n in r.notices})) for r in found)
    assert got == [
        (1, [("mit", 103), ("mit", 205)], []),
        (2, [], []),
        (3, [], ["bsd-notice"]),
        (4, [], []),
        (5, [], []),
        (6, [("all-rights-reserved", 0)], []),
        (7, [], []),
        (8, [], ["mit-notice"]),
        (8, [], ["mit-notice", "mit-text"]),
    ]
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_notices_equal_comparing_every_block(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrst"
    some = lambda n: " ".join(rng.choice(letters) for _ in range(n))
    table = spark.createDataFrame([(f"n{i}", some(n)) for i, n in enumerate((3, 5, 6, 9, 12, 20, 33))] + [("none", None)], "label string, text string")
    notices, docs = licenses.read_notices(table), [some(rng.randrange(120)) for _ in range(60)]
    assert len(notices) == 7
    want = set()
    for _, own, _ in licenses.template_classes({}, notices, 0.8):
        stride = max(len(words(t)) for t in own.values())
        for doc, text in enumerate(docs):
            w = words(text)
            for first in range(0, max(len(w), 1), stride):
                block = set(w[first : first + 2 * stride])
                for label, notice in own.items():
                    n = set(words(notice))
                    if len(block & n) >= 0.8 * len(n) - 1e-9:
                        want.add((doc, label, first, min(first + 2 * stride, len(w)), len(block & n) / len(n)))
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string"), {}, notices)
    assert {(r.doc_id, *n) for r in found.collect() for n in r.notices} == want


def repeated_words(texts):
    """Per document the words in stretches of 50 that other documents have too, and those
    of them that a document with a smaller id has."""
    homes = {}
    for doc, text in texts.items():
        w = words(text)
        for i in range(len(w) - 49):
            homes.setdefault(tuple(w[i : i + 50]), set()).add(doc)
    repeated, later = {}, {}
    for doc, text in texts.items():
        w = words(text)
        for i in range(len(w) - 49):
            held = homes[tuple(w[i : i + 50])]
            if len(held) > 1:
                repeated.setdefault(doc, set()).update(range(i, i + 50))
            if min(held) < doc:
                later.setdefault(doc, set()).update(range(i, i + 50))
    return repeated, later


def found_words(ranges):
    out = {}
    for r in ranges:
        out.setdefault(r.doc_id, set()).update(range(r.first, r.last))
    return out


def test_repeated_passages_are_those_of_fifty_words(docs, texts, no_docs):
    assert found_words(repeats.repeated_passages(docs).collect()) == repeated_words(texts)[0]
    assert repeats.repeated_passages(no_docs).count() == 0


@pytest.fixture(params=[None, 40])
def chunk(request, spark):
    """Suffixes compared at once. Small ones come in small batches, so some keys fill several."""
    if request.param:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    yield request.param or repeats.CHUNK
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_passage_in_many_surroundings(spark, chunk):
    # Each document holds another part of one passage, so no single neighbour shows all.
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage, texts = fresh(140), {}
    for doc in range(80):
        begin = rng.randrange(85)
        texts[doc] = " ".join(fresh(rng.randrange(60)) + passage[begin : begin + rng.randrange(50, 90)] + fresh(rng.randrange(60)))
    ranges = repeats.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), chunk=chunk).collect()
    repeated, later = repeated_words(texts)
    assert found_words(ranges) == repeated
    assert found_words(r for r in ranges if r.later) == later


def test_every_later_copy_is_removable(spark, chunk):
    # The words after a passage decide which copies stand next to each other.
    rng = random.Random(8)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    texts = {}
    for length in (55, 70, 90):
        for copies in (2, 3, 4, 10, 30):
            passage = fresh(length)
            for _ in range(copies):
                texts[len(texts)] = " ".join(fresh(30) + passage + fresh(30))
    ranges = repeats.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), chunk=chunk).collect()
    repeated, later = repeated_words(texts)
    assert found_words(ranges) == repeated
    assert found_words(r for r in ranges if r.later) == later
    assert not {r.doc_id for r in ranges if not r.later} & set(later)


def test_similar_passages_find_copies_with_changes(docs, no_docs):
    found = {(r.a, r.b): r for r in passages.fuzzy_passages(docs).collect()}
    assert set(found) == {(3, 30), (4, 31), (32, 33)}
    assert found[3, 30].similarity == 1
    assert 0.95 < found[4, 31].similarity < 1
    assert found[32, 33].first_a == 40 and found[32, 33].first_b == 0
    assert passages.fuzzy_passages(no_docs).count() == 0


def test_steps_of_similar_passages_leave_no_shuffle_files(spark, docs):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in blocks.getAllFiles().mkString("\n").split("\n") if f.endswith(".data")}
    before = files()
    found = passages.fuzzy_passages(docs)
    # Spark deletes them in the background.
    end = time.time() + 10
    while files() - before and time.time() < end:
        time.sleep(0.1)
    assert not files() - before
    assert found.count() == 3


def test_similar_passages_with_many_changed_words(spark):
    rng = random.Random(6)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    rows = []
    for length in (50, 60, 80, 100):
        for percent in (5, 10, 15, 20):
            for _ in range(12):
                passage = fresh(length)
                copy = list(passage)
                for i in rng.sample(range(length), length * percent // 100):
                    copy[i] = fresh(1)[0]
                rows += [(len(rows) + i, " ".join(fresh(70) + p + fresh(70))) for i, p in enumerate((passage, copy))]
    found = passages.fuzzy_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pairs = {(r.a, r.b) for r in found}
    assert pairs <= {(a, a + 1) for a in range(0, len(rows), 2)}
    assert len(pairs) >= 0.98 * len(rows) / 2
    for r in found:
        x, y = rows[r.a][1].split()[r.first_a : r.last_a], rows[r.b][1].split()[r.first_b : r.last_b]
        # Fresh words are all different, so common words stand in the same order.
        assert r.similarity == pytest.approx(len(set(x) & set(y)) / max(len(x), len(y)))
        assert r.similarity >= 0.8 and max(len(x), len(y)) >= 50


def test_only_chains_without_a_passage_are_left_out_early():
    rng = random.Random(12)
    rows, found = [], []
    for case in range(600):
        a = [rng.randrange(400) for _ in range(rng.randrange(54, 105))]
        at = rng.randrange(len(a) - 4)
        # Three of four copies change some words, drop some and repeat some.
        changes = rng.random() * 0.4
        b = [(at <= i < at + 4 or rng.random() > changes, i, w) for i, w in enumerate(a)]
        b = [(i, w if same else rng.randrange(400)) for same, i, w in b for _ in range(1 if same else rng.randrange(3))]
        if case % 4 == 0:
            b = [(i, w if at <= i < at + 4 else rng.randrange(400)) for i, w in b]
        at_b = [i for i, _ in b].index(at)
        begin_a, begin_b = max(at - 50, 0), max(at_b - 50, 0)
        x, y = np.array(a[begin_a : at + 54], np.uint16), np.array([w for _, w in b][begin_b : at_b + 54], np.uint16)
        part = (at - begin_a, at - begin_a + 4, at_b - begin_b, at_b - begin_b + 4)
        found.append(bool(passages.similar_parts(x, y, [part], 50, 0.8)))
        rows.append({"first_a": at, "last_a": at + 4, "first_b": at_b, "last_b": at_b + 4, "begin_a": begin_a, "begin_b": begin_b, "words_a": x.tobytes(), "words_b": y.tobytes(), "parts": [[at, at + 4, at_b, at_b + 4]]})
    kept = passages.may_be_similar(pa.RecordBatch.from_pylist(rows), 50, 0.8)
    assert 100 < sum(found) < 500
    assert all(kept[i] for i, hit in enumerate(found) if hit)
    assert not kept[::4].any()


def test_a_line_repeated_in_long_texts_is_no_passage(spark):
    rng = random.Random(9)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    line, shared = fresh(4), fresh(60)
    texts = [" ".join(w for i in range(1200) for w in (*(shared if i == 700 else ()), *line, *fresh(6))) for _ in range(2)]
    found = passages.fuzzy_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == 1 and found[0].similarity > 0.8
    assert set(shared) <= set(texts[0].split()[found[0].first_a : found[0].last_a])


@pytest.mark.parametrize("common", [1000, 5])
def test_similar_passages_whose_phrases_stand_in_other_documents(spark, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)
    rng = random.Random(13)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage = fresh(60)
    copy = [fresh(1)[0] if i % 12 == 5 else w for i, w in enumerate(passage)]
    # Every phrase of the passage stands in documents between the two that hold all of it.
    phrases = [fresh(20) + passage[i : i + 15] + fresh(20) for i in range(0, 46, 9) for _ in range(5)]
    texts = [fresh(50) + passage + fresh(50), *phrases, fresh(50) + copy + fresh(50)]
    found = passages.fuzzy_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert [(r.a, r.b) for r in found] == [(0, len(texts) - 1)]
    assert found[0].first_a <= 52 and found[0].last_a >= 108 and found[0].similarity >= 0.8


def test_families_of_similar_passages_are_classes(spark):
    rng = random.Random(11)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    texts, family = [], {}
    for f in range(40):
        passage = fresh(60)
        for _ in range(10):
            copy = list(passage)
            for i in rng.sample(range(60), 5):
                copy[i] = fresh(1)[0]
            family[len(texts)] = f
            texts.append(" ".join(fresh(50) + copy + fresh(50)))
    # One document holds passages of two families, which stay apart.
    texts.append(" ".join(texts[0].split()[50:110] + fresh(40) + texts[10].split()[50:110]))
    pairs = passages.fuzzy_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = passages.passage_classes(materialise(pairs)).collect()
    members = {}
    for r in found:
        members.setdefault((r.class_doc_id, r.class_first), set()).update((r.a, r.b))
    assert all(len({family[d] for d in m if d in family}) == 1 for m in members.values())
    together = {(a, b) for m in members.values() for a in m for b in m if a < b < 400}
    alike = {(a, b) for a in family for b in family if a < b and family[a] == family[b]}
    assert len(together & alike) >= 0.99 * len(alike)
    assert sum(400 in m for m in members.values()) == 2

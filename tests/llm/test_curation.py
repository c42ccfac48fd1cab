"""Filter audit, secret scan and manifest against plain Python."""

import itertools
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riffbase.llm import credentials, filter_audit, hot_keys, manifest


# Filter audit -------------------------------------------------------------

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed_filters(doc, text, rows):
    text, words = text or "", WORD.findall(text or "")
    return {
        *("A" if len(words) < 200 else ""),
        *("B" if 100 * len(set(words)) < 50 * len(words) else ""),
        *("C" if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else ""),
        *("D" if re.search(r"[#$%&*|]", text) else ""),
        *("E" if doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows) else ""),
    }


@pytest.fixture
def judged_rows():
    long = " ".join(f"w{i}" for i in range(250))
    rows = [(i, long, "web") for i in range(40)]  # one text in most rows
    rows += [(50, long + " $", "web"), (51, "a b", None), (52, "a b", ""), (52, "a b", ""), (53, None, "book"), (54, "", "book")]
    rows += [(55, "AB " * 300, "book"), (56, "é  x\u000bY" * 120, "book"), (None, "a b", "book"), (57, "w " * 70_000, "web")]
    return rows


def test_filter_audit_equals_running_every_order(spark, judged_rows):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in judged_rows], "doc_id int, text string, source string, part string, failed int")
    labels = [(0, 1, 0), (3, 1, 1), (3, 0, 0), (51, 1, None), (55, None, 1), (53, 1, 1), (999, 1, 1)]
    found = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id int, quality int, toxic int")).collect()
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    judged = [(source or "", doc, failed_filters(doc, text, judged_rows)) for doc, text, source in judged_rows]
    want, total = {}, Counter()
    for part in {p for p, _, _ in judged}:
        mine = [(doc, failed) for p, doc, failed in judged if p == part]
        for order in itertools.permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [d for d, failed in left if name in failed]
                redundant = sum(name in failed for _, failed in mine) - len(gone)
                left = [(d, failed) for d, failed in left if name not in failed]
                unique = sum(failed == {name} for _, failed in mine)
                want[part, "".join(order), step] = (len(left), len(gone), redundant, unique, sum(d in good for d in gone), sum(d in toxic for d in gone))
                total[part, name] += len(gone)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in found} == want
    assert len(found) == len(want)
    assert all(r.shapley == total[r.part, r.filter_order[r.step - 1]] for r in found)


def test_filter_audit_of_no_documents(spark, no_docs):
    assert filter_audit.audit_filters(no_docs, spark.createDataFrame([], "doc_id int, quality int, toxic int")).count() == 0


def test_copies_are_the_same_without_broadcast(spark, docs, monkeypatch):
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.length("text").cast("long"))
    want = sorted(r.doc_id for r in filter_audit.later_copies(texts).collect())
    monkeypatch.setattr(filter_audit, "BROADCAST_HASHES", 0)
    assert want == [30, 41, 45] == sorted(r.doc_id for r in filter_audit.later_copies(texts).collect())


def test_frequent_keys_are_split_and_join_once(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") > 9, F.col("id").cast("string")).alias("key"))
    facts = spark.createDataFrame([("hot", 1), ("300", 2), ("absent", 3)], "key string, value int")
    frequent = hot_keys.frequent_keys(rows, "key")
    assert [(r.key, r._parts) for r in frequent.collect()] == [("hot", 667)]
    assert hot_keys.dealt(rows, frequent, "key", F.col("id")).where("key = 'hot'").groupBy("_part").count().agg(F.max("count")).first()[0] < 30
    joined = hot_keys.join_facts(rows, facts, "key", F.col("id"))
    assert {r.value: r["count"] for r in joined.groupBy("value").count().collect()} == {1: 3333, 2: 1, None: 1666}


# Secrets ------------------------------------------------------------------

# The credentials are made up for the test.
SECRETS = [
    (1, "x token: abcd efgh PASSWORD='hunter2hunter2' api_key = ABCDEFGH1"),
    (2, "token=secret:abcdefghijk é中 secret==abcdefgh."),
    (3, "AKIA AKIAABCDEFGH AKIAABCDEFGH1234 zAKIAAKIAABCDEFGHIJ"),
    (4, "0123456789abcdef" * 3 + "g" + "a" * 31 + " " + "f" * 32),
    (5, None),
    (6, ""),
    (7, "nothing to see"),
    (8, "\U0001f600 token=" + "a1" * 16),
    (9, "-----BEGIN RSA PRIVATE KEY-----\nabc ghp_" + "A1" * 20),
    (10, "passwd=12345678 " * 3000),
]


def base_spans(text):
    assign = re.compile(r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for kind, pattern, group, least in (("assign", assign, 2, 8), ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile(r"[0-9a-f]+"), 0, 32)):
        for m in pattern.finditer(text or ""):
            if len(m.group(group)) >= least:
                yield m.start(), kind, m.end()


def test_secrets_equal_direct_matching(spark, tmp_path):
    rows = [*SECRETS, SECRETS[0], (None, SECRETS[0][1]), *[(100 + i, SECRETS[2][1]) for i in range(500)]]
    found = credentials.scan_versions(spark.createDataFrame([(*r, "clash") for r in rows], "doc_id int, text string, spans string"), str(tmp_path / "ledger")).collect()
    base = {"assign", "access", "hex"}
    got = Counter((r.doc_id, tuple(sorted(tuple(s) for s in r.spans if s.kind in base))) for r in found)
    assert got == Counter((doc, tuple(sorted(base_spans(text)))) for doc, text in rows)
    assert {s.kind for r in found if r.doc_id == 9 for s in r.spans} == {"pem", "hosting"}


def test_ledger_reads_each_text_once_for_each_rule_version(spark, tmp_path):
    ledger, rules = str(tmp_path / "ledger"), credentials.RULES[:2]
    read = lambda: sorted((r.blob, tuple(r.rules)) for r in spark.read.parquet(ledger).collect())
    docs = spark.createDataFrame(SECRETS, "doc_id int, text string")
    first = credentials.scan_versions(docs, ledger, rules).collect()
    assert len(read()) == 9 and {r for _, r in read()} == {("assign@1", "access@1")}  # null and empty are one text
    assert sorted(credentials.scan_versions(docs, ledger, rules).collect()) == sorted(first)
    assert len(read()) == 9
    newer = [rules[0], credentials.Rule("access", "AKIA[A-Z0-9]+", 0, 5, version=2)]
    again = credentials.scan_versions(docs.union(spark.createDataFrame([(20, "secret: 123456789")], docs.schema)), ledger, newer).collect()
    assert Counter(r for _, r in read()) == {("assign@1", "access@1"): 9, ("access@2",): 9, ("assign@1", "access@2"): 1}
    spans = {r.doc_id: [s.kind for s in r.spans] for r in again}
    assert spans[3] == ["access"] * 3 and spans[20] == ["assign"]
    assert credentials.scan_versions(docs.limit(0), str(tmp_path / "none")).count() == 0


# Manifest -----------------------------------------------------------------


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        level = levels[-1]
        levels.append([digest(*level[i : i + 8]) for i in range(0, len(level), 8)])
    return levels


def siblings(levels, place):
    for level in levels[:-1]:
        first = place - place % 8
        yield level[first:place], level[place + 1 : first + 8]
        place //= 8


@pytest.mark.parametrize("rise", [1, 4])
def test_manifest_equals_plain_trees(spark, rise):
    sizes = {None: 9, "": 1, "de": 8, "en": 700, "é": 65, **{f"x{i}": 1 for i in range(6)}}
    rows = [(i, lang, digest(f"{lang}{i}"), digest("changed") if i % 3 == 0 else None) for lang, n in sizes.items() for i in range(n)]
    found = manifest.merkle_manifest(spark.createDataFrame(rows[::-1], "doc_id long, grp string, digest string, found string"), rise)
    trees = {lang: plain_tree([r[2] for r in rows if r[1] == lang]) for lang in sizes}
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    top = plain_tree([trees[g][-1][0] for g in order])
    want = []
    for i, lang, leaf, now in rows:
        steps = [*siblings(trees[lang], i), *siblings(top, order.index(lang))]
        folded = now or leaf
        for left, right in steps:
            folded = digest(*left, folded, *right)
        proof = digest(*[x for left, right in steps for x in (*left, *right)])
        want.append((i, leaf, trees[lang][-1][0], top[-1][0], proof, folded, now is None))
    assert sorted(map(tuple, found.collect())) == sorted(want)


@pytest.mark.parametrize("n", [0, 1, 2])
def test_manifest_of_few_rows(spark, n):
    rows = spark.createDataFrame([(None, None, "a", None)] * n, "doc_id long, grp string, digest string, found string")
    root = {1: "a", 2: digest("a", "a")}
    assert [(r.leaf, r.root, r.verified) for r in manifest.merkle_manifest(rows).collect()] == [("a", root[n], True)] * n if n else manifest.merkle_manifest(rows).count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("é", None), ("", "é"), (None, "é"), ("-", "")], "a string, b string")
    got = [r[0] for r in rows.select(manifest.row_digest([F.col("a"), F.col("b")])).collect()]
    assert got == [digest("2:é-"), digest("0:2:é"), digest("-2:é"), digest("1:-0:")]


def test_rows_that_changed_are_not_verified(spark):
    rows = [(1, "en", "a", "a"), (2, "en", "b", "B"), (3, None, None, None), (4, None, None, ""), (5, "en", "c", None)]
    table = spark.createDataFrame(rows, "doc_id int, lang string, text string, later string")
    found = {r.doc_id: r for r in manifest.versions_manifest(table, ["doc_id", "text"], "lang", {"text": "later"}).collect()}
    assert {d: r.verified for d, r in found.items()} == {1: True, 2: False, 3: True, 4: False, 5: False}
    assert found[2].leaf == digest("1:21:b") and found[3].leaf == digest("1:3-")

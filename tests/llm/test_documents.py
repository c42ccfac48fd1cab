"""Classes of near copies, languages, token files, mixing, neighbours and text scores."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from riffbase.llm import jaccard, language, mixture, neighbours, perplexity, tokens


def plain_words(text):
    """Words between white space, with A-Z in lower case."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()


def test_near_copies_equal_all_pairs(docs, texts, no_docs):
    sets = {}
    for doc, text in texts.items():
        w = plain_words(text)
        sets[doc] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    label = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {d: new if c == old else c for d, c in label.items()}
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.link_documents(docs, k=4, percent=85).collect()}
    assert got == {(d, len(sets[d]), label[d]) for d in sets}
    kept = jaccard.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert {30, 31, 45} & {r.doc_id for r in kept.collect()} == set()
    assert jaccard.link_documents(no_docs).count() == 0


def test_rows_with_one_id_are_judged_by_their_texts(spark):
    rng = random.Random(7)
    a, b, c = (" ".join(f"w{rng.randrange(10**9)}" for _ in range(100)) for _ in range(3))
    rows = [(1, a), (1, b), (1, b), (2, b + " end"), (3, c), (3, c + " end"), (None, a), (None, a)]
    kept = jaccard.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:100]) for r in kept) == sorted([(0, a[:100]), (0, a[:100]), (1, a[:100]), (1, b[:100]), (3, c[:100])])


def test_languages_of_held_out_texts(spark, no_docs):
    rng = random.Random(2)
    sound = {"aa": ["tho", "wen", "ish"], "bb": ["que", "ado", "ción"], "cc": ["sch", "ung", "ein"]}
    text = lambda k, n=40: " ".join("".join(rng.choice(sound[k]) for _ in range(3)) for _ in range(n))
    train = spark.createDataFrame([(text(k), k) for k in sound for _ in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string")
    profiles = language.learn_profiles(train)
    rows = [(i, text(k)) for i, k in enumerate(sound)] + [(3, None), (4, "12 $$"), (5, "…"), (6, text("aa", 60) + " " + text("bb", 20))]
    found = {r.doc_id: r for r in language.identify_language(spark.createDataFrame(rows, "doc_id int, text string"), profiles).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["aa", "bb", "cc", "und", "und", "und"]
    assert set(found[6].shares) == {"aa", "bb"} and abs(found[6].shares["aa"] - 0.75) < 0.05
    nothing = language.learn_profiles(no_docs)
    assert {r.lang_pred for r in language.identify_language(spark.createDataFrame(rows, "doc_id int, text string"), nothing).collect()} == {"und"}


def test_token_files_hold_the_ids_of_whole_texts(spark, docs, texts, no_docs, tmp_path):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    file = os.path.join(folder, "byte_bpe_50k.json")
    path = str(tmp_path / "tokens")
    tokens.write_token_files(docs, path, file, end_id=2, partitions=3)
    plain, start, want = Tokenizer.from_file(file), 0, []
    for doc in sorted([*texts, 0]):
        ids = [*plain.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokens.token_checksums(spark, path).collect())) == want
    assert sorted(map(tuple, tokens.token_index(spark, path).collect())) == [w[:3] for w in want]
    tokens.write_token_files(no_docs, path + "0", file)
    assert tokens.token_index(spark, path + "0").count() == 0


def test_pieces_do_not_change_the_ids():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    import pyarrow as pa

    from riffbase.llm.text import text_bytes

    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = tokens.PieceEncoder(f.read())
    rng = random.Random(1)
    parts = ["a", "B", "é", " ", " ", "\n", "\t", "'s", "'", "1", ".", "…", " ", "　", "中", "|", "<|endoftext|>", "\x1c", "\x85", "🙂"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    ids, counts = encoder.encode(*text_bytes(pa.array(made)))
    whole = [e.ids for e in encoder.tokenizer.encode_batch(made, add_special_tokens=False)]
    assert counts.tolist() == list(map(len, whole))
    assert ids.tolist() == [i for x in whole for i in x]


def test_budget_goes_to_siblings_before_ancestors(spark):
    supply = [("web", "a", 1000), ("web", "b", 10), ("books", "c", 100), ("books", "d", 100)]
    sources = spark.createDataFrame(supply, "domain string, source string, supply long")
    share = lambda total, weights=({}, {}): {r.source: r.budget for r in mixture.share_budget(sources, ["domain", "source"], weights, total, 1.0).collect()}
    # b can take 10 of its 50; its sibling a takes the rest, and books are not touched.
    assert share(200.0) == pytest.approx({"a": 90, "b": 10, "c": 50, "d": 50})
    # books are used up at 200, so the rest goes to web.
    assert share(600.0) == pytest.approx({"a": 390, "b": 10, "c": 100, "d": 100})
    assert share(100.0, ({"books": 3.0}, {"c": 0.0})) == pytest.approx({"a": 15, "b": 10, "c": 0, "d": 75})


def test_chosen_tokens_fit_the_budget(spark, no_docs):
    rows = [(i, "w " * (1 + i % 7), "big" if i < 900 else "small") for i in range(1000)] + [(1000, None, "big"), (1001, "w", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, epoch string")
    chosen = mixture.mix_sources(docs, [F.col("epoch")], total_tokens=2401.0, max_epochs=3.0)
    tokens_of = {r["s"]: (r["n"], r["e"]) for r in chosen.groupBy(F.col("path")[0].alias("s")).agg(F.sum("n_tokens").alias("n"), F.max("epoch").alias("e")).collect()}
    small = sum(1 + i % 7 for i in range(900, 1000))
    assert tokens_of[None] == (3, 3)
    assert tokens_of["small"][0] <= 1199 and tokens_of["small"][0] > 1199 - 8 and tokens_of["small"][1] == math.ceil(1199 / small)
    assert 1199 - 8 < tokens_of["big"][0] <= 1199
    assert chosen.select("row.*").columns == docs.columns
    assert mixture.mix_sources(no_docs, [F.col("source")]).count() == 0


def test_neighbours_against_all_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 32))
    vectors[700:760] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2050, [0.0] * 32), (2100, [float("nan")] * 32), (2150, [1.0, None]), (2200, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.search_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = np.lexsort((np.arange(1500), -np.round(cosine, 12)))[:5]
        hits += len({v for v, _ in found[q]} & set(best.tolist()))
        assert all(abs(s - cosine[v]) < 1e-12 for v, s in found[q])
    assert hits >= 0.9 * 150
    assert [v for v, _ in found[0]] == [700, 701, 702, 703, 704]
    assert not {2000, 2050, 2100, 2150} & set(found)


@pytest.mark.parametrize("n", [3, 6, 10, 60])
def test_every_query_gets_its_neighbours(spark, n):
    vectors = np.random.default_rng(n).normal(size=(n, 64))
    if n == 60:
        vectors[10:] = vectors[10] + 0.01 * vectors[10:]  # one tight cluster
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = collections.Counter(r.query_id for r in neighbours.search_neighbours(table, table).collect())
    assert found == {i: min(5, n - 1) for i in range(n)}


def test_text_scores_against_plain_counts(docs, texts, no_docs):
    training = docs.where("doc_id % 5 <> 0")
    pick = [*texts.items(), (0, texts[0])]
    counts = collections.Counter(w for d, t in pick if d % 5 for w in [*plain_words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for doc, text in pick:
        w = [*plain_words(text), None]
        want.append((doc, len(w), sum(counts[x] > 0 for x in w), total, sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in w)))
    got = sorted(perplexity.score_documents(docs, training, frequent=50).collect())
    for row, expected in zip(got, sorted(want), strict=True):
        assert tuple(row)[:4] == expected[:4]
        assert row.base_score == pytest.approx(expected[4])
        assert row.score < 0
    assert perplexity.score_documents(docs, no_docs).where("n_known > 0").count() == 0
    assert perplexity.score_documents(no_docs, docs).count() == 0


def test_text_scores_equal_a_plain_softmax(spark, docs, texts):
    training = docs.where("doc_id % 5 <> 0")
    tokens = {d: perplexity.document_tokens(np.frombuffer((t or "").encode(), np.uint8), np.array([0, len((t or "").encode())]))[0] for d, t in texts.items()}
    pick = [*texts, 0]
    counts = collections.Counter(int(w) for d in pick if d % 5 for w in tokens[d])
    n, v = np.zeros(perplexity.PLACES), np.zeros(perplexity.PLACES)
    for w, times in counts.items():
        n[w % perplexity.PLACES] += times
        v[w % perplexity.PLACES] += 1
    prior = perplexity.option_prior(n)
    weights = perplexity.train(training.select("doc_id", "text"), prior, sum(counts.values()))
    assert np.abs(weights).max() > 0.1

    def log10_p(codes, word):
        place, found = word % perplexity.PLACES, 0.0
        for among, option in ((0, place // perplexity.WIDTH), (1 + place // perplexity.WIDTH, place % perplexity.WIDTH)):
            rows = perplexity.feature_rows(codes[:, None], np.array([among]))[:, 0]
            p = [math.exp(prior[among][o] + sum(float(weights[r][o]) for r in rows)) for o in range(perplexity.WIDTH)]
            found += math.log10(p[option] / sum(p))
        return found + math.log10((counts[word] + 0.1) / (n[place] + 0.1 * (v[place] + 1)))

    for row in perplexity.score_documents(docs, training, frequent=50).where("doc_id <> 47").collect():
        mine = tokens[row.doc_id]
        codes = perplexity.features(mine, np.array([0, len(mine)]))
        assert row.score == pytest.approx(sum(log10_p(codes[:, i], int(w)) for i, w in enumerate(mine)), rel=1e-3)


def test_history_tells_the_next_word(spark):
    # Every word has one successor, so word counts say little and the word before says all.
    rng = random.Random(2)
    ring, texts = [f"w{rng.randrange(10**9)}" for _ in range(300)], []
    for _ in range(1000):
        begin = rng.randrange(300)
        texts.append(" ".join((ring * 2)[begin : begin + 60]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = perplexity.score_documents(table.where("doc_id % 10 = 0"), table.where("doc_id % 10 <> 0"))
    total = scored.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert total[0] / total[2] > 0.5 * total[1] / total[2]

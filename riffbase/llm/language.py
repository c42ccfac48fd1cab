"""Language identification as a mixture of languages.

Each learned language has a profile: the frequencies of its byte trigrams within
words (hashed to ``GRAM_BUCKETS`` buckets), counted over all labelled training
texts. A document is modelled as words drawn from a mixture of languages.
Expectation-maximisation estimates the proportions from the words' trigram
likelihoods. The set of languages is chosen by penalised likelihood: starting from
all languages, the one with the least share is left out as long as the likelihood,
less ``0.5 * log(words)`` for each further language, does not fall.

The prediction is the language with the largest share (ties: the first by name);
its share is the score. A text that is null or has no letter is ``und`` with score
0, and so is every text if nothing was learned. Whole texts are used. Training
documents without a text or language teach nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffbase.llm.text import pieces, text_column

UNDETERMINED = "und"
GRAM_BUCKETS = 1 << 16
EM_STEPS = 12

# Profiles take 256 KB each in every worker; more languages than this are an error.
MAX_LANGUAGES = 500

_BYTES = np.arange(256)
_LETTERS = ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_FOLDED = np.where(_LETTERS, _BYTES, 0x20).astype(np.uint32)


def trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trigram bucket around each letter byte, where words start among these
    bytes, and each document's offsets into the words. Text is lower case."""
    n, docs = len(data), len(offsets) - 1
    # One blank before each document keeps neighbours apart.
    padded = np.full(n + docs + 2, 0x20, np.uint32)
    place = np.arange(n) + np.repeat(np.arange(1, docs + 1), np.diff(offsets))
    padded[place] = _FOLDED[data]
    inside = padded != 0x20
    at = np.flatnonzero(inside)
    code = (padded[at - 1] << np.uint32(16)) | (padded[at] << np.uint32(8)) | padded[at + 1]
    bucket = (code * np.uint32(2654435761)) >> np.uint32(16)
    starts = np.flatnonzero(~inside[at - 1])
    first = offsets[:-1] + np.arange(docs)  # the blank before each document
    return bucket.astype(np.int64), starts, np.searchsorted(at[starts], np.append(first, len(padded)))


def _lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pc.utf8_lower(batch.column(at)))


@dataclass
class Profiles:
    languages: list[str]
    log_p: np.ndarray  # languages x buckets


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Count trigrams of ``labelled`` (``text``, ``lang``) per language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for rows, data, offsets in pieces(_lower(batches)):
            bucket, starts, words = trigrams(data, offsets)
            ends = np.append(starts, len(bucket))[words]
            languages = np.array(rows.column(1).to_pylist(), object)
            of = np.repeat(np.arange(rows.num_rows), np.diff(ends))
            for language in set(languages):
                mine = (languages == language)[of]
                found = np.bincount(bucket[mine], minlength=GRAM_BUCKETS)
                counts[language] = counts.get(language, 0) + found
        for language, found in counts.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(found[seen])], names=["lang", "bucket", "n"])

    known = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = known.mapInArrow(run, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.limit(MAX_LANGUAGES * GRAM_BUCKETS + 1).toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; at most {MAX_LANGUAGES} can be learned")
    n = np.zeros((len(languages), GRAM_BUCKETS))
    if languages:
        row = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
        n[row, table["bucket"].to_numpy()] = table["n"].to_numpy()
    log_p = np.log((n + 0.1) / (n.sum(axis=1, keepdims=True) + 0.1 * GRAM_BUCKETS))
    return Profiles(languages, log_p.astype(np.float32))


def _mixture(likely: np.ndarray, words: np.ndarray, share: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """EM for documents with at least one word each: their shares and log likelihoods
    (up to a constant of the document). ``likely`` is languages x words."""
    counts = np.diff(words)
    for _ in range(steps):
        part = np.repeat(share, counts, axis=1) * likely
        part /= part.sum(axis=0)
        share = np.add.reduceat(part, words[:-1], axis=1) / counts
    total = (np.repeat(share, counts, axis=1) * likely).sum(axis=0)
    return share, np.add.reduceat(np.log(total), words[:-1])


def _some(likely: np.ndarray, words: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of the documents numbered ``docs``."""
    counts = np.diff(words)[docs]
    upto = np.concatenate([[0], np.cumsum(counts)])
    return likely[:, np.repeat(words[docs] - upto[:-1], counts) + np.arange(upto[-1])], upto


def infer_shares(likely: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Language shares of each document over its chosen set of languages."""
    languages, docs = len(likely), len(words) - 1
    share, fit = _mixture(likely, words, np.full((languages, docs), 1 / languages, np.float32), EM_STEPS)
    going = np.arange(docs)
    while len(going):
        now = share[:, going]
        going = going[(now > 0).sum(axis=0) > 1]
        if not len(going):
            break
        now = share[:, going]
        least = np.where(now > 0, now, np.inf).argmin(axis=0)
        # Shares too small for a single word go together with the least one.
        counts = np.diff(words)[going]
        less = np.where(now * counts < 0.5, 0, now)
        less[least, np.arange(len(going))] = 0
        empty = less.sum(axis=0) == 0
        less[now.argmax(axis=0)[empty], np.flatnonzero(empty)] = 1
        less /= less.sum(axis=0)
        dropped = (now > 0).sum(axis=0) - (less > 0).sum(axis=0)
        mine, upto = _some(likely, words, going)
        less, less_fit = _mixture(mine, upto, less.astype(np.float32), EM_STEPS // 2)
        better = less_fit + 0.5 * dropped * np.log(np.maximum(counts, 2)) >= fit[going]
        going = going[better]
        share[:, going], fit[going] = less[:, better], less_fit[better]
    return share


def has_letter(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)


LANGUAGE_SCHEMA = "doc_id long, lang_pred string, score double, shares map<string,double>"


def _predictor(spark: SparkSession, profiles: Profiles) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    shared = spark.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for rows, data, offsets in pieces(_lower(batches)):
            share = np.zeros((len(known.languages), rows.num_rows))
            bucket, starts, words = trigrams(data, offsets)
            full = np.flatnonzero(has_letter(rows.column(1)) & (np.diff(words) > 0))
            if len(full) and known.languages:
                fit = np.stack([np.add.reduceat(p[bucket], starts) for p in known.log_p])
                likely = np.exp(np.maximum(fit - fit.max(axis=0), -60))
                share[:, full] = infer_shares(*_some(likely, words, full))
            best = share.argmax(axis=0) if known.languages else np.zeros(rows.num_rows, int)
            score = share.max(axis=0, initial=0)
            names = [known.languages[b] if s > 0 else UNDETERMINED for b, s in zip(best, score)]
            doc, language = np.nonzero(share.T > 0)
            maps = pa.MapArray.from_arrays(
                pa.array(np.searchsorted(doc, np.arange(rows.num_rows + 1)).astype(np.int32)),
                pa.array([known.languages[k] for k in language], pa.string()),
                pa.array(share[language, doc], pa.float64()),
            )
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0), pa.float64()), maps], names=["doc_id", "lang_pred", "score", "shares"])

    return run


def language_column(spark: SparkSession, profiles: Profiles, text: str = "text") -> Column:
    """The prediction for a text column: a struct of ``lang_pred``, ``score`` and ``shares``."""
    return text_column(_predictor(spark, profiles), LANGUAGE_SCHEMA, text)


def identify_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``lang_pred``, ``score`` and ``shares``, the share of each language of the chosen
    set, for each row of ``docs`` (``doc_id``, ``text``)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_predictor(docs.sparkSession, profiles), LANGUAGE_SCHEMA)

"""Toxic passages: maximum-scoring segments of token log-odds.

Each word gets the log-odds of standing in a toxic rather than a clean text.
They are learned from labelled documents with Dirichlet priors in a chain: a
word's prior is what is known of its first six letters, theirs that of the first
five, and so on up to the share of toxic documents, so a new form of a known
stem is scored like the stem.  A linear scan finds every maximal passage that
scores above zero.  How high the best passage of a clean text gets by chance
grows with the text's length; an extreme-value distribution fitted to clean
documents turns passage scores into significance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm.documents import is_held_out, labelled_sample, scratch, table
from tessera.llm.text_arrays import SpanKeys, code_points, lower_letters, mix, runs, text_slices

#: Lengths of the word beginnings in the chain of priors.
STEMS = (4, 5, 6)
#: Documents that a prior counts for.
PRIOR_WEIGHT = 2.0
#: Standard deviations by which an uncertain share of toxic documents is lowered.
CAUTION = 3.0
#: Least number of documents that a word or stem must occur in to be scored by itself.
LEAST_DOCUMENTS = 2
#: Weight of a text that has no copies; whole numbers add up to the same in any order.
ONE = 1_000_000
#: Orders in which the least word triples of two texts must agree for them to count as copies.
SKETCHES = 3
#: What a word without a score of its own costs a passage.
GAP = 0.05
#: Least score of a word that counts by itself.  Plain words of a language or topic that is toxic more often lean up to so far,
#: and long clean texts would add them up.
LEAST_SCORE = 1.0
#: A text scores 0.7 if its best passage is this likely in a clean text.
SIGNIFICANCE = 0.002
TOXIC_FROM = 0.7
#: Words of this many buckets tell quickly which tokens need a look-up.
BUCKETS = 1 << 20


def _tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Each word's text, start and end in its text, and its keys: the word's, then those of its STEMS (0 if shorter)."""
    points, owner = code_points(texts)
    letters = lower_letters()[points]
    starts, ends = runs(letters > 0)
    keys = SpanKeys(mix(letters))
    own = keys(starts, ends)
    chain = [own ^ np.uint64(0x5555555555555555)]
    for size in STEMS:
        long = ends - starts >= size
        key = np.zeros(len(starts), np.uint64)
        key[long] = keys(starts[long], starts[long] + size)
        chain.append(key)
    first = np.searchsorted(owner, np.arange(len(texts)))
    return owner[starts], starts - first[owner[starts]], ends - first[owner[starts]], own, chain


def _count_features(labelled: DataFrame) -> DataFrame:
    """For each word and stem: its parent in the chain of priors and the weights of its toxic and clean documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = []
        texts_of = lambda: (known.extend(zip(b.column("toxic").to_pylist(), b.column("weight").to_pylist())) or b.column("text") for b in batches)
        for texts in text_slices(texts_of()):
            toxic, weight = np.array(known[:len(texts)], dtype=np.int64).T
            del known[:len(texts)]
            owner, _, _, _, (word, *stems) = _tokens(texts)
            owner = owner.astype(np.uint64)  # as the keys: other types would meet as floats
            parent, found = np.zeros(len(word), np.uint64), []
            for key in stems:
                some = key > 0
                found.append(np.stack([key[some], parent[some], owner[some]]))
                parent = np.where(some, key, parent)
            found.append(np.stack([word, parent, owner]))
            key, parent, owner = np.concatenate(found, axis=1)
            order = np.lexsort((owner, key))
            key, parent, owner = key[order], parent[order], owner[order]
            new = np.ones(len(key), dtype=bool)
            new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
            key, parent, owner = key[new], parent[new], owner[new].astype(np.int64)
            at = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
            total, hits = (np.add.reduceat(w[owner], at) if len(key) else w[:0] for w in (weight, weight * toxic))
            yield pa.RecordBatch.from_pydict({
                "feature": key[at].view(np.int64), "parent": parent[at].view(np.int64), "toxic": hits, "clean": total - hits})

    return (labelled.select("text", "toxic", "weight").mapInArrow(count, "feature long, parent long, toxic long, clean long")
            .groupBy("feature").agg(F.min("parent").alias("parent"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where(F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS * ONE))


@dataclass(frozen=True)
class ToxicityModel:
    """Scored words and stems in order of their keys, and the extreme-value fit (``rate``, ``scale``)."""

    keys: np.ndarray
    scores: np.ndarray
    gate: np.ndarray
    rate: float = 1.0
    scale: float = 1.0

    def token_scores(self, own_chain: list[np.ndarray]) -> np.ndarray:
        word, *stems = own_chain
        scores = np.full(len(word), -GAP)
        first = np.where(stems[0] > 0, stems[0], word)
        look = np.flatnonzero(self.gate[(first % np.uint64(BUCKETS)).astype(np.int64)])
        if len(self.keys):
            for key in (*stems, word):  # the longest known part counts
                at = np.searchsorted(self.keys, key[look]).clip(0, len(self.keys) - 1)
                known = self.keys[at] == key[look]
                scores[look[known]] = self.scores[at[known]]
        return scores

    def significance(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How likely a clean text of so many words has a passage that scores so high."""
        return -np.expm1(-self.scale * words * np.exp(-self.rate * best))


def _log_odds(labelled: DataFrame) -> ToxicityModel:
    counts = _count_features(labelled).toArrow()
    key, parent = (counts.column(c).to_numpy().view(np.uint64) for c in ("feature", "parent"))
    toxic, clean = (counts.column(c).to_numpy() / ONE for c in ("toxic", "clean"))
    order = np.argsort(key)
    key, parent, toxic, clean = key[order], parent[order], toxic[order], clean[order]
    n_toxic, n_all = (n or 0 for n in labelled.agg(F.sum(F.col("toxic") * F.col("weight")), F.sum("weight")).first())
    base = (n_toxic / ONE + 0.5) / (n_all / ONE + 1)
    at = np.searchsorted(key, parent).clip(0, max(0, len(key) - 1))
    has_parent = key[at] == parent if len(key) else np.zeros(0, bool)
    share = np.full(len(key), base)
    for _ in range(len(STEMS) + 1):  # each pass settles one more link of the chain
        prior = np.where(has_parent, share[at], base) if len(key) else share
        share = (toxic + PRIOR_WEIGHT * prior) / (toxic + clean + PRIOR_WEIGHT)
    # What few documents say counts less: the score is that of the share's lower bound.
    spread = np.sqrt(share * (1 - share) / (toxic + clean + PRIOR_WEIGHT + 1))
    share = np.maximum(share - CAUTION * spread, base * math.exp(-GAP))
    scores = np.log(share / (1 - share)) - math.log(base / (1 - base)) - GAP
    # Where neither a part nor anything it begins or is begun by speaks for toxicity, the usual gap will do.
    useful = scores > LEAST_SCORE
    for _ in STEMS:
        useful |= has_parent & useful[at] if len(key) else useful
    gate = np.zeros(BUCKETS, dtype=bool)
    root = np.arange(len(key))
    for _ in range(len(STEMS)):
        root = np.where(has_parent[root], at[root], root)
    gate[(key[root[useful]] % np.uint64(BUCKETS)).astype(np.int64)] = True
    return ToxicityModel(key[useful], np.where(scores[useful] > LEAST_SCORE, scores[useful], -GAP), gate)


def passages(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal passages that score above zero: score, first token, end (exclusive).

    One pass from left to right; only tokens that score above zero can begin or
    end a passage, so the others only count by their sums.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[float, float, int, int, int]] = []  # total before and after, first token, end, last one with a lesser total before
    for i in np.flatnonzero(scores > 0).tolist():
        left, right, start, at = float(totals[i]), float(totals[i + 1]), i, len(found) - 1
        while True:
            while at >= 0 and found[at][0] >= left:
                at = found[at][4]
            if at < 0 or found[at][1] >= right:
                found.append((left, right, start, i + 1, at))
                break
            left, _, start, _, before = found[at]
            del found[at:]
            at = before
    return [(right - left, start, end) for left, right, start, end, _ in found]


def find_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``: words, best passage score, significance, score from 0 to 1, and the significant passages.

    Passages have start, end (code points, exclusive) and score, and stand in
    order.  A null or empty text has none and scores 0.  A column of this name
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most what a bounded sample holds
    kind = "struct<words:long,best:double,significance:double,score:double,passages:array<struct<start:long,end:long,score:double>>>"

    @F.arrow_udf(kind)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in text_slices(batches):
            owner, start, end, _, chain = _tokens(texts)
            scores, best, spans = model.token_scores(chain), np.zeros(len(texts)), [[] for _ in texts]
            edges = np.searchsorted(owner, np.arange(len(texts) + 1))
            words = np.diff(edges)
            for k in np.unique(owner[scores > 0]).tolist():
                a, b = edges[k], edges[k + 1]
                found = passages(scores[a:b])
                best[k] = max(s for s, _, _ in found)
                spans[k] = [(int(start[a + i]), int(end[a + j - 1]), s) for s, i, j in found]
            chance = model.significance(best, np.maximum(words, 1))
            limit = SIGNIFICANCE * TOXIC_FROM / (1 - TOXIC_FROM)
            score = np.where(best > 0, limit / (limit + chance), 0.0)
            significant = [[{"start": i, "end": j, "score": s} for s, i, j in own if model.significance(np.array(s), n) <= SIGNIFICANCE]
                           if least <= SIGNIFICANCE else [] for own, n, least in zip(spans, words.tolist(), chance.tolist())]
            yield pa.StructArray.from_arrays(
                [pa.array(words), pa.array(best), pa.array(chance), pa.array(score),
                 pa.array(significant, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))],
                ["words", "best", "significance", "score", "passages"])

    return docs.withColumn("toxicity", scan("text"))


def _extreme_values(best: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Rate at which clean documents' passage scores thin out, and chance passages for each word.

    Chance sums of log-odds thin out at a rate of 1 or more.  A lower measured
    rate comes from few documents with odd words and isn't believed.
    """
    hits = best[best > 0]
    return max(1.0, float((len(hits) + 1) / (hits.sum() + 1))), float((len(hits) + 1) / (np.maximum(words, 1).sum() + 1))


@F.arrow_udf(LongType())
def _sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """One key from the least word triples in several orders; copies and most near copies of a text share it."""
    for texts in text_slices(batches):
        sketch = np.zeros(len(texts), np.uint64)
        owner, _, _, words, _ = _tokens(texts)
        padded = np.concatenate([words, np.zeros(2, np.uint64)])
        with np.errstate(over="ignore"):
            triples = mix(padded[:-2] + np.uint64(3) * padded[1:-1] + np.uint64(5) * padded[2:])
        inside = np.concatenate([owner[2:] == owner[:-2], [False, False]])[:len(owner)]
        present, first = np.unique(owner, return_index=True)
        for turn in range(SKETCHES if len(present) else 0):
            order = mix(triples + np.uint64(turn)) >> np.uint64(1)
            order[~inside] |= np.uint64(1 << 63)  # of a text's last two words, which only count in texts so short
            sketch[present] = mix(sketch[present] ^ np.minimum.reduceat(order, first))
        yield pa.array(sketch.view(np.int64))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1); rows with a null label teach nothing.

    Copies share the weight of one text, or all words of a text that was copied
    often would seem as toxic as its worst.  Chance scores come from clean documents
    of one half, scored by what the other half teaches.  The driver holds 32 bytes
    for each word or stem that ``LEAST_DOCUMENTS`` have, so the labelled texts should
    be a bounded sample.
    """
    store = scratch(labelled.sparkSession, "toxicity")
    labelled = store.save(labelled.where(F.col("toxic").isNotNull()).select("doc_id", "text", "toxic", _sketch("text").alias("sketch")), "labelled")
    alike = labelled.groupBy("sketch").agg(F.greatest(F.lit(1), F.lit(ONE) / F.count("*")).cast("long").alias("weight"))
    labelled = labelled.join(F.broadcast(alike), "sketch")  # a row for each labelled text at most
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 0
    clean = find_passages(labelled.where(~half & (F.col("toxic") == 0)), _log_odds(labelled.where(half)))
    seen = clean.select("toxicity.best", "toxicity.words").toArrow()  # two numbers for each row of a bounded sample
    rate, scale = _extreme_values(seen.column("best").to_numpy(), seen.column("words").to_numpy())
    model = _log_odds(labelled)
    return ToxicityModel(model.keys, model.scores, model.gate, rate, scale)


def labelled_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A bounded sample of the documents with a toxicity label that aren't held out."""
    labels = table(spark, data_dir, "labels").where(~is_held_out("doc_id") & F.col("toxic").isNotNull())
    sample = F.broadcast(labelled_sample(labels).select("doc_id", "toxic"))  # about TRAINING_ROWS at most, without texts
    return docs.select("doc_id", "text").join(sample, "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labelled documents that aren't held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = find_passages(docs, fit_toxicity(labelled_documents(spark, docs, data_dir)))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"))

"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A letter trigram is the
product of its letters' vectors, each rotated by its place (binding), a text is
the sum of its trigrams (bundling), and a language's prototype is the sum of its
labelled texts, each at length one.  A text gets the language whose prototype
has the greatest cosine with it.

Only letters count, in either case; whatever stands between words counts as one
word edge.  Upper and lower case are the same letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import is_held_out, labelled_sample, table
from tessera.llm.text_arrays import CODE_POINTS, code_points, lower_letters, mix, slices, text_slices

#: What a text without a letter, or one read without any prototype, is said to be in.
UNDETERMINED = "und"
SYMBOLS = 128
WIDTH = 1024
#: Columns of the trigram count matrix that are multiplied at once.
TILE = 8192
#: Prototypes are summed as whole numbers of this fraction, so that the order of rows can't matter.
UNIT = 1e-6


@cache
def _symbols() -> np.ndarray:
    """For each code point its symbol: 0 for no letter, 1 to 26 for a to z, other letters spread over the rest."""
    letters = lower_letters()
    latin = (letters >= ord("a")) & (letters <= ord("z"))
    other = (letters > 0) & ~latin
    table = np.zeros(CODE_POINTS, dtype=np.int32)
    table[latin] = letters[latin] - (ord("a") - 1)
    table[other] = 27 + (mix(letters[other]) % np.uint64(SYMBOLS - 27)).astype(np.int32)
    return table


@cache
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(2009).choice(np.array([-1, 1], dtype=np.int8), (SYMBOLS, WIDTH))


def text_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bundled trigram vectors of the texts, zeros for a text without a letter, and their numbers of different trigrams."""
    points, owner = code_points(texts)
    symbol = _symbols()[points]
    middle = symbol[1:-1] > 0
    grams = ((symbol[:-2] * SYMBOLS + symbol[1:-1]) * SYMBOLS + symbol[2:])[middle]
    owner = owner[1:-1][middle]
    if len(points) > 1 and symbol[0] > 0:  # the first letter of all has no place before it
        grams = np.append(grams, symbol[0] * SYMBOLS + symbol[1])
        owner = np.append(owner, 0)
    seen = np.zeros(SYMBOLS ** 3, dtype=bool)
    seen[grams] = True
    distinct = np.flatnonzero(seen)
    column = np.zeros(SYMBOLS ** 3, dtype=np.int32)
    column[distinct] = np.arange(len(distinct))
    column = column[grams]
    first, second, third = (np.roll(_letter_vectors(), places, axis=1) for places in (2, 1, 0))
    vectors, different = np.zeros((len(texts), WIDTH), dtype=np.float32), np.zeros(len(texts), dtype=np.int64)
    for start in range(0, len(distinct), TILE):
        tile = distinct[start:start + TILE]
        inside = (column >= start) & (column < start + TILE) if len(distinct) > TILE else slice(None)
        counts = np.bincount(owner[inside] * len(tile) + column[inside] - start, minlength=len(texts) * len(tile)).reshape(len(texts), len(tile))
        bound = first[tile // SYMBOLS ** 2] * second[tile // SYMBOLS % SYMBOLS] * third[tile % SYMBOLS]
        vectors += counts.astype(np.float32) @ bound.astype(np.float32)
        different += np.count_nonzero(counts, axis=1)
    return vectors, different


def _unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)


@dataclass(frozen=True)
class Profiles:
    """Languages and their prototypes, a row each at length one."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_profiles(labelled: DataFrame) -> Profiles:
    """Prototypes from rows of ``text`` and ``lang``; rows where either is null teach nothing."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), dtype=object)
            for part in slices([len(t) for t in texts]):
                vectors = np.rint(_unit(text_vectors(texts[part])[0]) / UNIT).astype(np.int64)
                for lang in set(langs[part]):
                    sums[lang] = sums.get(lang, 0) + vectors[langs[part] == lang].sum(axis=0)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * WIDTH, "place": np.arange(WIDTH, dtype=np.int32), "value": total})

    rows = (labelled.select("text", "lang").dropna().mapInArrow(bundle, "lang string, place int, value long")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect())  # one vector for each language
    languages = tuple(sorted({r.lang for r in rows}))
    sums = np.zeros((len(languages), WIDTH), dtype=np.float64)
    for r in rows:
        sums[languages.index(r.lang), r.place] = r.value
    return Profiles(languages, _unit(sums).astype(np.float32))


def identify_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (the cosine, 0 at least) and ``lang_trigrams`` to each row by its whole ``text``.

    ``lang_trigrams`` is how many different trigrams the score rests on.  A null
    text, one without a letter, and any text when there are no prototypes get
    ``und`` and zeros.  Ties go to the first language by name.  Columns of
    these three names are replaced.
    """

    @F.arrow_udf("struct<lang:string,score:double,trigrams:long>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*profiles.languages, UNDETERMINED], dtype=object)
        for texts in text_slices(batches):
            best, score, different = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
            if profiles.languages:
                vectors, different = text_vectors(texts)
                cosines = _unit(vectors) @ profiles.prototypes.T
                known = vectors.any(axis=1)
                best[known], score[known] = cosines.argmax(axis=1)[known], cosines.max(axis=1).clip(0, 1)[known]
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(different)], ["lang", "score", "trigrams"])

    return (docs.withColumn("lang_pred", predict("text"))
            .withColumns({"lang_score": F.col("lang_pred.score"), "lang_trigrams": F.col("lang_pred.trigrams"), "lang_pred": F.col("lang_pred.lang")}))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that aren't held out."""
    docs = table(spark, data_dir, "documents")
    profiles = fit_profiles(labelled_sample(docs.where(~is_held_out("doc_id") & F.col("lang").isNotNull())))
    return identify_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))

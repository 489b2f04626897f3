"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and all but the last
return the same columns: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
and whatever else came in, under any name and with its own values.  A null or empty text is in no language and goes in
the first stage.  Empty tables pass through.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import is_held_out, labelled_sample, scratch, table
from tessera.llm.language import UNDETERMINED, WIDTH, fit_profiles, identify_language
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.secrets import find_secrets, redact
from tessera.llm.toxicity import TOXIC_FROM, find_passages, fit_toxicity, labelled_documents

#: A random vector's cosine with a prototype stays below this nearly always.
NO_LANGUAGE_BELOW = 2.5 / math.sqrt(WIDTH)
#: What a sequence has room for besides its tokens: documents, and the sum of their squared lengths.
DOCUMENTS, ATTENTION = 64, 4_000_000
#: With fewer different trigrams a text in a known language can be as far from its prototype as random letters are.
JUDGED_FROM_TRIGRAMS = 30


def apart(docs: DataFrame) -> DataFrame:
    """The key and text of each row beside all its columns, which operators that add columns then can't replace."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are no closer to any learned language than random letters are.

    Documents with letters that are too short to tell stay.
    """
    profiles = fit_profiles(labelled_sample(docs.where(~is_held_out("doc_id") & F.col("lang").isNotNull())))
    found = identify_language(apart(docs), profiles)
    least = F.when(F.col("lang_trigrams") >= JUDGED_FROM_TRIGRAMS, NO_LANGUAGE_BELOW).otherwise(0.0)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= least)).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a passage that clean documents hardly ever have."""
    scored = find_passages(apart(docs), fit_toxicity(labelled_documents(spark, docs, data_dir)))
    return scored.where(F.col("toxicity.score") < TOXIC_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of least id of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay."""
    clean = find_secrets(apart(docs)).select("row.*", redact(F.col("text"), F.col("secrets")).alias("_redacted"))
    return clean.withColumns({"text": F.col("_redacted"), "n_chars": F.length("_redacted").cast(docs.schema["n_chars"].dataType)}).drop("_redacted")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2048 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", documents=DOCUMENTS, attention=ATTENTION)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next reads it."""
    store = scratch(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store.save(stage(spark, docs, data_dir), name)
    return docs

"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, base)``: the documents its predecessor kept, and the
folder with the other tables.  All but the last return documents with unchanged
columns.  ``run`` writes each stage's result in the shared work folder, where the next
one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm import decontamination, language, packing, simhash, toxicity
from seriesflow.llm.common import stored, unused_name
from seriesflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that a lexicon learned from the labelled ones doesn't find toxic; null and empty texts stay."""
    labels = read_table(spark, base, "labels").select("doc_id", "toxic")
    lexicon = toxicity.fit_lexicon(docs.select("doc_id", "text").join(labels, "doc_id"))
    score = unused_name(docs, "_toxicity")
    return toxicity.score_toxicity(docs, lexicon, score_col=score).where(F.col(score) < 0.7).drop(score)


def drop_unidentified(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in a known language; those go that are null, have no letter or share nothing with any language's profile."""
    lang, score, distance = (unused_name(docs, name) for name in ("_lang", "_score", "_distance"))
    named = language.identify_language(docs, language.fit_profiles(docs), lang_col=lang, score_col=score, distance_col=distance)
    return named.where((F.col(lang) != language.UNKNOWN) & (F.col(distance) < 1)).drop(lang, score, distance)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group whose fingerprints are within four bits of each other."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that don't repeat ten consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, base, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The place of every document in training sequences of 2048 ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"stage-{name}")
    return docs

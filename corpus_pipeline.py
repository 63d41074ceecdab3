"""Cleaning and packing a corpus for language-model training, stage by stage.

Every stage reads what the one before kept.  All but the last return the columns of
``documents``; each result is written as Parquet under the shared checkpoint folder, so a
lost executor never costs more than the stage at hand.

A row is known by the file that holds it and its place there, since ids may be missing or
shared by different texts.  So no stage copies its texts to number them, and decisions come
back as the short list of rows to drop, which leaves the texts where they are as long as Spark
can send that list to every task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import documents, written
from basketry.llm.contamination import contamination, with_verdict
from basketry.llm.language import UNKNOWN, identify
from basketry.llm.packing import packed
from basketry.llm.personal_data import redacted
from basketry.llm.simhash import near_duplicates
from basketry.sources.tables import read_table


def _place(docs: DataFrame) -> tuple[Column, Column]:
    """The file that holds a row, and the row's number there."""
    told = docs.metadataColumn("_metadata")
    return told["file_path"], told["row_index"]


def _stored(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows as they lie in files; a table that comes from none is written first."""
    try:
        docs.select(*_place(docs))
        return docs
    except AnalysisException:
        return written(spark, docs, "stored-documents")


def _by_place(docs: DataFrame) -> DataFrame:
    """Each text under a key of its row; keys go by the document's id, rows without one last."""
    file, row = _place(docs)
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", file.alias("file"), row.alias("row"))
    return docs.select(key.alias("doc_id"), "text")


def _without(spark: SparkSession, docs: DataFrame, judged: DataFrame, label: str) -> DataFrame:
    """The rows of ``docs`` that ``judged``, by the keys of :func:`_by_place`, does not name."""
    dropped = written(spark, judged.select("doc_id.file", "doc_id.row"), label)
    file, row = _place(docs)
    return docs.join(dropped, (file == dropped["file"]) & (row == dropped["row"]), "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without words of any language."""
    docs = _stored(spark, docs)
    return _without(spark, docs, identify(spark, _by_place(docs), docs).where(F.col("lang_pred") == UNKNOWN), "no-language")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, one without an id only where none has any."""
    docs = _stored(spark, docs)
    return _without(spark, docs, near_duplicates(spark, _by_place(docs)).where("doc_id <> component_id"), "repeated-documents")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark passages contaminate."""
    docs = _stored(spark, docs)
    found = with_verdict(contamination(spark, _by_place(docs), read_table(spark, sf_dir, "benchmark")))
    return _without(spark, docs, found.where("contaminated"), "contaminated")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts, and bring their lengths up to date."""
    cleaned = redacted(spark, docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.coalesce(F.char_length("text").cast(kind), F.col("n_chars")))
    return cleaned


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packed(spark, docs)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table: where each piece of each kept document lies in the training sequences."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

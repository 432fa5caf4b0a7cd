"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it
kept; `run` writes every result to the shared folder before the next stage reads it.

`docs` has doc_id, text and lang; other columns stay as they are until packing. A doc_id names one
document: rows that repeat it are judged by their own texts in the first two stages and stay or
go together among near duplicates. Texts are read whole, however long. Without rows, every stage
returns none.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.languages import UNDETERMINED, has_letters, identify_language, train_language_model
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.packing import pack_pieces, token_pieces, tokenizer_file
from touchline.llm.quality import quality_score, train_quality_model
from touchline.llm.workers import written
from touchline.sources.tables import table_path


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: texts without letters, and those between two languages.

    Languages are learned from the documents that state theirs. Where none does, nothing can be
    told apart, and all texts with a letter stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(has_letters(F.col("text")))
    found = identify_language(F.col("text"), model)
    return docs.where((found["lang"] != UNDETERMINED) & ~found["ambiguous"])


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the table `labels`, finds more likely bad than good.

    Without labels of both kinds, the model has nothing to go by and all documents stay.
    """
    model = train_quality_model(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.where(quality_score(F.col("text"), model) >= 0.5) if model.weights.any() else docs


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near duplicates."""
    surplus = near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces, with the token ids, in sequences of 1024 tokens."""
    return pack_pieces(token_pieces(docs, tokenizer_file(), with_ids=True))


STAGES = [
    ("language", in_known_language),
    ("quality", of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table `documents`; returns the packed pieces."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs

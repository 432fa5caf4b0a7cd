"""The operators of this subpackage applied to a folder of tables.

Every function takes (spark, tables_dir) and reads whole tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.fingerprints import compare_with_edits
from touchline.llm.hard_negatives import hard_negatives
from touchline.llm.languages import identify_language, train_language_model
from touchline.llm.licenses import scan_licenses
from touchline.llm.main_text import extract_main_text
from touchline.llm.mixing import train_mixing_model
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.neighbours import nearest_neighbours
from touchline.llm.packing import pack_pieces, token_pieces, tokenizer_file
from touchline.llm.pieces import encode_pieces, piece_model_file
from touchline.llm.quality import quality_score, train_quality_model
from touchline.llm.scoring import score_documents
from touchline.llm.vector_codes import compress_vectors
from touchline.llm.warc import read_archives, write_pages
from touchline.llm.workers import ship_package
from touchline.sinks.storage import new_folder
from touchline.sources.tables import table_path


def fold(parts: int, of: str = "doc_id") -> Column:
    """A fixed split of the rows: crc32 of the identifier's decimal text, modulo `parts`."""
    return F.crc32(F.col(of).cast("string")) % parts


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from `labels` outside the held-out third."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = train_quality_model(documents, labels.where(fold(3) != 1))
    scored = documents.select("doc_id", (fold(3) == 1).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from `lang` outside the held-out quarter."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    model = train_language_model(documents.where(fold(4) != 2))
    found = documents.select("doc_id", (fold(4) == 2).alias("held_out"), identify_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices of every document."""
    ship_package(spark)
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return documents.select("doc_id", scan_licenses(F.col("text")).alias("found")).select("doc_id", "found.*")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, with those of an edited text and of the next document to compare."""
    return compare_with_edits(spark.read.parquet(table_path(tables_dir, "documents")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, Jaccard similarity of at least 0.9."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), words=3, percent=90)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document tokenized and packed into sequences of at most 1024 tokens."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_pieces(token_pieces(documents, tokenizer_file()))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document, learned outside the held-out seventh."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    model = train_mixing_model(documents.where(fold(7) != 2))
    scored = score_documents(documents, fold(7) != 2, model)
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives in the shared folder and read back from them."""
    folder = new_folder(spark, "archives")
    write_pages(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    page = [F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("bigint") for column in ("record_id", "refers_to")]
    records = read_archives(spark, folder).where("record_type <> 'gap'")
    return records.select(page[0].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page[1].alias("refers_to"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_neighbours(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 20 == 0)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded into SentencePiece ids and decoded again."""
    return encode_pieces(spark.read.parquet(table_path(tables_dir, "documents")), piece_model_file())


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector and each of its positives.

    Every seventh vector counts as the next label, so that some labels disagree with the vectors.
    """
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as four bytes, with what the compression loses."""
    return compress_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    ship_package(spark)
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("found")).select("page_id", "url", "found.*")

"""Predefined queries over the corpus operators, each taking a SparkSession and a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.llm import quality, toxicity
from bounceback.llm.decontamination import find_overlaps
from bounceback.llm.extraction import BlockLabeller
from bounceback.llm.jaccard import JaccardJoin
from bounceback.llm.language import LanguageModel
from bounceback.llm.learning import is_held_out
from bounceback.llm.neighbours import GraphIndex
from bounceback.llm.packing import pack_pieces
from bounceback.llm.tokens import tokenize_into_pieces
from bounceback.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from bounceback.sources.sizing import repartition_for_parallelism
from bounceback.sources.tables import read_all_columns

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILENAME = "word_bpe_49k.json"

QUERY_ID_MODULUS = 20
NUM_NEIGHBOURS = 20

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    pages_df = read_all_columns(spark, data_dir, "pages")
    main_text = BlockLabeller.fit(pages_df).main_text()
    texts_df = repartition_for_parallelism(pages_df).select(
        "page_id", "url", main_text.alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on rows that are not ``held_out``."""
    documents_df = _documents(spark, data_dir)
    held_out = is_held_out("doc_id")
    prediction = LanguageModel.fit(documents_df.where(~held_out)).identify()
    return documents_df.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction.lang.alias("lang_pred"),
        prediction.score.alias("score"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is a multiple of 20."""
    embeddings_df = read_all_columns(spark, data_dir, "embeddings")
    queries_df = embeddings_df.where(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return GraphIndex.build(embeddings_df).search(queries_df, NUM_NEIGHBOURS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, without its token ids."""
    return pack_pieces(
        training_pieces(_documents(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def training_pieces(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, adding checksum ``ids_crc32``.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    pieces_df = tokenize_into_pieces(
        documents_df, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a digest of the matched item ids."""
    overlaps_df = find_overlaps(
        _documents(spark, data_dir), read_all_columns(spark, data_dir, "benchmark")
    )
    item_ids = F.array_compact(F.col("matches.item_id").cast("array<string>"))
    distinct_item_ids = F.array_sort(F.array_distinct(item_ids))
    return overlaps_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(distinct_item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(distinct_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised model and add a ``keep`` flag."""
    documents_df = _documents(spark, data_dir)
    scored_df = documents_df.select(
        "doc_id", quality.QualityModel.fit(documents_df).score().alias("score")
    )
    return scored_df.withColumn("keep", F.col("score") >= quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels that are not ``held_out``."""
    documents_df = _documents(spark, data_dir)
    held_out = is_held_out("doc_id")
    train_labels_df = read_all_columns(spark, data_dir, "labels").where(~held_out)
    score = toxicity.ToxicityModel.fit(documents_df, train_labels_df).score()
    scored_df = documents_df.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    return classify_urls(read_all_columns(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its connected component of exact and near duplicates."""
    return JaccardJoin.of(_documents(spark, data_dir)).components()


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_all_columns(spark, data_dir, "documents"))

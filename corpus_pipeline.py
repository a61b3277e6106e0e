"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. All but
the last return documents with their input columns unchanged, regardless of column names.

Texts are never truncated, and empty input yields empty output. Only the language stage drops null
or empty texts; packing encodes them as a single end token. Rows with a null id or language get no
special treatment. Duplicate rows pass or fail each filter together, except that near-duplicate
removal keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession

from bounceback.llm.decontamination import decontaminate
from bounceback.llm.jaccard import JaccardJoin
from bounceback.llm.language import LanguageModel
from bounceback.llm.learning import is_held_out
from bounceback.llm.packing import pack_pieces
from bounceback.llm.queries import SEQUENCE_TOKENS, training_pieces
from bounceback.llm.toxicity import ToxicityModel
from bounceback.sources.scratch import materialize
from bounceback.sources.sizing import repartition_for_parallelism
from bounceback.sources.tables import read_all_columns


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the training labels."""
    labels = read_all_columns(spark, sf_dir, "labels").where(~is_held_out("doc_id"))
    return docs.where(ToxicityModel.fit(docs, labels).accepts())


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    return docs.where(LanguageModel.fit(docs.where(~is_held_out("doc_id"))).accepts())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return JaccardJoin.of(docs).without_duplicates()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    return decontaminate(docs, read_all_columns(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece and its position in a training sequence."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared directory."""
    docs = read_all_columns(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_for_parallelism(docs), sf_dir))
    return docs

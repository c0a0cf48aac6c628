"""From raw documents to token ids: the stages of a training corpus, one table after the other.

Every stage is a function (spark, docs, data_dir) -> DataFrame over the documents
that the stage before it kept; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm import bpe, exact_dedup, language_id, mixing, near_dup
from moneytrail.session import scratch_path
from moneytrail.sources.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null or has no letter, and fill in languages that aren't given.

    A low score rejects nothing.  If no document tells its language, none can be
    learned, and all stay without one.
    """
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    model = language_id.fit_language_model(docs)
    found = language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN).select("doc_id", "lang_pred").dropDuplicates(["doc_id"])
    return docs.join(found, "doc_id", "left").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that are equal without white space, keep one."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the first document."""
    return near_dup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin out sources until each has its share of the words."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with its language and a digest of the text that they decode to."""
    encoded = bpe.encode_documents(docs, bpe.vocabulary_path(), ("lang",))
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", n_tokens, "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language ID", keep_languages),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode),
]


#: Whole documents that go to a Python worker at once; Spark and the worker both hold them, for every task.
DOCUMENTS_AT_ONCE = 1000
AT_ONCE_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is written to shared storage and read again."""
    docs = read_table(spark, data_dir, "documents")
    given = spark.conf.get(AT_ONCE_CONF)
    spark.conf.set(AT_ONCE_CONF, str(min(int(given), DOCUMENTS_AT_ONCE) if int(given) > 0 else DOCUMENTS_AT_ONCE))
    try:
        for name, stage in STAGES:
            path = scratch_path(spark, name.replace(" ", "-"))
            stage(spark, docs, data_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(AT_ONCE_CONF, given)
    return docs

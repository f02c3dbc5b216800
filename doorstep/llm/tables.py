"""Read corpus tables and prepare documents for text processing."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.scaling.skew import repartition_small_scan

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return prepare_for_text_processing(read_corpus(spark, corpus_dir, "documents"))


def prepare_for_text_processing(documents: DataFrame) -> DataFrame:
    """Repartition a small document scan across all cores and limit the session's Arrow batch size.

    The JVM and the Python worker each hold a few Arrow batches per task off-heap, so the batch size is set
    to 8 MB instead of Spark's default 64 MB, unless the session already configures it.
    """
    conf = documents.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES, conf.get(_ARROW_BATCH_BYTES, "8m"))
    return repartition_small_scan(documents, "doc_id")

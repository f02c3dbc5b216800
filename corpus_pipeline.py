"""Build a training mix from raw documents: quality and language filtering, deduplication, decontamination, mixing.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages process the full text, pass extra columns through
and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from doorstep.llm.decontamination import drop_contaminated
from doorstep.llm.jobs import MIN_QUALITY
from doorstep.llm.language_id import filter_by_language_fit, train_language_model
from doorstep.llm.mixing import mix_documents
from doorstep.llm.near_duplicates import drop_near_duplicates
from doorstep.llm.quality import quality_score, train_quality_model
from doorstep.llm.tables import prepare_for_text_processing, read_corpus, read_documents
from doorstep.sources.files import new_scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as low quality by a classifier trained on the labelled documents in `sf_dir`.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null text is treated as
    empty. Training requires labels for both classes; otherwise all rows are kept.
    """
    model = train_quality_model(
        read_documents(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    )
    return prepare_for_text_processing(docs).filter(
        quality_score("text", model) >= MIN_QUALITY
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no language learned from the `lang` tags, including null or letterless text.

    Each text is compared with its own language's typical likelihood, so similar or tied tags are harmless.
    Filtering depends only on the text, so null tags are harmless too and duplicate rows are kept or dropped
    together. If there are no tags, all rows are kept.
    """
    docs = prepare_for_text_processing(docs)
    return filter_by_language_fit(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Texts with no words never match other texts, and rows with a null id are kept.
    """
    return drop_near_duplicates(prepare_for_text_processing(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for each id whose text contains at least half of a benchmark item.

    Rows with a null id or text are kept. Items of three or four words must match in full. Shorter items are
    ignored, and their count is reported.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the same document count, upsampling small sources, and assign each row a `position` in the mix.

    A null source counts as a separate source, and duplicate rows are sampled independently. Existing columns
    named `position`, `slot` or `epoch` are overwritten.
    """
    return mix_documents(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("language", filter_by_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet.

    Outputs are written to new subdirectories of `output_dir`, which defaults to a path under `spark.checkpoint.dir`.
    """
    output_dir = output_dir or new_scratch_folder(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        stage_fn(spark, docs, sf_dir).write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.parquet(f"{output_dir}/{stage_name}")
    return docs

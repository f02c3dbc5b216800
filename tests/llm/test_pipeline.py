"""Tests that each pipeline stage removes only the bad documents seeded for that stage."""

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, mutate_text, random_text, table
from tests.support.compare import collect_tuples
from tests.support.rows import frame

DOCUMENTS_SCHEMA = "text string, doc_id long, lang string, source string"


def write_corpus(spark, folder, documents=(), labels=(), benchmark=()) -> str:
    table(spark, DOCUMENTS_SCHEMA, documents).write.parquet(
        f"{folder}/documents.parquet"
    )
    frame(spark, "doc_id long, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    frame(spark, "item_id long, text string", benchmark).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_stages_filter_seeded_and_edge_case_documents(spark, tmp_path):
    benchmark_text = random_text("item", 30)
    texts = {n: random_text(n, 200) for n in range(40)} | {
        n: " | ".join(random_text(n, 200).split()) for n in range(40, 60)
    }
    texts |= {
        60: None,
        61: "",
        62: random_text(62, 200, "αβγδεζηθ"),
        63: texts[1],
        64: mutate_text(texts[2], 0, 2),
    }
    texts |= {
        65: f"{random_text(65, 100)} {benchmark_text}",
        66: random_text(66, 30_000),
        None: random_text(67, 200),
    }
    sources = [None, "web", "web", "books"]
    rows = [
        (text, n, None if n in (5, 62) else "xx", sources[(n or 0) % 4])
        for n, text in texts.items()
    ]
    labels = [(n, int(n < 40)) for n in range(55)] + [(60, 1), (61, 1)]
    folder = write_corpus(
        spark, tmp_path, [*rows, rows[7]], labels, [(1, benchmark_text), (2, None)]
    )

    mixed_df = corpus_pipeline.run(spark, folder, f"{folder}/out")
    stage_dfs = [
        spark.read.parquet(f"{folder}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    clean_ids = [None, *range(40)]
    assert [
        [doc_id for (doc_id,) in collect_tuples(stage_df, "doc_id")]
        for stage_df in stage_dfs
    ] == [
        [*clean_ids[:9], *clean_ids[8:], *range(60, 67)],
        [*clean_ids[:9], *clean_ids[8:], *range(63, 67)],
        [*clean_ids, 65, 66],
        [*clean_ids, 66],
    ]
    assert all(
        stage_df.columns == ["text", "doc_id", "lang", "source", *CONFLICTING_COLUMNS]
        for stage_df in stage_dfs
    )
    assert collect_tuples(mixed_df, "position") == [
        (position,) for position in range(48)
    ]
    assert all(
        texts[n] == text and n in [*clean_ids, 66]
        for n, text in collect_tuples(mixed_df, "doc_id", "text")
    )


def test_empty_tables(spark, tmp_path):
    assert (
        collect_tuples(corpus_pipeline.run(spark, write_corpus(spark, tmp_path))) == []
    )

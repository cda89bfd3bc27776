"""End-to-end tests for the five corpus pipeline stages. The injected insults and addresses are synthetic."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from starloom.sources.scratch import stage
from tests.llm.support import DOCUMENT_SCHEMA, random_words, with_conflicting_columns
from tests.support import collect_multiset, create_df, collect_tuples


def text(seed: int, *extra_words: str) -> str:
    return " ".join([*random_words(seed, 60), *extra_words])


def write_corpus(
    spark,
    corpus_dir,
    docs: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    rows = [
        (doc_id, body, None, [None, "a", "b"][len(body or "") % 3], None)
        for doc_id, body in docs
    ]
    tables = {
        "documents": create_df(spark, rows, DOCUMENT_SCHEMA),
        "labels": create_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_df(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path, monkeypatch):
    clean = [(doc_id, text(doc_id, "x" * doc_id)) for doc_id in range(60)]
    clean += [
        (None, text(70)),
        (1, text(71)),
        (72, None),
        (73, ""),
        (74, " ".join(random_words(74, 20_000))),
    ]
    toxic = [
        (doc_id, text(doc_id, "you", "idiot", "moron")) for doc_id in range(100, 130)
    ]
    duplicates = [
        clean[2],
        (200, clean[3][1].upper()),
        (201, f"{clean[4][1]} reprinted"),
    ]
    contaminated = [(300, text(300, *random_words(999, 60)[20:30]))]
    with_pii = [(400, text(400, "mira@post.example"))]
    redacted = [(400, text(400, "[EMAIL]"))]
    labels = [(doc_id, 0) for doc_id in range(60)] + [
        (doc_id, 1) for doc_id in range(100, 125)
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        clean + toxic + duplicates + contaminated + with_pii,
        labels,
        [(1, text(999))],
    )

    staged_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1],
    )
    mix_df = corpus_pipeline.run(spark, corpus_dir)

    expected = [
        clean + duplicates + contaminated + with_pii,
        clean + contaminated + with_pii,
        clean + with_pii,
        clean + redacted,
    ]
    assert [collect_multiset(df.select("doc_id", "text")) for df in staged_dfs[:4]] == [
        Counter(docs) for docs in expected
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
        for df in staged_dfs[:4]
    )
    sampled_counts = collect_multiset(mix_df.select("doc_id", "text"))
    assert (
        set(sampled_counts) <= set(clean + redacted)
        and max(sampled_counts.values()) == 2
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        collect_tuples(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
        )
        == []
    )

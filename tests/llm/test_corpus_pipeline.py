"""Tests that each corpus pipeline stage transforms the output of the previous stage."""

import corpus_pipeline
from flowgauge.llm.frames import materialize
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_output(spark, public_encoder):
    footer = generate_prose("footer", 20)
    clean_texts = [generate_prose(seed, 120, 30) for seed in range(8)]
    long_text = generate_prose("long", 60_000, 50)
    rows = [
        *(
            (doc_id, f"{text}\n{footer} {doc_id}")
            for doc_id, text in enumerate(clean_texts)
        ),
        (10, long_text),
        (10, long_text),
        (11, generate_prose("long", 60_000, 3_500)),
        (12, clean_texts[0]),
        (13, clean_texts[1]),
        (None, generate_prose("anonymous", 70)),
        (14, "spam " * 500),
        *enumerate(EDGE_CASE_TEXTS, start=20),
    ]
    ids, texts = zip(*rows)
    sources = [("a", "b", None)[i % 3] for i in range(len(rows))]
    stage_dfs = [
        with_conflicting_columns(make_documents_df(spark, texts, ids, sources))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "unused")))
    docs, filtered, trimmed, deduplicated, mixed, encoded = stage_dfs

    def collect_doc_ids(df):
        return [doc_id for (doc_id,) in collect_sorted_rows(df.select("doc_id"))]

    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    assert (
        collect_doc_ids(filtered)
        == collect_doc_ids(trimmed)
        == [None, *range(8), 10, 10, 11, 12, 13]
    )
    trimmed_texts = {
        row.doc_id: row.text
        for row in trimmed.filter("n_chars = length(text)").collect()
    }
    assert [trimmed_texts[doc_id] for doc_id in (0, 1, 12)] == [
        texts[0],
        clean_texts[1],
        "",
    ]
    assert collect_doc_ids(deduplicated) == [None, *range(8), 10, 12]
    assert (
        set(collect_sorted_rows(mixed)) <= set(collect_sorted_rows(deduplicated))
        and mixed.count() > deduplicated.count()
    )
    expected = [
        (row[0], public_encoder()(row[1]), True) for row in collect_sorted_rows(mixed)
    ]
    assert (
        collect_sorted_rows(encoded.select("doc_id", "token_ids", "round_trips"))
        == expected
    )


def test_empty_corpus_returns_empty_result(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).collect() == []

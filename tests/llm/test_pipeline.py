"""Test the pipeline on a synthetic corpus with one case per stage, and the pipeline and queries on empty tables."""

import pytest

import corpus_pipeline
from reeltally.llm import queries
from reeltally.sources import tables
from tests.builders import collect_rows
from tests.llm.corpus import replace_random_words, make_prose, table

COLUMNS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, row string, n_hit string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def write_corpus(spark, directory, **records):
    for name, schema in COLUMNS.items():
        tables.save(
            table(spark, records.get(name, []), schema),
            str(directory / f"{name}.parquet"),
        )
    return str(directory)


def test_each_stage_removes_only_its_target_content(spark, tmp_path, monkeypatch):
    passage = make_prose("passage", 51)
    questions = [make_prose("first question", 20), make_prose("second question", 20)]
    texts = {n: make_prose(n, 120 + n) for n in range(30)} | {
        40: " ".join(f"{word}###" for word in make_prose(40, 100).split()),
        41: None,
        42: "too short",
        50: make_prose(1, 121),
        51: replace_random_words(make_prose(2, 122), 0, 1),
        60: f"{make_prose(60, 100)}1{passage}",
        61: f"{passage}2{make_prose(61, 100)}",
        62: passage,
        70: f"{make_prose(70, 100)} {questions[0]}",
        71: f"{make_prose(71, 900)} {questions[1].rstrip('.')}",
    }
    docs = [
        (n, text, None, "web", len(text or ""), "own", "own")
        for n, text in texts.items()
    ]
    labels = [(n, 1, 0) for n in range(30)] + [(40, 0, 0)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=docs + docs[:1],
        labels=labels,
        benchmark=enumerate(questions),
    )

    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, directory: stage_inputs.append(
            collect_rows(docs)
        ) or stage(spark, docs, directory)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, data_dir)

    ids_by_stage = [{row[0] for row in rows} for rows in stage_inputs]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{40, 41, 42}, {50, 51}, {62}, {70}]
    texts |= {
        60: f"{make_prose(60, 100)}1",
        61: f"2{make_prose(61, 100)}",
        71: f"{make_prose(71, 900)} ",
    }
    assert stage_inputs[-1] == [
        (n, texts[n], None, "web", len(texts[n]), "own", "own")
        for n in sorted(ids_by_stage[-1])
    ]
    assert {doc_id for (doc_id,) in collect_rows(pieces, "doc_id")} == ids_by_stage[-1]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.url_verdicts,
        queries.main_texts,
        queries.sharded_documents,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(spark, tmp_path)).collect() == []

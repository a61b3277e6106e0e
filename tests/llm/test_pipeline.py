"""Test that each corpus pipeline stage drops its injected bad documents and keeps clean ones."""

import pandas as pd
import pytest

import corpus_pipeline
from bounceback.sources.tables import read_all_columns
from tests.llm.samples import BLANK_TEXTS, table
from tests.support import read_pandas_table


@pytest.fixture
def planted(corpus_dir, tmp_path):
    """Copy the sample corpus and inject synthetic documents tagged with their expected drop stage."""
    documents = read_pandas_table(corpus_dir, "documents")
    labels = read_pandas_table(corpus_dir, "labels")
    benchmark = read_pandas_table(corpus_dir, "benchmark")
    clean_docs = documents.merge(labels).query(
        "toxic == 0 and quality == 1 and lang == 'en'"
    )
    words = " ".join(clean_docs["text"]).split()
    clean_texts = [" ".join(words[start::7][:200]) for start in range(4)]
    cases = [
        (None, clean_texts[0]),
        (
            "toxicity",
            f"{clean_texts[1]} you 1d10t, s t u p i d looooser, m.o.r.o.n and tr@sh",
        ),
        ("language", "12345 67890 ???"),
        ("language", None),
        ("near_duplicates", clean_texts[0]),
        ("near_duplicates", f"{clean_texts[0]} and the end"),
        (
            "decontamination",
            f"{clean_texts[2]}\n{benchmark['text'][3]}\n{clean_texts[3]}",
        ),
    ]
    injected = pd.DataFrame(cases, columns=["stage", "text"]).assign(
        doc_id=range(5000, 5007)
    )
    pd.concat([documents, injected[["doc_id", "text"]]]).to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    benchmark.to_parquet(tmp_path / "benchmark.parquet")
    return str(tmp_path), injected


def test_each_stage_filters_previous_stage_output(spark, planted, monkeypatch):
    (data_dir, injected), stage_inputs = planted, []

    def capture_input(stage):
        def wrapper(spark, docs, data_dir):
            stage_inputs.append(docs)
            return stage(spark, docs, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, data_dir)

    assert {docs.schema for docs in stage_inputs} == {
        read_all_columns(spark, data_dir, "documents").schema
    }
    ids = [
        {doc_id for (doc_id,) in docs.select("doc_id").collect()}
        for docs in [*stage_inputs, packed_df]
    ]
    dropped = {
        name: before - after for (name, _), before, after in zip(stages, ids, ids[1:])
    }
    for name, dropped_ids in dropped.items():
        assert dropped_ids & set(injected["doc_id"]) == set(
            injected["doc_id"][injected["stage"] == name]
        )
    assert len(dropped["language"]) == 2 and not dropped["packing"]
    non_toxic_ids = read_pandas_table(data_dir, "labels").query("toxic == 0")["doc_id"]
    assert non_toxic_ids.isin(dropped["toxicity"]).mean() < 0.01


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("toxicity", 8),
        ("language", 5),
        ("near_duplicates", 6),
        ("decontamination", 8),
        ("packing", 27),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, name, rows_left
):
    texts = [*BLANK_TEXTS, *["it is the same"] * 3, "so is the rest", "it is " * 40_000]
    ids = [-1, -2, None, -5, -5, None, -6, -7]
    languages = ["en"] * 6 + [None, "en"]
    docs = table(
        spark, zip(ids, texts, languages), doc_id="bigint", text="string", lang="string"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs, corpus_dir)
    assert len(result_df.collect()) == rows_left
    assert name == "packing" or result_df.columns == docs.columns
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []

"""Test each corpus pipeline stage on a synthetic corpus with one targeted case per stage."""

import corpus_pipeline
from rollcall.runtime import stage
from tests.llm.corpora import frame, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_is_applied_and_retains_clean_documents(spark):
    texts = {n: f"home | about | contact\n{generate_text(n, 120)}" for n in range(8)}
    texts |= {10: "too short", 11: None, 12: texts[0].upper(), 13: texts[1] + " again"}
    texts[14] = f"{generate_text(14, 40)} a@b.example"
    rows = [(n, text, None, "site", None) for n, text in texts.items()]
    docs_df = input_df = frame(
        spark,
        [*rows, rows[2], (None, generate_text(15, 40), None, None, None)],
        DOCUMENT_SCHEMA,
    )

    stage_outputs = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs[name] = dict(docs_df.select("doc_id", "text").collect())
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect()

    assert set(stage_outputs["quality_rules"]) == {*range(8), 12, 13, 14, None}
    assert set(stage_outputs["quality_rules"]) - set(stage_outputs["exact_dedup"]) == {
        0
    }
    assert set(stage_outputs["exact_dedup"]) - set(stage_outputs["near_dedup"]) == {13}
    assert stage_outputs["mask_pii"] == stage_outputs["near_dedup"] | {
        2: generate_text(2, 120),
        14: f"{generate_text(14, 40)} [EMAIL]",
    }
    assert len(chunks) == 10 and {chunk.doc_id for chunk in chunks} == set(
        stage_outputs["mask_pii"]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    frame(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

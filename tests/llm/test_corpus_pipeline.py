from pyspark.sql.functions import lit

import corpus_pipeline
from riskframe.folders import materialize
from riskframe.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from tests.llm.corpus import generate_text
from tests.support import add_input_file, make_arrow_table, make_df, collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    add_input_file(tmp_path, "labels", make_arrow_table(SCHEMAS["labels"], []))
    # The password is a dummy test value.
    text_with_secret = generate_text(2, 40) + " password = madeup-madeup"
    texts = [
        generate_text(1, 200),
        generate_text(1, 200) + " more",
        text_with_secret,
        generate_text(3, 3000),
        None,
        "",
        "12 34",
        "abc de",
        "abc " * 50,
    ]
    rows = [
        (doc_id, text, None if doc_id == 3 else "xx", None, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = make_df(spark, SCHEMAS["documents"], [*rows, rows[0]]).withColumns(
        {"kept": lit(1), "score": lit("x")}
    )

    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ]
    assert doc_ids_by_stage == {
        "language_id": [0, 0, 1, 2, 3, 7, 8],
        "quality_rules": [0, 0, 1, 2, 3],
        "near_duplicates": [0, 2, 3],
        "secret_scan": [0, 2, 3],
    }
    expected_texts = [texts[0], generate_text(2, 40) + " [SECRET]", texts[3]]
    assert collect_sorted_rows(docs_df, "text", "lang", "n_chars") == sorted(
        (text, "xx", len(text)) for text in expected_texts
    )
    chunks = collect_sorted_rows(
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)), "doc_id", "piece"
    )
    assert chunks[:4] == [(0, 0), (2, 0), (3, 0), (3, 1)]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    for table in ("documents", "labels"):
        add_input_file(tmp_path, table, make_arrow_table(SCHEMAS[table], []))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

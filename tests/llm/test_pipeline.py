import random

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from clickwarden.llm.pieces import DEFAULT_MODEL
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
    words,
)

DOCUMENTS_SCHEMA = pa.schema(
    [("doc_id", "int64"), ("text", "string"), ("lang", "string"), ("n_chars", "int64")]
)


def write_corpus(corpus_dir, texts, quality_labels, benchmark_texts):
    rows = [
        {"doc_id": i, "text": text, "n_chars": len(text)}
        for i, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), corpus_dir / "documents.parquet"
    )
    for table_name, id_col, value_col, values in (
        ("labels", "doc_id", "quality", pa.array(quality_labels, "int32")),
        ("benchmark", "item_id", "text", pa.array(benchmark_texts, "string")),
    ):
        columns = {id_col: pa.array(range(len(values)), "int64"), value_col: values}
        pq.write_table(pa.table(columns), corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, tmp_path, tokenizer_dir):
    rng = random.Random(1)
    clean = [generate_prose(rng, 100) for _ in range(60)]
    benchmark_text = generate_prose(rng, 30)
    low_quality = [" | ".join(words(rng, 100)) for _ in range(21)]
    # The password is a dummy test value.
    injected = [
        apply_random_edits(rng, clean[0], 1),
        clean[1],
        f"{generate_prose(rng, 70)} {benchmark_text}",
    ]
    injected += [f"{generate_prose(rng, 100)} password=made-up"]
    corpus_dir = write_corpus(
        tmp_path, clean + low_quality + injected, [1] * 60 + [0] * 20, [benchmark_text]
    )

    encoded = corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == DOCUMENTS_SCHEMA.names for df in stage_dfs[:-1])
    retained_ids = [sorted(row.doc_id for row in df.collect()) for df in stage_dfs]
    assert retained_ids == [
        [*range(60), *injected_ids]
        for injected_ids in ([81, 82, 83, 84], [83, 84], [84], [84], [84])
    ]

    masked = injected[-1].replace("password=made-up", "[REDACTED]")
    assert stage_dfs[3].filter("doc_id = 84").first() == (84, masked, None, len(masked))
    tokenizer = SentencePieceProcessor(model_file=f"{tokenizer_dir}/{DEFAULT_MODEL}")
    assert [tokenizer.decode(row.ids) for row in sorted(encoded)] == [*clean, masked]
    assert all(row.lossless for row in encoded)
    rerun_df = corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out")
    assert sorted(rerun_df.inputFiles()) == sorted(stage_dfs[-1].inputFiles())


def test_all_stages_handle_edge_case_rows(spark, tmp_path, tokenizer_dir):
    corpus_dir = write_corpus(tmp_path, [], [], [None])
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1), 99, 99]
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "twice", "twice"], ids).selectExpr(
        "*", "0L AS n_chars"
    )
    counts = [
        len(stage(spark, docs_df, corpus_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [len(ids), len(ids) - 1, len(ids), len(ids), len(ids)]


def test_empty_corpus_returns_no_rows(spark, tmp_path, tokenizer_dir):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )

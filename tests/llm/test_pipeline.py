import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from termgrid.llm.corpus import resolve_tokenizer_path
from termgrid.llm.queries import TOKENIZER_FILENAME
from termgrid.runtime import materialize_to_parquet
from tests.llm.prose import (
    EDGE_CASE_IDS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_prose,
)


def stage_results(spark, docs, benchmark_text, data_dir):
    documents(spark, [benchmark_text], id_column="item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize_to_parquet(stage(spark, docs, str(data_dir)))
    return results


def test_each_stage_removes_expected_document(spark, rng, tmp_path):
    clean_texts = [generate_prose(rng, 200) for _ in range(20)]
    benchmark_text = generate_prose(rng, 40)
    texts = [
        *clean_texts,
        generate_prose(rng, 200).upper(),
        clean_texts[0],
        " ".join(apply_random_edits(rng, clean_texts[1].split(), 2)),
        f"{generate_prose(rng, 100)} {benchmark_text} {generate_prose(rng, 100)}",
        f"{clean_texts[2]}\nA last line that is its own.",
    ]
    docs = documents(spark, texts, lang=["en"] * len(texts))
    *filtered_dfs, packed_df = stage_results(
        spark, docs, benchmark_text, tmp_path
    ).values()
    for num_removed, stage_df in enumerate(filtered_dfs, 1):
        assert stage_df.columns == docs.columns
        assert sorted(collect_by_id(stage_df)) == [
            *range(20),
            *range(20 + num_removed, 25),
        ]
    decode = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME)).decode
    decoded = {
        i: decode(np.frombuffer(row.ids, "<u4")[:-1])
        for i, row in collect_by_id(packed_df).items()
    }
    assert decoded == dict(enumerate(clean_texts)) | {
        24: "A last line that is its own."
    }


def test_pipeline_preserves_columns_of_edge_case_rows(spark, rng, odd, tmp_path):
    *filtered_dfs, packed_df = stage_results(
        spark, odd, generate_prose(rng, 40), tmp_path
    ).values()
    for stage_df in filtered_dfs:
        assert stage_df.columns == odd.columns
        assert {row[3:] for row in stage_df.collect()} == {odd.first()[3:]}
    assert sorted(collect_by_id(packed_df.filter("piece = 0"))) == [
        EDGE_CASE_IDS[0],
        4,
        5,
        6,
    ]


def test_empty_corpus_produces_no_rows(spark, empty, tmp_path):
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    empty.toDF("item_id", "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

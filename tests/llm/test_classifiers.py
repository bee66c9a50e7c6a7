import numpy as np
import pytest
from pyspark.sql import functions as F

from termgrid.llm import toxicity
from termgrid.llm.compression_quality import (
    fit_platt_scaling,
    fit_compression_model,
    score_quality,
)
from termgrid.llm.corpus import read_table
from termgrid.llm.queries import quality_scores, toxicity_scores
from termgrid.llm.toxicity import (
    SparseMatrix,
    fit_toxicity_model,
    minimise_pu_risk,
    score_toxicity,
)
from tests.llm.prose import collect_by_id, documents, generate_prose, words

# Synthetic placeholders for insults.
INSULTS = ["grobnik", "snarfle", "wretchox", "blurghs"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_detects_unlabelled_toxic_texts(spark, rng, monkeypatch):
    monkeypatch.setattr(toxicity, "_TEXTS_PER_BLOCK", 300)
    texts = [words(rng, rng.randrange(60, 200)) for _ in range(900)]
    for text in texts[:135]:
        text += rng.choices(INSULTS, k=4)
    docs = documents(spark, [" ".join(text) for text in texts])
    model = fit_toxicity_model(docs, spark.range(45).toDF("doc_id"), prior=0.15)
    flagged_ids = collect_by_id(
        score_toxicity(docs, model).filter("score >= 0.5")
    ).keys()
    assert len(flagged_ids ^ set(range(135))) <= 4


def test_prior_correction_accounts_for_unlabelled_positives():
    def make_matrix(num_nonzero, num_rows):
        rows = np.arange(num_nonzero)
        return SparseMatrix(rows, np.zeros_like(rows), np.ones(num_nonzero), num_rows)

    weight, bias = minimise_pu_risk(
        make_matrix(10, 10), make_matrix(300, 1000), 1, prior=0.3
    )
    assert bias < -2 and weight + bias > 2
    weight, bias = minimise_pu_risk(
        make_matrix(10, 10), make_matrix(300, 1000), 1, prior=0.05
    )
    assert weight + bias < 0


def test_toxicity_handles_edge_case_rows_and_empty_input(spark, odd, empty):
    positives = labels(spark, [(4, 1), (4, 1), (5, 1), (1, 1), (None, 1), (99, 1)])
    scores = score_toxicity(
        odd, fit_toxicity_model(odd, positives, prior=0.3)
    ).collect()
    assert len(scores) == odd.count() and all(0 <= row.score <= 1 for row in scores)
    min_score = min(row.score for row in scores)
    assert {row.score for row in scores if row.doc_id in (1, 2, 3)} == {min_score}
    untrained = fit_toxicity_model(empty, positives, prior=0.3)
    assert score_toxicity(empty, untrained).count() == 0
    assert all(
        row.score == pytest.approx(0.3)
        for row in score_toxicity(odd, untrained).collect()
    )


def test_platt_scaling_recovers_logistic_parameters():
    generator = np.random.default_rng(3)
    inputs = generator.normal(0, 0.02, (20_000, 1))
    targets = generator.random(20_000) < 1 / (1 + np.exp(-(80 * inputs[:, 0] + 1)))
    assert fit_platt_scaling(inputs, targets.astype(int)) == pytest.approx(
        [80, 1], rel=0.08
    )


def test_unseen_texts_compress_better_with_their_class_dictionary(spark, rng):
    spam = "buy cheap pills now click here free casino bonus winner".split()
    texts = [
        generate_prose(rng, 150) if i % 3 else " ".join(rng.choices(spam, k=150))
        for i in range(300)
    ]
    docs = documents(spark, texts)
    train_labels = labels(spark, [(i, int(i % 3 > 0)) for i in range(200)])
    model = fit_compression_model(
        docs, train_labels, max_examples=150, dictionary_bytes=8192
    )
    assert all(
        0 < len(dictionary) <= 8192 for pair in model.pairs for dictionary in pair
    )
    for row in score_quality(docs, model).filter("doc_id >= 200").collect():
        assert (row.margin > 0) == (row.score > 0.5) == (row.doc_id % 3 > 0)


def test_quality_handles_edge_case_rows_and_empty_input(spark, odd, empty):
    train_labels = labels(
        spark, [(1, 0), (2, 1), (4, 1), (4, 0), (5, None), (6, 1), (None, 1), (99, 0)]
    )
    scores = score_quality(odd, fit_compression_model(odd, train_labels)).collect()
    assert len(scores) == odd.count() and all(0 <= row.score <= 1 for row in scores)
    assert {row[1:3] for row in scores if row.doc_id in (1, 2)} == {(0, 1)}
    untrained = fit_compression_model(empty, train_labels)
    assert score_quality(empty, untrained).count() == 0
    assert {row.score for row in score_quality(odd, untrained).collect()} == {0.5}


@pytest.mark.parametrize(
    ("job", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_held_out_accuracy_on_sample_corpus(spark, large_dir, job, label):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out = job(spark, large_dir).filter("held_out").join(labels_df, "doc_id")
    positive_rates = dict(held_out.groupBy(label).agg(F.avg("predicted")).collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.1


def test_quality_model_generalises_from_small_training_set(
    spark, medium_dir, large_dir
):
    train_docs, eval_docs = (
        read_table(spark, folder, "documents") for folder in (medium_dir, large_dir)
    )
    train_labels = read_table(spark, medium_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    scores = score_quality(
        eval_docs.join(train_docs, "text", "left_anti"),
        fit_compression_model(train_docs, train_labels),
    )
    labelled = scores.join(read_table(spark, large_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.expr("avg(int(score >= 0.3))")).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.15


@pytest.mark.parametrize("job", [toxicity_scores, quality_scores])
def test_scores_ignore_held_out_labels_and_metadata(spark, small_dir, tmp_path, job):
    docs, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    docs.select("doc_id", "text").repartition(9).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_expr = "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - {0}, {0}) AS {0}"
    labels_df = labels_df.selectExpr(
        "doc_id", flip_expr.format("quality"), flip_expr.format("toxic")
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_by_id(job(spark, str(tmp_path))) == collect_by_id(
        job(spark, small_dir)
    )

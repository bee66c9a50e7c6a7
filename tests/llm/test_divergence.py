import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termgrid.llm.corpus import read_documents
from termgrid.llm.divergence import (
    fit_reference_distributions,
    jensen_shannon_distance,
    evaluate_corpus,
    evaluate_documents,
    drop_outlier_documents,
)
from termgrid.llm.queries import quality_verdicts
from tests.llm.prose import (
    collect_by_id,
    documents,
    generate_prose,
    format_sentences,
    split_words,
    words,
)


def reference_metrics(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[pos : pos + 5]) for pos in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens),
    )


def test_base_metrics_match_brute_force(spark, rng):
    fragments = ["a", "a", "b", "A", "é ", "#|", "\U0001f600", *"   \n\n\t\r\x0b\x0c"]
    texts = [None, "", "a a a a a", "a a a a a a", "x\n \n \nx\nx\r"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    texts += [
        " ".join(["a b c d e"] * 2 + [f"w{i}" for i in range(n)]) for n in (39, 40)
    ]
    docs = documents(spark, texts)
    results = collect_by_id(evaluate_documents(docs, fit_reference_distributions(docs)))
    assert [results[i][1:7] for i in range(len(texts))] == [
        reference_metrics(text) for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in results.values())
    assert collect_by_id(evaluate_corpus(docs)) == results


def test_jensen_shannon_distance_of_known_histograms(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select([jensen_shannon_distance(*map(F.lit, pair)) for pair in pairs])
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_rejects_outliers_by_distance_unless_too_short_to_score(spark, rng):
    clean = [generate_prose(rng, rng.randrange(15, 300)) for _ in range(60)]
    clean.append(
        generate_prose(rng, 25) + " 4000123412341234 " + generate_prose(rng, 25)
    )
    uppercase = generate_prose(rng, 100).upper()
    noise = " ".join(word + "$$$" for word in words(rng, 100))
    keywords = format_sentences([word for word in words(rng, 500) if len(word) > 4])
    too_short = "A B C D E F G H I J K"
    texts = [uppercase, noise, keywords, too_short, *clean]
    docs = documents(spark, texts, lang=["en"] * len(texts))
    results = collect_by_id(evaluate_documents(docs, fit_reference_distributions(docs)))
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {0, 1, 2}
    assert not any(row.base_failed for row in results.values())
    assert results[2].char_distance < 0.16 < 0.35 < results[2].word_distance
    assert (results[3].char_distance, results[3].word_distance) == (None, None)


def test_fits_reference_per_language_and_skips_rare_languages(spark, rng):
    texts = [generate_prose(rng, 200) for _ in range(20)] + [
        generate_prose(rng, 200)[::-1] for _ in range(11)
    ]
    docs = documents(spark, texts, lang=["en"] * 20 + ["ne"] * 10 + ["xx"])
    references = fit_reference_distributions(docs)
    top_words = {row.lang: row.common_words for row in references.collect()}
    assert (
        top_words.keys() == {"en", "ne"}
        and "the" in top_words["en"]
        and "eht" in top_words["ne"]
    )
    results = collect_by_id(evaluate_documents(docs, references))
    assert (
        all(row.kept for row in results.values()) and results[30].word_distance is None
    )
    assert collect_by_id(evaluate_corpus(docs)) == results


def test_common_words_are_counted_without_truncation(spark, rng):
    top_words = ["zwischen", "zwischendurch", "gegenüber", "lang" * 12]
    occurrences = [
        word for rank, word in enumerate(top_words) for _ in range(20 - rank)
    ]
    texts = [
        format_sentences(rng.sample(occurrences + words(rng, 26), 100))
        for _ in range(20)
    ]
    docs = documents(spark, [*texts, generate_prose(rng, 100)], lang=["de"] * 21)
    reference = fit_reference_distributions(docs).first()
    assert reference.common_words[:4] == top_words
    assert reference.word_shares[:4] == pytest.approx(
        [20 * n / 2100 for n in (20, 19, 18, 17)]
    )
    results = collect_by_id(evaluate_corpus(docs))
    assert results[0].word_distance < 0.28 < results[20].word_distance


def test_evaluates_edge_case_rows_individually_and_preserves_columns(odd):
    references = fit_reference_distributions(odd)
    results = evaluate_documents(odd, references).collect()
    assert len(results) == odd.count() and Counter(
        evaluate_corpus(odd).collect()
    ) == Counter(results)
    assert {row.doc_id for row in results if not row.kept} == {1, 2, 3}
    filtered = drop_outlier_documents(odd, references)
    assert filtered.columns == odd.columns
    assert [row.kept for row in filtered.collect()] == ["own kept"] * 8


def test_handles_empty_input(empty):
    assert (
        evaluate_documents(empty, fit_reference_distributions(empty)).count()
        == evaluate_corpus(empty).count()
        == 0
    )


def test_sample_corpus_evaluation_avoids_python_udfs_and_matches_labels(
    spark, medium_dir
):
    docs = read_documents(spark, medium_dir)
    results = evaluate_documents(docs, fit_reference_distributions(docs))
    assert collect_by_id(quality_verdicts(spark, medium_dir)) == collect_by_id(results)
    plan = results._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))
    labelled = results.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    rates_df = (
        labelled.where("n_words >= 10").groupBy("quality").agg(F.expr("avg(int(kept))"))
    )
    pass_rates = dict(rates_df.collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05

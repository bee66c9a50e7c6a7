import re
from itertools import product

import numpy as np

from termgrid.llm.alignment import local_alignment
from termgrid.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from termgrid.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from termgrid.llm.queries import benchmark_contamination
from tests.llm.prose import (
    EDGE_CASE_IDS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_prose,
    words,
)


def benchmark(spark, texts):
    return documents(spark, texts, id_column="item_id")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(40_000).selectExpr(
        "xxhash64(id) AS hash", "id < 2000 AS member"
    )
    bloom_filter = broadcast_bloom_filter(hashes.filter("member").select("hash")).value
    probes = hashes.toArrow()
    hits = probes["member"].to_numpy()[
        probe_bloom_filter(bloom_filter, probes["hash"].to_numpy())
    ]
    assert hits.sum() == 2000 and len(hits) < 2040


def test_edited_copy_scores_match_full_document_alignment(spark, rng):
    items = [words(rng, rng.randint(30, 60)) for _ in range(12)]
    texts = [
        words(rng, rng.randrange(200))
        + apply_random_edits(rng, item, num_edits)
        + words(rng, rng.randrange(200))
        for item in items
        for num_edits in (0, 2, len(item) // 5)
    ] + [words(rng, 300) for _ in range(60)]
    leaks = find_leaks(
        documents(spark, [" ".join(text) for text in texts]),
        benchmark(spark, [" ".join(item) for item in items]),
    )
    assert sorted(leaks.drop("similarity").collect()) == [
        (i, i // 3, *local_alignment(np.array(items[i // 3]), np.array(texts[i]), 2, 1))
        for i in range(36)
    ]


def test_flags_reformatted_partial_and_bulk_copies_but_not_boilerplate(spark, rng):
    template = "which of the following statements is true".split()
    items = [template + words(rng, 40) for _ in range(20)]
    texts = [
        " , ".join(items[0]).upper(),
        " ".join(words(rng, 50) + items[1][20:35] + words(rng, 50)),
        " ".join(items[2] + words(rng, 5) + items[3]),
        " ".join(words(rng, 50) + template + words(rng, 50)),
        " ".join(rng.sample(items[4], len(items[4]))),
        *[" ".join(apply_random_edits(rng, items[5], 4))] * 1500,
    ]
    docs = documents(spark, texts)
    leaks = find_leaks(docs, benchmark(spark, [" ".join(item) for item in items]))
    flags = collect_by_id(flag_contaminated(docs, leaks))
    assert flags[0][1:] == (True, 1, 0, 1.0) and flags[1].item_id == 1
    assert flags[2][1:] == (True, 2, 2, 1.0)
    assert flags[3][1:] == flags[4][1:] == (False, 0, None, 0.0)
    assert {flags[doc_id].item_id for doc_id in range(5, len(texts))} == {5}


def test_shared_passage_is_reported_for_every_matching_item(spark, rng):
    passage = words(rng, 60)
    prefix = words(rng, 20)
    suffix = words(rng, 20)
    questions = [passage + words(rng, 8 + i) for i in range(9)]
    variants = [[*prefix, str(i), *suffix] for i in range(30)]
    items = questions + variants
    copies = [passage, questions[4], [*prefix, "99", *suffix], variants[7]]
    texts = [words(rng, 50) + copy + words(rng, 50) for copy in [*copies, []]]
    leaks = find_leaks(
        documents(spark, [" ".join(text) for text in texts]),
        benchmark(spark, [" ".join(item) for item in items]),
    )
    pairs = [*product((0, 1), range(9)), *product((2, 3), range(9, 39))]
    assert leaks.count() == len(pairs)
    assert sorted(leaks.drop("similarity").collect()) == [
        (i, j, *local_alignment(np.array(items[j]), np.array(texts[i]), 2, 1))
        for i, j in pairs
    ]
    assert all(
        row.similarity == row.score / 2 / len(items[row.item_id])
        for row in leaks.collect()
    )


def test_handles_edge_case_rows_and_benchmark_items(spark, odd):
    leaked = odd.filter("doc_id = 4").first().text
    items = [(None, leaked), (1, leaked), (1, leaked), (2, None), (3, ""), (4, "a")]
    leaks = find_leaks(odd, benchmark(spark, items))
    assert {row[:2] for row in leaks.collect()} == set(
        product((4, EDGE_CASE_IDS[-1]), (1, None))
    )
    assert sorted(collect_by_id(flag_contaminated(odd, leaks))) == EDGE_CASE_IDS
    assert sorted(collect_by_id(drop_contaminated(odd, leaks))) == [
        EDGE_CASE_IDS[0],
        1,
        2,
        3,
        5,
        6,
    ]


def test_handles_empty_corpus_or_benchmark(spark, rng, empty):
    assert find_leaks(empty, benchmark(spark, [generate_prose(rng, 30)])).count() == 0
    assert (
        find_leaks(
            documents(spark, [generate_prose(rng, 30)]), benchmark(spark, [])
        ).count()
        == 0
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, medium_dir
):
    def read_normalised(table):
        rows = spark.read.parquet(f"{medium_dir}/{table}.parquet").collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    snippets = [
        snippet
        for item in read_normalised("benchmark").values()
        for snippet in (item[:80], item[-80:])
    ]
    expected_ids = {
        doc_id
        for doc_id, text in read_normalised("documents").items()
        if any(s in text for s in snippets)
    }
    flagged = benchmark_contamination(spark, medium_dir).filter("contaminated")
    assert expected_ids and collect_by_id(flagged).keys() == expected_ids

from collections import defaultdict

from termgrid.llm import passage_dedup
from termgrid.llm.passage_dedup import remove_passages, find_repeated_passages
from tests.llm.prose import (
    EDGE_CASE_IDS,
    collect_by_id,
    documents,
    apply_random_edits,
    split_words,
    words,
)


def covered_words(passages):
    covered = defaultdict(set)
    for row in passages.collect():
        assert row.source_doc_id < row.doc_id
        covered[row.doc_id].update(range(row.start_word, row.end_word))
    return covered


def make_unique_words(prefix, count):
    return [f"{prefix}x{i}" for i in range(count)]


def find_exact_repeats(texts):
    first_seen, repeated = {}, defaultdict(set)
    for doc_id, tokens in enumerate(texts):
        for start in range(len(tokens) - 49):
            if (
                first_seen.setdefault(tuple(tokens[start : start + 50]), doc_id)
                < doc_id
            ):
                repeated[doc_id].update(range(start, start + 50))
    return repeated


def pad_with_unique_words(parts):
    return [
        make_unique_words(f"a{i}", 30) + part + make_unique_words(f"b{i}", 30)
        for i, part in enumerate(parts)
    ]


def test_removes_exact_duplicate_passages_at_correct_word_offsets(spark, rng):
    passage = words(rng, 50)
    long_passage = words(rng, 300)
    texts = [
        make_unique_words("a", 10)
        + passage
        + make_unique_words("b", 90)
        + long_passage,
        make_unique_words("c", 3)
        + [word.upper() + "," for word in passage]
        + make_unique_words("d", 2),
        make_unique_words("e", 30) + passage[1:] + make_unique_words("f", 30),
        long_passage + make_unique_words("g", 1) + passage,
        make_unique_words("h", 60) * 2,
    ]
    docs = documents(spark, [" ".join(text) for text in texts])
    passages = find_repeated_passages(docs)
    assert (1, 3, 53, 0, 10, 60, 50) in passages.collect()
    result = collect_by_id(remove_passages(docs, passages))
    assert result[1][1:] == (True, 50, "cx0 cx1 cx2 dx0 dx1")
    assert result[3][1:] == (True, 350, "gx0 ")
    assert all(result[i][1:] == (False, 0, " ".join(texts[i])) for i in (0, 2, 4))


def test_detects_passages_with_scattered_edits(spark, rng):
    originals = [words(rng, 150) for _ in range(40)]
    copies = [apply_random_edits(rng, original, 9) for original in originals]
    texts = originals + [
        make_unique_words(f"a{i}", 40) + copy + make_unique_words(f"b{i}", 40)
        for i, copy in enumerate(copies)
    ]
    covered = covered_words(
        find_repeated_passages(documents(spark, [" ".join(t) for t in texts]))
    )
    assert covered.keys() == set(range(40, 80))
    for doc_id, copy in enumerate(copies, 40):
        assert covered[doc_id] <= set(range(40, 40 + len(copy)))
        assert len(covered[doc_id]) > 0.85 * len(copy)


def test_detects_frequent_passage_preceded_by_partial_matches(spark, rng):
    passage = words(rng, 52)
    texts = [
        passage[:49],
        passage[3:],
        *(make_unique_words(f"d{i}", 5) + passage for i in range(1500)),
    ]
    passages = find_repeated_passages(
        documents(spark, [" ".join(text) for text in texts])
    )
    assert covered_words(passages) == {
        i: set(range(5, 57)) for i in range(3, len(texts))
    }
    assert passages.count() <= 3 * len(texts)


def test_skewed_seed_and_source_are_split_across_tasks(spark, rng, monkeypatch):
    monkeypatch.setattr(passage_dedup, "_OCCURRENCES_PER_TASK", 16)
    monkeypatch.setattr(passage_dedup, "_EXCERPTS_PER_ROW", 16)
    passages = find_repeated_passages(
        documents(spark, [" ".join(words(rng, 80))] * 300)
    )
    assert covered_words(passages) == {
        doc_id: set(range(80)) for doc_id in range(1, 300)
    }


def test_passages_made_of_frequent_lines_match_brute_force(spark, rng):
    parts = []
    for i in range(40):
        line_a = words(rng, 25)
        line_b = words(rng, 24 + i % 4)
        parts += [line_a, line_b, line_a + line_b, line_a, line_b, line_a + line_b]
    texts = pad_with_unique_words(parts)
    passages = find_repeated_passages(
        documents(spark, [" ".join(text) for text in texts])
    )
    covered = covered_words(passages)
    assert len(covered) == 30 and covered == find_exact_repeats(texts)
    for (
        doc_id,
        start,
        end,
        source,
        source_start,
        source_end,
        score,
    ) in passages.collect():
        assert texts[doc_id][start:end] == texts[source][source_start:source_end]
        assert score == end - start


def test_passages_are_independent_of_occurrences_per_task(spark, rng, monkeypatch):
    line_a = words(rng, 40)
    line_b = words(rng, 40)
    passage = words(rng, 52)
    parts = [passage[:49], passage[3:], *[passage] * 40]
    for num_edits in (0, 0, 2, 3):
        parts += [line_a, line_b] * 15 + [
            apply_random_edits(rng, line_a + line_b, num_edits)
        ]
    texts = pad_with_unique_words(parts)
    docs = documents(spark, [" ".join(text) for text in texts])
    baseline = find_repeated_passages(docs)
    covered = covered_words(baseline)
    assert all(
        repeated <= covered[doc_id]
        for doc_id, repeated in find_exact_repeats(texts).items()
    )
    for occurrences in (1, 35):
        monkeypatch.setattr(passage_dedup, "_OCCURRENCES_PER_TASK", occurrences)
        assert sorted(find_repeated_passages(docs).collect()) == sorted(
            baseline.collect()
        )


def test_periodic_text_duplicates_match_brute_force(spark, rng):
    parts = []
    for index, period in enumerate([1, 1, 1, 2, 2, 3, 5, 7, 10, 11]):
        run = make_unique_words(f"p{index}", period) * 200
        parts += [run[:length] for length in (23, 150, 20, 135, 20, 50, 49, 200)]
    texts = [
        make_unique_words(f"d{i}", rng.randrange(40)) + part
        for i, part in enumerate(parts)
    ]
    covered = covered_words(
        find_repeated_passages(documents(spark, [" ".join(t) for t in texts]))
    )
    expected = find_exact_repeats(texts)
    assert sum(len(expected[doc_id] - covered[doc_id]) for doc_id in expected) == 0
    assert covered == expected


def test_repeated_window_is_looked_up_once_per_document(spark, monkeypatch):
    join_lookup = passage_dedup.join_lookup
    lookup_keys = []

    def record_lookup_keys(df, lookup, on):
        if on == "hash":
            lookup_keys.extend(df.select("doc_id", "hash").collect())
        return join_lookup(df, lookup, on)

    monkeypatch.setattr(passage_dedup, "join_lookup", record_lookup_keys)
    texts = pad_with_unique_words(
        [make_unique_words("p", 2) * repeats for repeats in (10, 30, *[10, 400] * 5)]
    )
    covered = covered_words(
        find_repeated_passages(documents(spark, [" ".join(t) for t in texts]))
    )
    assert covered == find_exact_repeats(texts)
    assert 0 < len(lookup_keys) == len(set(lookup_keys))


def test_periodic_text_duplicates_are_covered_by_few_positions(spark, monkeypatch):
    join_lookup = passage_dedup.join_lookup
    positions = []

    def record_positions(df, lookup, on):
        if on == "hash":
            positions.extend(row.places for row in df.collect())
        return join_lookup(df, lookup, on)

    monkeypatch.setattr(passage_dedup, "join_lookup", record_positions)
    parts = []
    for period in (1, 2, 3, 7):
        run = make_unique_words(f"p{period}", period) * 1000
        parts += [run[:20], run[:50], run[:777], *[run[:1000]] * 5]
    texts = pad_with_unique_words(parts)
    passages = find_repeated_passages(
        documents(spark, [" ".join(text) for text in texts])
    )
    assert covered_words(passages) == find_exact_repeats(texts)
    for (
        doc_id,
        start,
        end,
        source,
        source_start,
        source_end,
        score,
    ) in passages.collect():
        assert texts[doc_id][start:end] == texts[source][source_start:source_end]
        assert score == end - start
    assert 0 < max(map(len, positions)) <= 21
    assert passages.count() <= 25 * len(texts)


def test_periodic_text_with_breaks_matches_brute_force(spark, rng, monkeypatch):
    align = passage_dedup._align
    monkeypatch.setattr(passage_dedup, "_align", lambda *args: align(*args).limit(0))
    texts = []
    for period in [*range(1, 30), 49, 50, 51] * 4:
        run = make_unique_words(f"p{period}", period) * 300
        text = []
        for _ in range(rng.randint(1, 4)):
            text += run[rng.randrange(period) :][
                : rng.choice([49, 50, 51, 100, 101, 237])
            ]
            text += make_unique_words("break", rng.randrange(3))
        texts.append(text)
    covered = covered_words(
        find_repeated_passages(documents(spark, [" ".join(t) for t in texts]))
    )
    assert covered == find_exact_repeats(texts)


def test_handles_edge_case_rows(odd):
    result = collect_by_id(remove_passages(odd, find_repeated_passages(odd)))
    assert sorted(result) == EDGE_CASE_IDS
    assert [doc_id for doc_id, row in result.items() if row.repeats] == EDGE_CASE_IDS[
        -1:
    ]
    assert [result[doc_id].text for doc_id in (1, 2, EDGE_CASE_IDS[-1])] == [
        None,
        "",
        "",
    ]


def test_handles_empty_input(empty):
    assert remove_passages(empty, find_repeated_passages(empty)).count() == 0


def test_covers_all_exact_duplicates_in_sample_corpus(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    first_seen, expected = {}, defaultdict(set)
    for doc_id, text in sorted(docs.select("doc_id", "text").collect()):
        tokens = split_words(text)
        for start in range(len(tokens) - 49):
            window = tuple(tokens[start : start + 50])
            if first_seen.setdefault(hash(window), doc_id) < doc_id:
                expected[doc_id].update(range(start, start + 50))
    covered = covered_words(find_repeated_passages(docs))
    assert expected and all(expected[doc_id] <= covered[doc_id] for doc_id in expected)

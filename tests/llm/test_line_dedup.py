from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termgrid.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    edit_distance,
    find_repeated_lines,
)
from tests.llm.prose import (
    EDGE_CASE_IDS,
    collect_by_id,
    documents,
    generate_prose,
    split_words,
)


@cache
def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def repeats_by_brute_force(texts, max_edits, min_length):
    first_seen, duplicates = {}, set()
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate(text.split("\n")):
            if not split_words(line):
                continue
            near_matches = (
                candidate
                for candidate in first_seen
                if min(len(line), len(candidate)) >= min_length
                and abs(len(line) - len(candidate)) <= max_edits
                and levenshtein(line, candidate) <= max_edits
            )
            source = line if line in first_seen else next(near_matches, None)
            if source is not None:
                duplicates.add(
                    (doc_id, line_no, *first_seen[source], levenshtein(line, source))
                )
            first_seen.setdefault(line, (doc_id, line_no))
    return duplicates


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abé", max_size=8), st.text("abé", max_size=8), st.integers(0, 3))
def test_bounded_edit_distance(a, b, bound):
    assert edit_distance(a, b, bound) == min(levenshtein(a, b), bound + 1)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_duplicate_lines_match_brute_force(spark, rng, max_edits):
    lines = [
        "".join(rng.choices("aab\U0001f600 ", k=rng.randrange(12))) for _ in range(500)
    ]
    texts = ["\n".join(lines[start : start + 10]) for start in range(0, len(lines), 10)]
    duplicates = find_repeated_lines(
        documents(spark, texts), max_edits, min_length=4
    ).collect()
    assert sorted(map(tuple, duplicates)) == sorted(
        repeats_by_brute_force(texts, max_edits, 4)
    )
    assert {row.edits for row in duplicates} == set(range(max_edits + 1))


def test_keeps_first_occurrence_and_rewrites_text(spark, rng):
    footer = "All rights reserved by the page owner."
    long_line = generate_prose(rng, 20_000) + "=" * 30_000
    texts = [
        f"first\n\n{footer}\n{long_line}\nfirst",
        f"{footer[:-1]}\nsecond\n\n{long_line[:70_000]}x{long_line[70_000:]}\nfirsts",
        footer.replace("page", "cage"),
        footer.replace("page", "site"),
        *[f"{footer}\nbody {number}" for number in range(2000)],
    ]
    docs = documents(spark, texts, n_chars=[len(text) for text in texts])
    deduped = collect_by_id(drop_repeated_lines(docs))
    assert deduped[0].text == f"first\n\n{footer}\n{long_line}"
    assert deduped[1].text == "second\n\nfirsts"
    assert 2 not in deduped and deduped[3].text == texts[3]
    assert [deduped[4 + i].text for i in range(2000)] == [
        f"body {n}" for n in range(2000)
    ]
    assert all(row.n_chars == len(row.text) for row in deduped.values())


def test_handles_edge_case_rows(odd):
    result = collect_by_id(dedup_lines(odd))
    assert sorted(result) == EDGE_CASE_IDS
    assert [result[doc_id].text for doc_id in (1, 2, 3)] == [None, "", " \t\n\x0b\r\n"]
    assert result[4].n_exact_lines == 0 and result[5].text.startswith("Z ")
    assert result[EDGE_CASE_IDS[-1]][1:] == ("", 1, 0)


def test_handles_empty_input(empty):
    assert dedup_lines(empty).count() == 0

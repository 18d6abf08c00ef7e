import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from heatwire.llm import line_dedup
from heatwire.llm.edit_distance import bounded_edit_distance
from heatwire.llm.line_dedup import LineMatchConfig, dedup_lines, find_similar_lines
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, id_order
from tests.support import assert_rows_equal, create_df

REPORT_COLUMNS = ["doc_id", "n_lines", "n_exact", "n_near", "text"]


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def apply_random_edits(rng, line, n_edits, alphabet="abé🙂 "):
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def generate_near_duplicate_lines(seed, size):
    rng = random.Random(seed)
    base_lines = [
        "".join(rng.choices("abcdé🙂 ", k=length)) for length in (8, 9, 10, 14, 25)
    ]
    return [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5))
        for _ in range(size)
    ]


def are_similar(left, right, config):
    is_candidate = (
        min(len(left), len(right)) >= config.min_length
        and abs(len(left) - len(right)) <= config.max_edits
    )
    return is_candidate and levenshtein(left, right) <= config.max_edits


def compute_expected_line_dedup(rows, config):
    seen = []
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        lines = (text or "").split("\n")
        kept_lines = []
        n_exact = 0
        n_near = 0
        for line in lines:
            if line in seen:
                n_exact += 1
            elif (
                line.strip(" \t\r\v\f")
                and config
                and any(are_similar(line, seen_line, config) for seen_line in seen)
            ):
                n_near += 1
            else:
                kept_lines.append(line)
            seen += [line] * bool(line.strip(" \t\r\v\f"))
        yield doc_id, len(lines), n_exact, n_near, "\n".join(kept_lines)


@pytest.mark.parametrize("max_edits", [0, 2, 5])
def test_bit_parallel_edit_distance_matches_reference(spark, max_edits):
    rng = random.Random(max_edits)
    left_strings = [
        "".join(rng.choices("ab🙂", k=rng.choice([0, 1, 3, 9, 90]))) for _ in range(600)
    ]
    pairs = [
        (left, apply_random_edits(rng, left, rng.randint(0, max_edits + 3)))
        for left in left_strings
    ]
    distance = bounded_edit_distance(col("a"), col("b"), max_edits)
    expected = [(*pair, min(levenshtein(*pair), max_edits + 1)) for pair in pairs]
    pairs_df = create_df(spark, [*pairs, (None, "a")], "a string, b string")
    assert_rows_equal(
        pairs_df.withColumn("distance", distance), [*expected, (None, "a", None)]
    )


@pytest.mark.parametrize(
    "matching",
    [LineMatchConfig(2, 9), LineMatchConfig(3, 8, crowd=2)],
    ids=["plain", "subdivided"],
)
def test_similarity_join_matches_brute_force(spark, matching):
    lines = list(dict.fromkeys(generate_near_duplicate_lines(1, 220)))
    expected_pairs = [
        (later, earlier)
        for earlier, later in combinations(lines, 2)
        if are_similar(earlier, later, matching)
    ]
    matches_df = find_similar_lines(
        create_documents_df(spark, enumerate(lines)), matching
    )
    assert len(expected_pairs) > 200
    assert_rows_equal(
        matches_df, [(*pair, levenshtein(*pair)) for pair in expected_pairs]
    )


def test_removes_later_duplicates_within_and_across_documents(
    spark, without_python_tasks
):
    lines = generate_near_duplicate_lines(2, 240)
    config = LineMatchConfig(2, 9, crowd=8)
    rows = [(-i, "\n".join([*lines[i::40], "", " "])) for i in range(40)]
    assert_rows_equal(
        dedup_lines(create_documents_df(spark, rows), config).select(REPORT_COLUMNS),
        compute_expected_line_dedup(rows, config),
    )


def test_avoids_all_pairs_comparison_for_templated_lines(spark, monkeypatch):
    rng = random.Random(0)
    original_join = line_dedup._meet
    pair_counts = []
    # Synthetic log lines with two variable fields.
    fields = [(rng.randbytes(4).hex(), rng.randbytes(4).hex()) for _ in range(3_000)]
    lines = [
        f"The request {request_id} was taken in and passed on as {forwarded_id}, and nothing failed"
        for request_id, forwarded_id in fields
    ]
    lines += [apply_random_edits(rng, line, 2, "xyz") for line in lines[:200]]

    def join_spy(entries_df, *args):
        pairs_per_key_df = entries_df.groupBy("key").agg(
            ((count("*") - 1) * count_if("indexed")).alias("n")
        )
        pair_counts.append(pairs_per_key_df.agg(F.sum("n")).first()[0])
        return original_join(entries_df, *args)

    monkeypatch.setattr(line_dedup, "_meet", join_spy)
    empty_docs_df = dedup_lines(create_documents_df(spark, enumerate(lines))).where(
        "text = ''"
    )
    assert_rows_equal(empty_docs_df.select("doc_id"), zip(range(3_000, 3_200)))
    assert pair_counts[0] < len(lines) ** 2 / 100


def test_handles_edge_cases(spark):
    long_line = "x" * 2_500 + "y" + "x" * 2_500
    expected = list(compute_expected_line_dedup(dict.fromkeys(EDGE_CASE_ROWS), None))
    expected += [row for row in expected if row[0] == 5] + [(8, 1, 0, 1, "")]
    assert_rows_equal(
        dedup_lines(
            create_documents_df(spark, [*EDGE_CASE_ROWS, (8, long_line)])
        ).select(REPORT_COLUMNS),
        expected,
    )


def test_rejects_config_that_allows_empty_segments():
    with pytest.raises(ValueError, match="min_length"):
        LineMatchConfig(max_edits=3, min_length=3)

"""Test operators that avoid collecting whole groups against brute force, with low thresholds to cover every code path."""

import random
import statistics
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyfold.operators import graphs
from tallyfold.operators.fitting import fit_marginals
from tallyfold.operators.medians import exact_median
from tallyfold.operators.running import running_totals
from tallyfold.operators.similarity import bounded_edit_distance, find_similar_texts
from tests.comparing import assert_same_rows, to_tuples

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_running_totals_cross_partition_boundaries(spark, settings):
    settings(NO_COALESCE_SETTINGS)
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), position, rng.randint(-5, 9))
        for position in range(600)
    ]
    expected = []
    for group in ("hot", "cold", None):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: -row[1]
        )
        sums = list(accumulate(amount for _, _, amount in group_rows))
        expected += [
            (*row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums)
        ]
    df = spark.createDataFrame(rows, "key string, place int, amount int")
    assert_same_rows(
        to_tuples(
            running_totals(df, ["key"], [F.desc("place")], so_far=F.col("amount"))
        ),
        expected,
    )


@pytest.mark.parametrize("max_values", [2, 100_000])
def test_medians_are_exact(spark, max_values):
    rng = random.Random(2)
    groups = {
        "even": [rng.lognormvariate(0, 3) for _ in range(30_000)],
        "odd": [rng.gauss(0, 1) for _ in range(9_001)],
        "ties": [float(rng.randint(0, 3)) for _ in range(5_000)],
        "two halves": [1.0] * 700 + [9.0] * 700,
        "tie at the bottom": [0.0] * 500 + [rng.random() for _ in range(500)],
        "tie at the top": [2.0] * 501 + [rng.random() for _ in range(500)],
        None: [4.0] * 300,
        **{
            str(size): [rng.random() for _ in range(size)]
            for size in (1, 2, 3, 4, 5, 255, 256, 257, 600)
        },
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "key string, value double")
    actual = set(to_tuples(exact_median(df, ["key"], "value", max_values)))
    assert actual == {
        (name, statistics.median(values), len(values))
        for name, values in groups.items()
    }


def test_resolve_chains_handles_long_chains_and_detects_cycles(spark):
    rng = random.Random(3)
    edges = {f"chain{step}": f"chain{step + 1}" for step in range(300)}
    edges |= {f"ring{step}": f"ring{(step + 1) % 16}" for step in range(16)}
    edges |= {
        "into ring": "ring3",
        "itself": "itself",
        "to itself": "itself",
        "nowhere": None,
        "to nowhere": "nowhere",
    }
    edges |= {str(node_id): str(rng.randrange(220)) for node_id in range(200)}

    def resolve_chain(start):
        visited = [start]
        while (target := edges.get(visited[-1])) not in (None, visited[-1]):
            if target in visited:
                return ("a", start, None, None, True)
            visited.append(target)
        return ("a", start, visited[-1], len(visited) - 1, False)

    rows = [*(("a", *edge) for edge in edges.items()), ("b", "chain0", "chain1")]
    df = spark.createDataFrame(rows, "kind string, source string, target string")
    expected = [*map(resolve_chain, edges), ("b", "chain0", "chain1", 1, False)]
    assert_same_rows(to_tuples(graphs.resolve_chains(df, ["kind"])), expected)


@pytest.mark.parametrize(
    "layout", [NO_COALESCE_SETTINGS, {}], ids=["spread", "together"]
)
def test_connected_components_on_path_star_and_random_graphs(spark, settings, layout):
    settings(layout)
    rng = random.Random(4)
    path = rng.sample([f"p{node_id}" for node_id in range(300)], 300)
    edges = [
        *pairwise(path),
        *(("hub", f"{prefix}{spoke}") for spoke in range(150) for prefix in "añ"),
    ]
    edges += [(str(rng.randrange(400)), str(rng.randrange(400))) for _ in range(220)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]

    df = spark.createDataFrame(
        [*edges, ("alone", None)], "source string, target string"
    )
    assert_same_rows(to_tuples(graphs.connected_components(df)), expected)


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        curr_row = [i]
        for j, right_char in enumerate(right, 1):
            curr_row.append(
                min(
                    curr_row[-1] + 1,
                    prev_row[j] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


@hypothesis_settings(database=None, deadline=None, max_examples=500)
@given(st.text("ab", max_size=7), st.text("ab", max_size=7))
def test_bounded_edit_distance(first, second):
    assert bounded_edit_distance(first, second) == min(edit_distance(first, second), 3)


@pytest.mark.parametrize("crowded", [4, 1_000])
def test_find_similar_texts_returns_all_pairs_within_max_distance(spark, crowded):
    rng = random.Random(5)
    texts = {
        rng.choice(["", "COMERCIAL"])
        + "".join(rng.choices("ABÑ", k=rng.randint(0, 7)))
        + rng.choice(["", "SA"])
        for _ in range(350)
    }
    sorted_texts = sorted(texts, key=lambda text: (len(text), text))
    distances = (
        (*pair, edit_distance(*pair))
        for pair in combinations(sorted_texts, 2)
        if len(pair[1]) - len(pair[0]) < 3
    )
    actual_df = find_similar_texts(
        spark.createDataFrame([(text,) for text in texts], "text string"), crowded
    )
    assert_same_rows(to_tuples(actual_df), [pair for pair in distances if pair[2] <= 2])


def test_find_similar_texts_does_not_truncate_long_texts(spark):
    text = "".join(random.Random(6).choices("ABCDEFG", k=30_000))
    variants = [text, "x" + text[1:-1], text[:-3] + "xyz"]
    actual_df = find_similar_texts(
        spark.createDataFrame([(variant,) for variant in variants], "text string")
    )
    assert to_tuples(actual_df) == [(variants[1], text, 2)]


@pytest.mark.parametrize("max_cells", [3, 1_000], ids=["by joins", "in tasks"])
def test_fit_marginals_scales_rows_then_columns(spark, max_cells):
    matrix, row_targets, col_targets = (
        np.array([[1.0, 4, 0], [3, 2, 5]]),
        np.array([30.0, 70]),
        np.array([20.0, 45, 35]),
    )
    nonzero_indices = list(zip(*map(np.ndarray.tolist, matrix.nonzero())))
    cells = [
        (
            "large",
            i,
            j,
            float(matrix[i, j]),
            float(row_targets[i]),
            float(col_targets[j]),
        )
        for i, j in nonzero_indices
    ]
    for _ in range(2):
        matrix *= (row_targets / matrix.sum(axis=1))[:, None]
        matrix *= col_targets / matrix.sum(axis=0)

    df = spark.createDataFrame(
        [*cells, ("small", 0, 0, 1.0, 6.0, 6.0)],
        ["key", "i", "j", "v", "line", "column"],
    )
    fitted_df = fit_marginals(
        df, "key", "v", {"i": "line", "j": "column"}, sweeps=2, max_cells=max_cells
    )
    expected = [
        *(("large", i, j, float(matrix[i, j])) for i, j in nonzero_indices),
        ("small", 0, 0, 6.0),
    ]
    assert_same_rows(to_tuples(fitted_df.drop("line", "column")), expected)

import random

from marketmill.llm import jobs
from marketmill.llm.components import find_connected_components, relabel
from marketmill.llm.frames import Workspace
from marketmill.llm.near_duplicates import find_near_duplicates, plan_search
from tests.comparison import assert_same_rows
from tests.llm.brute_force import near_duplicates
from tests.llm.corpus import apply_random_edits, generate_words, read_rows


def test_groups_match_all_pairs_comparison(spark, corpus):
    assert_same_rows(
        jobs.near_dedup(spark, corpus), near_duplicates(read_rows(corpus), 2)
    )


def test_finds_all_near_duplicates_in_large_nodes_chains_and_at_threshold(table):
    rng = random.Random(5)
    template = " ".join(generate_words(rng, 100))
    chain_words = generate_words(rng, 400)
    unique_words = [f"w{index}" for index in range(200)]
    # Template variants have similarities near the threshold, so large nodes contain many connected components.
    texts = [apply_random_edits(rng, template, rng.randint(2, 5)) for _ in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(words)
        for words in (
            unique_words[:81],
            unique_words[:101],
            unique_words[99:179],
            unique_words[99:],
        )
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = find_near_duplicates(
        table(rows, "doc_id long, text string"), shingle_words=2, node_size=16
    )
    expected = near_duplicates(rows, 2)
    assert_same_rows(result.labelled().drop("text"), expected)
    assert_same_rows(
        result.survivors(),
        [
            row
            for row, (*_, is_canonical) in zip(rows, expected, strict=True)
            if is_canonical
        ],
    )


def test_higher_recall_requires_more_trees():
    assert (
        plan_search(0.8, 0.9)[0]
        < plan_search(0.8, 0.999)[0]
        < plan_search(0.7, 0.999)[0]
    )
    assert plan_search(1, 0.999)[0] == 1


def test_connected_components_of_shuffled_path_and_star_graphs(spark, table):
    path = random.Random(1).sample(range(12), 12)
    edges = [
        *zip(path, path[1:], strict=False),
        *((99, leaf) for leaf in range(50, 60)),
        (70, 70),
    ]
    nodes = table(
        [(node, node) for node in (*range(12), 55, 99, 70)], "node long, root long"
    )
    with Workspace(spark) as workspace:
        roots = relabel(
            nodes,
            "root",
            find_connected_components(table(edges, "left long, right long"), workspace),
        )
        assert_same_rows(
            roots, [*((node, 0) for node in range(12)), (55, 50), (99, 50), (70, 70)]
        )

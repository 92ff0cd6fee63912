import random

from halfstar.llm.components import connected_components
from tests.llm.corpus import reference_connected_components
from tests.support import collect_sorted_rows


def test_converges_on_shuffled_chain_and_star_graph_across_many_tasks(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-300, 300), 400)
    edges = [*zip(chain, chain[1:]), *((2**62, leaf) for leaf in range(1000, 1300))]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    actual = connected_components(spark.createDataFrame(edges), links_per_task=200)
    expected = reference_connected_components(
        sorted({node for edge in edges for node in edge}), edges
    )
    assert (collect_sorted_rows(actual.table), actual.rows) == (
        sorted(expected.items()),
        len(expected),
    )


def test_handles_nulls_self_loops_duplicate_edges_and_empty_input(spark):
    edges_df = spark.createDataFrame(
        [(3, 2), (3, 2), (2, 1), (7, 7), (None, 9)], "x int, y int"
    )
    assert collect_sorted_rows(connected_components(edges_df).table) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (7, 7),
    ]
    assert connected_components(edges_df.limit(0)).rows == 0

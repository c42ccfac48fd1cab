"""Components of small graphs whose answer is plain to see."""

from riffbase.llm import graph
from riffbase.llm.graph import connected_components
from riffbase.session import materialise


def test_components_of_chain_star_and_loop(spark):
    chain = [(i + 1, i) for i in range(10, 30)]
    star = [(100, i) for i in range(101, 140)] + [(139, 50)]
    rows = [*chain, *chain[:3], *star, (7, 7), (8, 9)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 31), 10), **dict.fromkeys([50, *range(100, 140)], 50), 8: 8, 9: 8}


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_work_on_a_long_path_grows_with_its_edges(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph, "materialise", lambda rows: written.append(materialise(rows)) or written[-1])
    found = connected_components(spark.range(1, 3000).selectExpr("id AS a", "id - 1 AS b")).collect()
    assert len(found) == 3000 and {r.component for r in found} == {0}
    assert sum(rows.count() for rows in written) < 8 * 3000

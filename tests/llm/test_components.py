"""Connected components of chains, stars and odd links."""

from tardyjet.llm.components import components_within, connected_components


def test_chain_star_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1200)]
    odd = [(5, 5), (None, 7), (7, None), (20, 10), (10, 20), (20, 10)]
    found = connected_components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect()
    expected = {i: 100 for i in range(100, 401)} | {i: 1000 for i in range(1000, 1200)} | {10: 10, 20: 10}
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_large_group_is_linked_without_comparing_all_pairs(spark):
    # node 0 is like no other one
    members = spark.range(400).selectExpr("1L as key", "id as node")
    compared = []

    def similar(pairs):
        compared.append(pairs.count())
        return pairs.where("a > 0 and b > 0")

    found = {r.node: r.component for r in components_within(members, similar, "test-groups").collect()}
    assert found.pop(0, 0) == 0
    assert found == dict.fromkeys(range(1, 400), 1)
    assert sum(compared) < 20 * 400

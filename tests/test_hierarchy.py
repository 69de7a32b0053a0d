"""Tree walks over loops and long chains."""

from __future__ import annotations

from starfeed.operators.hierarchy import paths_beside_loops, subtree_totals, tree_paths


def test_loops_and_long_chains_are_walked_in_few_steps(spark):
    chain = [(i, i - 1 if i else None) for i in range(1000)]
    loop = [(2000, 2001), (2001, 2000), (2002, 2001), (2003, 2002), (2100, 2100), (2200, 9999)]
    crowd = [(10_000 + i, 0) for i in range(4000)]
    nodes = spark.createDataFrame(chain + loop + crowd, "k long, p long")
    paths = tree_paths(nodes, "k", "p").persist()
    got = {r["k"]: r for r in paths.collect()}
    assert len(got) == len(chain + loop + crowd)
    assert got[999]["Path"] == list(range(1000)) and (got[999]["RootKey"], got[999]["Depth"]) == (0, 999)
    assert all((got[k]["RootKey"], got[k]["Depth"], got[k]["Path"]) == (None,) * 3 for k in (2000, 2001, 2002, 2003, 2100))
    assert got[2200]["Path"] == [2200] and got[10_007]["Path"] == [0, 10_007]
    own = nodes.selectExpr("k", "cast(1 as decimal(19,4)) AS v").where("k <> 5")
    totals = {r["k"]: (r["team_total"], r["team_size"]) for r in subtree_totals(paths, "k", own, "v").collect()}
    assert totals[0] == (4999, 4999) and totals[5] == (994, 994) and totals[999] == (1, 0) and totals[2000] == (1, 0)


def test_teams_below_a_loop_are_counted(spark):
    parents = {1: 2, 2: 1, 3: 2, 4: 3, 5: 4, 6: 6, 7: 6, 8: None, 9: 8, 10: 12, 11: 10, 12: 11}
    nodes = spark.createDataFrame(list(parents.items()), "k long, p long")
    own = nodes.selectExpr("k", "cast(k as decimal(19,4)) AS v")
    totals = {r["k"]: (r["team_total"], r["team_size"])
              for r in subtree_totals(paths_beside_loops(nodes, "k", "p"), "k", own, "v").collect()}
    assert totals == {1: (1, 0), 2: (14, 3), 3: (12, 2), 4: (9, 1), 5: (5, 0), 6: (13, 1), 7: (7, 0), 8: (17, 1), 9: (9, 0),
                      10: (10, 0), 11: (11, 0), 12: (12, 0)}

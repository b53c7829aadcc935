import random

from postlake.operators.rare_members import rare_links


def _components(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_similar_sets_stay_connected_and_boilerplate_falls_apart(spark):
    made, frame = random.Random(3), list(range(1000, 1060))
    rows, n_templates = [], 300
    for i in range(n_templates):  # 60 common members and 60 of their own: a third alike
        rows.append((1, f"t{i:03}", frame + [10**6 + 100 * i + k for k in range(60)]))
    for i in range(40):  # a set and a copy with a few members changed
        base = made.sample(range(10**8), made.choice([1, 4, 9, 50]))
        changed = [10**9 + i, *base[1:]] if len(base) >= 9 else base
        rows += [(2, f"a{i:02}", base), (2, f"b{i:02}", changed)]
    rows.append((2, "empty", []))
    made.shuffle(rows)
    links = rare_links(spark.createDataFrame(rows, "`group` bigint, node string, members array<bigint>"), 0.8).collect()
    root = _components([r[1] for r in rows], links)
    assert all(root[f"a{i:02}"] == root[f"b{i:02}"] for i in range(40))
    assert len({root[f"t{i:03}"] for i in range(n_templates)}) == n_templates and root["empty"] == "empty"


def test_equal_sets_of_different_groups_are_not_connected(spark):
    rows = [(1, "a", [1, 2, 3]), (2, "b", [1, 2, 3])]
    assert rare_links(spark.createDataFrame(rows, "`group` bigint, node string, members array<bigint>"), 0.8).isEmpty()

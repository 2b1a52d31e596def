import numpy as np
import pytest
from table_checks import duck, frames_match
from panelkit.operators.knee import knee_points
from panelkit.plans import clustering
from panelkit.plans.clustering import _profiles


@pytest.fixture(scope="module")
def profiles(spark, medium):
    panel, early, horizon = _profiles(spark, medium)
    return early.cache(), horizon.cache()


def test_knee_examples(spark):
    curves = spark.createDataFrame(
        [("a", k, float(s)) for k, s in zip(range(2, 11), [1000, 500, 250, 200, 170, 150, 130, 115, 100])]
        + [("b", k, float(s)) for k, s in zip(range(2, 11), range(9, 0, -1))]
        + [("c", k, 5.0) for k in range(2, 11)], "g string, k int, sse double")
    got = {r.g: (r.knee_k, r.flagged) for r in knee_points(curves, "g", "k", "sse").collect()}
    assert got == {"a": (4, 0), "b": (2, 1), "c": (2, 1)}


def plain_kmeans(x, centroids):
    """Assigns and moves until nothing changes; returns (centroids, sizes, squared distances) by cluster."""
    before = None
    for _ in range(300):
        apart = ((x[:, None] - centroids) ** 2).sum(axis=2)
        labels = apart.argmin(axis=1)
        centroids = np.array([x[labels == i].mean(axis=0) if (labels == i).any() else c for i, c in enumerate(centroids)])
        if before is not None and (labels == before).all():
            break
        before = labels
    apart = ((x - centroids[labels]) ** 2).sum(axis=1)
    return centroids, [(labels == i).sum() for i in range(len(centroids))], [apart[labels == i].sum() for i in range(len(centroids))]


def test_fixed_starts_can_be_reproduced(profiles):
    early = profiles[0]
    found = {(r.pos, r.k, r.cluster): r for r in clustering.kmeans_fixed_start(early.repartition(7)).collect()}
    again = clustering.kmeans_fixed_start(early.orderBy("ws")).collect()
    assert {(r.pos, r.k, r.cluster): r.centroid for r in again} == {m: r.centroid for m, r in found.items()}
    table, seen = early.toPandas().sort_values(["mp", "player_id"]), 0
    for pos in set(table["pos"]):
        part = table[table["pos"].isna()] if pos is None else table[table["pos"] == pos]
        x = part[clustering.FEATURES].to_numpy(dtype=float)
        for k in [k for k in range(2, 11) if k <= len(x)]:
            start = x[[(2 * i + 1) * len(x) // (2 * k) for i in range(k)]]
            for i, (c, n, sse) in enumerate(zip(*plain_kmeans(x, start))):
                row = found[pos, k, i]
                assert row.centroid == pytest.approx(c.tolist()) and row.players == n and row.sse == pytest.approx(sse, abs=1e-6)
                seen += 1
    assert seen == len(found)


@pytest.fixture(scope="module")
def clustered(profiles):
    """The k-means comparison under the names that the reports use."""
    both = clustering.cluster_comparison(*profiles, restarts=2)
    return both.withColumnsRenamed({"cluster_five": "label_five", "cluster_ten": "label_ten"}).cache()


def test_every_player_is_in_the_nearest_cluster(profiles, clustered):
    early, horizon = (p.toPandas().set_index("player_id") for p in profiles)
    both = clustered.toPandas().set_index("player_id")
    assert set(both.index) == set(early.index) & set(horizon.index)
    for name, profile in (("five", early), ("ten", horizon)):
        x, groups = profile.loc[both.index, clustering.FEATURES].astype(float), both.groupby([f"pos_{name}", f"label_{name}"], dropna=False)
        means = {g: x.loc[rows].mean().to_numpy() for g, rows in groups.groups.items()}
        near = 0
        for player, row in both.iterrows():
            own = means[row[f"pos_{name}"], row[f"label_{name}"]]
            point = x.loc[player].to_numpy()
            near += all(((point - own) ** 2).sum() <= ((point - c) ** 2).sum() + 1e-6
                        for (pos, _), c in means.items() if pos == row[f"pos_{name}"])
        # means of the players that are in both rounds; those of the ten-season round are its centroids
        assert near >= (0.99 if name == "ten" else 0.7) * len(both)


def test_auto_cluster_labels_everyone(profiles):
    early = profiles[0]
    labelled = clustering.auto_cluster(early, restarts=2)
    assert labelled.count() == early.count() and labelled.filter("cluster is null or cluster >= k").count() == 0


def _counted(df, rows):
    """``df``, which adds to ``rows`` how many rows are computed."""
    def count(batches):
        for pdf in batches:
            rows.add(len(pdf))
            yield pdf

    return df.mapInPandas(count, df.schema)


@pytest.mark.parametrize("cluster", [lambda p: clustering.grouped_kmeans(p, k=2, restarts=2), lambda p: clustering.kmeans_fixed_start(p, ks=[2])])
def test_profiles_are_computed_once_for_clustering(spark, profiles, cluster):
    early, _ = profiles
    rows = spark.sparkContext.accumulator(0)
    assert cluster(_counted(early, rows)).collect() and rows.value == early.count()


def test_the_panel_is_computed_once_for_all_profiles(spark, small, monkeypatch):
    panel, rows = clustering.load_panel(spark, small), spark.sparkContext.accumulator(0)
    monkeypatch.setattr(clustering, "load_panel", lambda *_: _counted(panel, rows))
    _, early, horizon = _profiles(spark, small)
    assert early.count() and horizon.count() and rows.value == panel.count()

"""Clustering players within positions, and how the clusters change.

Round one clusters early profiles (first five seasons); round two clusters
ten-season profiles (veterans, plus active players completed by forecasts).
In each round k is chosen per position at the knee of the SSE curve over
k = 2..10, and every player is labelled with a cluster of its position.
Features are the 20 metric means, the honour flag, six award counts and
their total, unscaled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.kmeans import KMeansModels, assign_clusters, assign_models, fit_grouped_kmeans, sse_table
from panelkit.operators.knee import knee_points
from panelkit.operators.silhouette import silhouettes
from panelkit.plans.panel import load_panel
from panelkit.plans.profiles import early_profile, horizon_profile, projected_profile, run_early_profile, veteran_profile
from panelkit.schema import AWARD_COUNT_COLUMNS, PROFILE_METRICS
from panelkit.sources import read_table, run_dir
from panelkit.sources.csv import read_csv, write_csv
from panelkit.sources.locations import stored

FEATURES = PROFILE_METRICS + ["hof"] + AWARD_COUNT_COLUMNS + ["total_awards"]
SWEEP_KS = list(range(2, 11))
REPORTED = ["per", "dws", "ows", "tov_pct"]


def kmeans_sweep(profile: DataFrame, ks=SWEEP_KS, restarts: int = 10, seed: int = 42):
    """Fit every k per position; returns (models, (pos, k, sse, iterations, converged))."""
    models = fit_grouped_kmeans(profile, "pos", "player_id", FEATURES, ks, restarts=restarts, seed=seed)
    curve = sse_table(profile.sparkSession, models, "pos", profile.schema["pos"].dataType)
    return models, curve


def _k_of_position(ks: dict) -> Column:
    """The number of clusters of each row's position; null is a position too."""
    return F.coalesce(F.lit(None).cast("int"), *[F.when(F.col("pos").eqNullSafe(pos), F.lit(k)) for pos, k in ks.items()])


def grouped_kmeans(profile: DataFrame, k: int = 5, restarts: int = 10, seed: int = 42) -> DataFrame:
    """Label every player with a cluster of its position at a fixed k. The profile is stored, as for ``auto_cluster``."""
    profile = stored(profile.select("player_id", "pos", *FEATURES), "profile")
    models = fit_grouped_kmeans(profile, "pos", "player_id", FEATURES, [k], restarts=restarts, seed=seed)
    chosen = {g: c for (g, kk), c in models.centroids.items()}
    ks = {g: kk for (g, kk) in models.centroids}
    labelled = assign_clusters(profile, "pos", FEATURES, chosen)
    return labelled.select("player_id", "pos", _k_of_position(ks).alias("k"), "cluster")


def centroids_at_knees(models: KMeansModels, curve: DataFrame, group: str) -> dict:
    """The centroids of each group at the knee of its SSE curve."""
    knees = knee_points(curve, group, "k", "sse").collect()
    return {r[group]: models.centroids[r[group], r["knee_k"]] for r in knees}


def auto_cluster(profile: DataFrame, restarts: int = 10, seed: int = 42) -> DataFrame:
    """Sweep k per position, take the knee, and label each player.

    Reports player_id, cluster, the four reported metrics, pos and the k used. The profile is stored, so
    that the fit and the labels read one computation of it.
    """
    profile = stored(profile.select("player_id", "pos", *FEATURES), "profile")
    chosen = centroids_at_knees(*kmeans_sweep(profile, restarts=restarts, seed=seed), "pos")
    labelled = assign_clusters(profile, "pos", FEATURES, chosen)
    return labelled.select("player_id", F.col("cluster").cast("long"), *REPORTED, "pos",
                           _k_of_position({pos: len(c) for pos, c in chosen.items()}).alias("k"))


def both_rounds(early: DataFrame, horizon: DataFrame) -> DataFrame:
    """The profiles of both rounds, 'five' and 'ten', in one stored table; ``current`` is null in the first."""
    columns = ["player_id", "pos", *FEATURES]
    return stored(early.select(F.lit("five").alias("round"), *columns, F.lit(None).cast("int").alias("current"))
                  .union(horizon.select(F.lit("ten"), *columns, "current")), "profiles")


def _round_and_position() -> Column:
    return F.struct("round", "pos")


def _sweep_rounds(profiles: DataFrame, restarts: int, seed: int) -> tuple[KMeansModels, DataFrame]:
    """Fit every k for each position of both rounds at once; the groups are (round, pos)."""
    group = _round_and_position()
    models = fit_grouped_kmeans(profiles, group, "player_id", FEATURES, SWEEP_KS, restarts=restarts, seed=seed)
    return models, sse_table(profiles.sparkSession, models, "cell", profiles.select(group.alias("cell")).schema["cell"].dataType)


def cluster_comparison(early: DataFrame, horizon: DataFrame, restarts: int = 10, seed: int = 42) -> DataFrame:
    """Each player's cluster, reported metrics and position in both rounds,
    plus ``current`` (1 for active players whose ten seasons are projected).
    Players present in only one round drop out."""
    profiles = both_rounds(early, horizon)
    chosen = centroids_at_knees(*_sweep_rounds(profiles, restarts, seed), "cell")
    five, ten = (
        assign_clusters(profiles.filter(F.col("round") == name), _round_and_position(), FEATURES, chosen)
        .select("player_id", F.col("cluster").cast("long").alias(f"cluster_{name}"), *[F.col(m).alias(f"{m}_{name}") for m in REPORTED],
                F.col("pos").alias(f"pos_{name}"), *(["current"] if name == "ten" else [])) for name in ("five", "ten"))
    return ten.join(five, "player_id").select(
        "player_id", "cluster_ten", *[f"{m}_ten" for m in REPORTED], "pos_ten",
        "cluster_five", *[f"{m}_five" for m in REPORTED], "pos_five", "current")


SWEEP_SILHOUETTE_SCHEMA = ("round string, pos string, k int, players long, centroids array<array<double>>, sse double, "
                           "silhouette double")


def sweep_silhouette(early: DataFrame, horizon: DataFrame, restarts: int = 10, seed: int = 42) -> DataFrame:
    """Every clustering of the k sweep in both rounds, with its centroids, SSE and silhouette.

    The distances between players are computed once for all values of k. Groups of fewer distinct players
    than k have no clustering at that k.
    """
    profiles = both_rounds(early, horizon)
    models, _ = _sweep_rounds(profiles, restarts, seed)
    names = {f"k{k}": k for k in SWEEP_KS}
    labelled = assign_models(profiles, _round_and_position(), FEATURES,
                             {name: {g: c for (g, kk), c in models.centroids.items() if kk == k} for name, k in names.items()})
    scores = {(r["name"], names[r["labelling"]]): r["silhouette"]
              for r in silhouettes(labelled, _round_and_position(), "player_id", FEATURES, list(names)).collect()}
    rows = [(*g, k, int(models.sizes[g, k].sum()), c.tolist(), models.sse[g, k], scores[g, k])
            for (g, k), c in models.centroids.items() if k in SWEEP_KS]
    return profiles.sparkSession.createDataFrame(rows, SWEEP_SILHOUETTE_SCHEMA)


def kmeans_fixed_start(profile: DataFrame, ks=SWEEP_KS) -> DataFrame:
    """The clusters of each position and k from evenly spaced starting players, which any run reproduces.

    Players are ordered by minutes played and id; cluster i of k starts at the player (2i + 1) / 2k of the
    way. One row per cluster: its players, centroid and squared distances.
    """
    profile = stored(profile.select("player_id", "pos", *FEATURES), "profile")
    models = fit_grouped_kmeans(profile, "pos", "player_id", FEATURES, ks, spaced=True)
    rows = [(pos, k, i, int(models.sizes[pos, k][i]), c.tolist(), float(models.errors[pos, k][i]))
            for (pos, k), centroids in models.centroids.items() for i, c in enumerate(centroids)]
    schema = T.StructType([profile.schema["pos"], *T.StructType.fromDDL(
        "k int, cluster int, players long, centroid array<double>, sse double")])
    return profile.sparkSession.createDataFrame(rows, schema)


# Column names of the exported comparison, as the dashboard reads them.
EXPORT_COLUMNS = {
    "player_id": "F1", "player": "Player",
    "cluster_ten": "Clusters_init_Ten", "per_ten": "PER_Ten", "dws_ten": "DWS_Ten", "ows_ten": "OWS_Ten",
    "tov_pct_ten": "TOV%_Ten", "pos_ten": "Pos_Ten",
    "cluster_five": "Clusters_init_Five", "per_five": "PER_Five", "dws_five": "DWS_Five",
    "ows_five": "OWS_Five", "tov_pct_five": "TOV%_Five", "pos_five": "Pos_Five", "current": "Current",
}


def export_comparison(spark: SparkSession, comparison: DataFrame, panel: DataFrame, path: str) -> DataFrame:
    """Write the comparison as a headed CSV with the dashboard's fifteen
    columns: F1 is the player key and Player the name of the player's latest
    season."""
    latest = panel.groupBy("player_id").agg(F.max(F.struct("season", "player")).alias("__l")) \
        .select("player_id", F.col("__l.player").alias("player"))
    named = comparison.join(latest, "player_id", "left")
    out = named.select(*[F.col(c).alias(n) for c, n in EXPORT_COLUMNS.items()])
    write_csv(out.orderBy("F1"), path)
    return read_csv(spark, path, out.schema)


def _profiles(spark: SparkSession, root: str):
    """(panel, early profiles, horizon profiles); the panel is stored, since all profiles are computed from it."""
    panel = stored(load_panel(spark, root), "panel")
    hof = read_table(spark, root, "hall_of_fame")
    awards = read_table(spark, root, "award_rows")
    early = early_profile(panel, hof, awards)
    horizon = horizon_profile(projected_profile(panel), veteran_profile(panel, hof), awards)
    return panel, early, horizon


def run_kmeans_sweep(spark: SparkSession, root: str) -> DataFrame:
    return kmeans_sweep(stored(run_early_profile(spark, root), "profile"))[1]


def run_grouped_kmeans(spark: SparkSession, root: str) -> DataFrame:
    return grouped_kmeans(run_early_profile(spark, root))


def run_auto_cluster(spark: SparkSession, root: str) -> DataFrame:
    return auto_cluster(run_early_profile(spark, root))


def run_cluster_comparison(spark: SparkSession, root: str) -> DataFrame:
    _, early, horizon = _profiles(spark, root)
    return cluster_comparison(early, horizon)


def run_results_export(spark: SparkSession, root: str) -> DataFrame:
    panel, early, horizon = _profiles(spark, root)
    return export_comparison(spark, cluster_comparison(early, horizon), panel, run_dir(spark, "results-csv"))


def run_sweep_silhouette(spark: SparkSession, root: str) -> DataFrame:
    _, early, horizon = _profiles(spark, root)
    return sweep_silhouette(early, horizon)


def run_kmeans_fixed_start(spark: SparkSession, root: str) -> DataFrame:
    return kmeans_fixed_start(run_early_profile(spark, root))

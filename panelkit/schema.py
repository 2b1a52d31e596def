"""Column lists, declared table schemas and category maps shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Metric cells of an advanced-statistics line, in page order, without the two
# empty spacer columns.
LINE_METRICS = [
    "mp", "per", "ts_pct", "x3par", "ftr", "orb_pct", "drb_pct", "trb_pct",
    "ast_pct", "stl_pct", "blk_pct", "tov_pct", "usg_pct", "ows", "dws", "ws",
    "ws_48", "obpm", "dbpm", "bpm", "vorp",
]

# Metrics used by profiles, forecasts and clustering (every line metric but vorp).
PROFILE_METRICS = [m for m in LINE_METRICS if m != "vorp"]

# Cells of a statistics-table row after the rank cell, in page order.
PAGE_ROW_COLUMNS = [
    "player", "pos", "age", "tm", "g", "mp", "per", "ts_pct", "x3par", "ftr",
    "orb_pct", "drb_pct", "trb_pct", "ast_pct", "stl_pct", "blk_pct", "tov_pct",
    "usg_pct", "blank_a", "ows", "dws", "ws", "ws_48", "blank_b", "obpm", "dbpm",
    "bpm", "vorp",
]

# Columns of the clean panel, in output order.
PANEL_COLUMNS = ["player_id", "season", "player", "pos", "tm", "age", "g"] + LINE_METRICS + ["tenure"]

PANEL_SCHEMA = T.StructType(
    [T.StructField("player_id", T.LongType()), T.StructField("season", T.StringType()),
     T.StructField("player", T.StringType()), T.StructField("pos", T.StringType()),
     T.StructField("tm", T.StringType()), T.StructField("age", T.DoubleType()),
     T.StructField("g", T.DoubleType())]
    + [T.StructField(m, T.DoubleType()) for m in LINE_METRICS]
    + [T.StructField("tenure", T.LongType())]
)

# The six individual awards, in the order their counts are reported.
AWARDS = ["mvp", "finals_mvp", "roy", "mip", "dpoy", "smoy"]
AWARD_COUNT_COLUMNS = [f"{a}_count" for a in AWARDS]

# Hybrid positions folded into one position before the early clustering round.
EARLY_POSITION_RECODE = {"F-C": "PF", "F-G": "SF", "G-F": "SG"}

# Hybrid positions folded into one position before the ten-season clustering round.
HORIZON_POSITION_RECODE = {
    "C-PF": "C", "SF-SG": "SF", "SG-SF": "SG", "SG-PG": "SG", "PF-SF": "PF", "PF-C": "PF",
}

# Role tags that follow a name on the honours page, replaced in this order.
HONOUR_ROLE_TAGS = ["WNBA", "Player", "Int'l", "CBB", "NBL", "Coach"]

BOX_STATS = [
    "g", "gs", "age", "mp", "fg", "fga", "fg_pct", "x3p", "x3pa", "x3p_pct", "x2p",
    "x2pa", "x2p_pct", "efg_pct", "ft", "fta", "ft_pct", "orb", "drb", "trb", "ast",
    "stl", "blk", "tov", "pf", "pts",
]

LEAGUE_AVERAGE_DOUBLES = [
    "age", "mp", "fg", "fga", "x3p", "x3pa", "ft", "fta", "orb", "drb", "trb", "ast",
    "stl", "blk", "tov", "pf", "pts", "fg_pct", "x3p_pct", "ft_pct", "pace", "efg_pct",
    "tov_pct", "orb_pct", "ft_fga", "ortg",
]


def _fields(spec):
    kinds = {"long": T.LongType(), "string": T.StringType(), "double": T.DoubleType(),
             "int": T.IntegerType(), "timestamp": T.TimestampNTZType()}
    return T.StructType([T.StructField(n, kinds[k]) for n, k in spec])


# Raw lines are read with every scraped cell as text. Capture times are stored
# as wall-clock UTC without a zone, so they are read as timestamp_ntz and do not
# shift with the session time zone.
STAT_LINES_SCHEMA = _fields(
    [("line_id", "long"), ("season", "string"), ("lg", "string"), ("player_id", "long")]
    + [(c, "string") for c in PAGE_ROW_COLUMNS]
    + [("fetched_at", "timestamp")]
)

BOX_LINES_SCHEMA = _fields(
    [("box_id", "long"), ("player_id", "long"), ("name", "string"), ("season", "string"),
     ("tm", "string"), ("mp", "string")]
    + [(c, "double") for c in BOX_STATS if c != "mp"]
)

AWARD_ROWS_SCHEMA = _fields(
    [("award", "string"), ("division", "string"), ("season", "string"), ("player", "string"),
     ("player_id", "long"), ("count_text", "string")]
)

HALL_OF_FAME_SCHEMA = _fields(
    [("hof_id", "long"), ("inducted", "string"), ("name", "string"), ("category", "string"),
     ("player_id", "long")]
)

TEAM_SELECTIONS_SCHEMA = _fields(
    [("selection_id", "long"), ("kind", "string"), ("lg", "string"), ("division", "string"),
     ("season", "string"), ("tier", "string"), ("votes", "string")]
    + [(f"slot_{i}", "string") for i in range(1, 6)]
)

LEAGUE_AVERAGES_SCHEMA = _fields(
    [("row_no", "long"), ("season", "string"), ("lg", "string"), ("ht", "string"),
     ("wt", "long"), ("g", "long")]
    + [(c, "double") for c in LEAGUE_AVERAGE_DOUBLES]
)

WEB_PAGES_SCHEMA = _fields(
    [("page_id", "long"), ("url", "string"), ("fetched_at", "timestamp"), ("status", "int"),
     ("html", "string")]
)

EXCLUSIONS_SCHEMA = _fields(
    [("exclusion_id", "long"), ("scope", "string"), ("player_id", "long"), ("player", "string"),
     ("pos_five", "string"), ("pos_ten", "string")]
)

TABLE_SCHEMAS = {
    "stat_lines": STAT_LINES_SCHEMA,
    "box_lines": BOX_LINES_SCHEMA,
    "award_rows": AWARD_ROWS_SCHEMA,
    "hall_of_fame": HALL_OF_FAME_SCHEMA,
    "team_selections": TEAM_SELECTIONS_SCHEMA,
    "league_averages": LEAGUE_AVERAGES_SCHEMA,
    "web_pages": WEB_PAGES_SCHEMA,
    "exclusions": EXCLUSIONS_SCHEMA,
}

from table_checks import assert_matches_sql

from panelkit.plans import panel, profiles


def test_panel_matches_sql(spark, medium):
    assert_matches_sql(panel.load_panel(spark, medium), panel.PANEL_SQL, medium, ["player_id", "season"])


def test_stored_panel_round_trips(spark, small):
    stored = panel.run_panel_build(spark, small)
    assert_matches_sql(stored, panel.PANEL_SQL, small, ["player_id", "season"])


def test_award_tally(spark, medium):
    assert_matches_sql(profiles.run_award_tally(spark, medium), profiles.AWARD_TALLY_SQL, medium, ["name"])


def test_honoree_list(spark, medium):
    assert_matches_sql(profiles.run_honoree_list(spark, medium), profiles.HONOREE_LIST_SQL, medium, ["hof_id"])


def test_early_profile(spark, medium):
    assert_matches_sql(profiles.run_early_profile(spark, medium), profiles.EARLY_PROFILE_SQL, medium, ["player_id"])


def test_veteran_profile(spark, medium):
    assert_matches_sql(profiles.run_veteran_profile(spark, medium), profiles.VETERAN_PROFILE_SQL, medium,
                       ["player_id"])


def test_projected_profile(spark, medium):
    assert_matches_sql(profiles.run_projected_profile(spark, medium), profiles.PROJECTED_PROFILE_SQL, medium,
                       ["player_id"], tol=1e-6)


def test_profiles_on_odd_tables(spark, odd):
    assert_matches_sql(profiles.run_early_profile(spark, odd), profiles.EARLY_PROFILE_SQL, odd, ["player_id"])
    assert_matches_sql(profiles.run_veteran_profile(spark, odd), profiles.VETERAN_PROFILE_SQL, odd, ["player_id"])

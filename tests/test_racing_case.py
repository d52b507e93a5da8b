"""The racing jobs on the hand-made archive of ``racing_case``."""

from __future__ import annotations

import pytest

from pitwall.plans import entries, features, reports
from racing_case import EXPECTED, TARGET_NAME, write_case


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    return write_case(spark, str(tmp_path_factory.mktemp("racing-case")))


def _by_race_driver(df, column):
    return {(r["raceId"], r["driverId"]): r[column] for r in df.collect()}


def test_entries_keep_a_placeholder_per_race_without_results(spark, case):
    rows = entries.race_entries(spark, case).collect()
    assert len(rows) == 9
    placeholders = [r for r in rows if r["resultId"] is None]
    assert [(r["raceId"], r["label"]) for r in placeholders] == [(4, None)]
    labels = {(r["raceId"], r["driverId"]): r["label"] for r in rows if r["resultId"] is not None}
    assert labels == {(e[0], e[1]): e[2] for e in EXPECTED}


def test_running_finishes_both_ways(spark, case):
    corrected = _by_race_driver(entries.running_finishes(spark, case), "acc_finished")
    legacy = _by_race_driver(entries.running_finishes_legacy(spark, case), "acc_finished")
    assert corrected == {(e[0], e[1]): e[6] for e in EXPECTED}
    assert legacy == {(e[0], e[1]): e[5] for e in EXPECTED}


def test_age_and_cleaning(spark, case):
    ages = _by_race_driver(entries.driver_age(spark, case), "age")
    assert ages == {(e[0], e[1]): e[3] for e in EXPECTED}
    cleaned = _by_race_driver(entries.clean_results(spark, case), "na_milliseconds")
    assert cleaned[(4, None)] is None
    assert {k: v for k, v in cleaned.items() if k[1] is not None} == {(e[0], e[1]): e[4] for e in EXPECTED}


def test_season_filter_and_careers(spark, case):
    kept = entries.seasons_with_race(spark, case, race_name=TARGET_NAME).collect()
    assert sorted({r["year"] for r in kept}) == [2009, 2010, 2011] and len(kept) == 8
    careers = {r["driverId"]: r["acc_finished"] for r in entries.career_finishes(spark, case).collect()}
    assert careers == {1: 3, 2: 2, 3: 0}


def test_missing_profile_counts_tokens(spark, case):
    profile = {r["column"]: r["missing_fraction"] for r in entries.results_missing_profile(spark, case).collect()}
    assert profile["milliseconds"] == pytest.approx(3 / 8)
    assert profile["resultId"] == 0.0


def test_finish_features_and_candidates(spark, case):
    rows = features.finish_features(spark, case, race_name=TARGET_NAME).collect()
    assert len(rows) == 6
    cands = features.race_candidates(spark, case, circuit=24, year=2011).collect()
    assert sorted((r["driverId"], r["acc_finished"], r["age"]) for r in cands) == [(1, 3, 27.0), (2, 2, 24.0)]
    legacy = features.race_candidates_legacy(spark, case, circuit=24, year=2011).collect()
    assert {r["nationality"] for r in legacy} == {"unknown"}


def test_pit_totals_and_features(spark, case):
    counted = _by_race_driver(features.pit_stop_totals(spark, case), "N_stop")
    summed = _by_race_driver(features.pit_stop_totals_legacy(spark, case), "N_stop")
    assert counted == {(2, 1): 2, (3, 1): 3, (3, 2): 2}
    assert summed == {(2, 1): 3, (3, 1): 6, (3, 2): 5}
    pit = features.pit_features(spark, case).collect()
    assert len(pit) == 7
    assert {(r["raceId"], r["driverId"]): r["N_stop"] for r in pit} == {
        (e[0], e[1]): e[8] for e in EXPECTED if e[1] != 3
    }


def test_unrun_races_and_field_sizes(spark, case):
    unrun = reports.unrun_races(spark, case).collect()
    assert [(r["raceId"], r["scheduled"]) for r in unrun] == [(4, True)]
    sizes = {r["raceId"]: (r["cars"], r["finishers"]) for r in reports.race_field_sizes(spark, case).collect()}
    assert sizes[4] == (0, 0) and sizes[2] == (3, 1)


def test_validation_flags_unknown_status(spark, case):
    got = {(r["resultId"], r["reason"]) for r in reports.results_validation(spark, case).collect()}
    assert (6, "unknown_status") in got
    assert not any(reason == "repeat" for _, reason in got)

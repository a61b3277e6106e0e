"""Test post-discharge outcomes on small patient histories with hand-computed results."""

import datetime as dt

import pytest

from bounceback.operators.after_discharge import incidence_curve, rates_by_follow_up
from tests import awkward
from tests.support import at

DISCHARGE_TIME = at("2021-01-01 12:00")


def history(spark, end_of_data, **patients):
    """Build synthetic encounters and patients DataFrames from per-patient event day offsets.

    The events are ``leave`` (discharge), ``seen`` (follow-up), ``back`` (readmission) and ``die``.
    Readmissions are open emergency stays, so they do not count as index stays themselves.
    """

    def to_timestamp(day_offset):
        return DISCHARGE_TIME + dt.timedelta(day_offset)

    encounters = [("nobody", "wellness", to_timestamp(end_of_data), None)]
    for patient_id, event_days in patients.items():
        discharge_day = event_days.get("leave", 0)
        encounters.append(
            (
                patient_id,
                "inpatient",
                to_timestamp(discharge_day - 2),
                to_timestamp(discharge_day),
            )
        )
        for event, encounter_class in (("seen", "ambulatory"), ("back", "emergency")):
            encounters += (
                [(patient_id, encounter_class, to_timestamp(event_days[event]), None)]
                if event in event_days
                else []
            )
    fields = ("id", "patient", "encounterclass", "start_time", "stop_time")
    tables = {
        "encounters": [
            dict(zip(fields, (str(i), *row))) for i, row in enumerate(encounters)
        ],
        "patients": [
            {
                "id": patient_id,
                "deathdate": (
                    to_timestamp(event_days["die"]).date()
                    if "die" in event_days
                    else None
                ),
            }
            for patient_id, event_days in patients.items()
        ],
    }
    return [
        spark.createDataFrame(awkward.to_arrow_table(*table))
        for table in tables.items()
    ]


def test_incidence_curve_counts_only_first_event(spark):
    tables = history(
        spark,
        end_of_data=40,
        dead_before_a_recorded_return={"die": 3, "back": 18},
        cut_off_on_day_four={"leave": 35.5},
        back_on_an_unfinished_day={"leave": 33.5, "back": 39.75},
        back_on_the_day_of_death={"back": 10, "die": 10},
        never_back={},
    )
    # Five stays are at risk on day 3 and 4/5 survive. Of the two at risk on day 10, one is readmitted.
    assert sorted(incidence_curve(*tables).collect()) == [
        ("inpatient", 3, 5, 0, 1, 0.0),
        ("inpatient", 10, 2, 1, 0, pytest.approx(4 / 5 * 1 / 2)),
    ]


def test_rates_by_follow_up_include_only_eligible_stays(spark):
    tables = history(
        spark,
        end_of_data=100,
        seen_and_back={"seen": 7, "back": 30},
        seen={"seen": 2},
        seen_too_late={"seen": 8, "back": 31},
        dead_after_the_week={"die": 8},
        followed_to_the_last_day={"leave": 70, "back": 90},
        dead_within_the_week={"seen": 1, "die": 7},
        back_within_the_week={"back": 7},
        cut_off={"leave": 71},
        cut_off_but_back={"leave": 80, "back": 95},
    )
    assert sorted(rates_by_follow_up(*tables).collect()) == [
        ("inpatient", False, 3, 1, pytest.approx(1 / 3)),
        ("inpatient", True, 2, 1, 0.5),
    ]

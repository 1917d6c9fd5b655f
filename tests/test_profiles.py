"""Profiles against their reference SQL at sf0.01 and on the odd-row copy."""

import pytest

from blotter.plans import profiles
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (profiles.normalize_text, profiles.NORMALIZE_TEXT_SQL, False),
    (profiles.time_parts, profiles.TIME_PARTS_SQL, False),
    (profiles.category_frequency, profiles.CATEGORY_FREQUENCY_SQL, True),
    (profiles.district_frequency, profiles.DISTRICT_FREQUENCY_SQL, True),
    (profiles.resolution_frequency, profiles.RESOLUTION_FREQUENCY_SQL, True),
    (profiles.weekday_frequency, profiles.WEEKDAY_FREQUENCY_SQL, True),
    (profiles.location_counts, profiles.LOCATION_COUNTS_SQL, False),
    (profiles.top_locations, profiles.TOP_LOCATIONS_SQL, True),
    (profiles.hour_histogram, profiles.HOUR_HISTOGRAM_SQL, True),
    (profiles.street_frequency, profiles.STREET_FREQUENCY_SQL, False),
    (profiles.one_scan_profile, profiles.ONE_SCAN_PROFILE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql, ordered):
    d = sf_dir(folder)
    assert_same_rows(query(spark, d), duck(d), sql, ordered=ordered)

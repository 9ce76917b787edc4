"""Check analyses on small inputs against hand-calculated results, mostly for boundary cases."""

import math
from datetime import date, timedelta

import pytest

from aquatally.operators import (
    distributions,
    exposure,
    mixtures,
    registry,
    trends,
    validation,
)
from aquatally.operators.area_statistics import binomial_tail
from aquatally.operators.revisions import apply_revisions, get_latest_revisions
from aquatally.plans.catalog import QUERIES
from tests.compare import assert_same_rows
from tests.data import (
    DEFAULT_RECEIVED_AT,
    reading,
    registered,
    revision,
    make_service_zips,
)


def on(day: str, value: float | None = None) -> dict:
    return reading("A", "PFOA", value, collection_date=day)


def filed(day: date, population: str) -> dict:
    return {**registered("A", population), "effective_date": day}


def run_query(name: str, inputs, *args):
    return QUERIES[name](inputs.spark, inputs.data_dir, *args)


def test_streak_ends_only_on_sampling_day_without_detections(make_inputs):
    first_streak = [on("2020-01-01", 1.0), on("1/1/2020"), on("2023-06-01", 5.0)]
    second_streak = [on("2023-08-01", 2.0), on("9/1/2023", 3.0)]
    inputs = make_inputs(readings=[*second_streak, on("2023-07-01"), *first_streak])
    assert_same_rows(
        trends.find_detection_streaks(inputs.readings).drop(
            "pwsid", "facility_id", "contaminant"
        ),
        [
            (date(2020, 1, 1), date(2023, 6, 1), 2, 5.0, False),
            (date(2023, 8, 1), date(2023, 9, 1), 2, 3.0, True),
        ],
    )


def test_annual_average_skips_quarters_without_readings(make_inputs):
    inputs = make_inputs(
        readings=[on("2023-03-31", 1.0), on("2023-12-31", 5.0), on("2024-01-01", 9.0)],
        contaminants=[
            {"contaminant": "PFOA", "lab_method": "M", "screening_level": 3.0}
        ],
    )
    averages = trends.compute_rolling_annual_averages(
        inputs.readings, inputs.contaminants
    )
    assert_same_rows(
        averages.select("annual_average", "num_quarters", "above_level"),
        [(1.0, 1, False), (3.0, 2, False), (7.0, 2, True)],
    )


def test_trend_fit_detects_annual_doubling(make_inputs):
    rows = [on(f"{2000 + 4 * step}-01-01", 16.0**step) for step in range(4)]
    trends_df = trends.fit_trends(make_inputs(readings=rows).readings)
    assert_same_rows(trends_df.select("annual_factor", "r_squared"), [(2.0, 1.0)])


def test_filing_with_unparseable_population_gives_system_no_weight(make_inputs):
    inputs = make_inputs(
        readings=[on("2023-02-01", 1.0), on("2023-05-01", 1.0), on("2023-08-01", 1.0)],
        registry_filings=[
            filed(date(2023, 1, 2), "10"),
            filed(date(2023, 7, 1), "1,200"),
        ],
    )
    quarterly_df = trends.weight_by_historical_populations(
        inputs.readings, inputs.table("registry_filings")
    )
    assert_same_rows(
        quarterly_df.selectExpr(
            "quarter(quarter_start)", "population_served", "mean_concentration"
        ),
        [(1, 0.0, None), (2, 10.0, 1.0), (3, 0.0, None)],
    )


def test_new_validity_period_starts_only_when_values_change(make_inputs):
    dates = [date(2023, month, 1) for month in (1, 2, 3, 3, 4)]
    rows = list(map(filed, dates, ("12", "12.0", "99", "12", "x")))
    filings = make_inputs(registry_filings=rows).table("registry_filings")
    periods = registry.build_validity_periods(filings)
    assert_same_rows(
        periods.select("valid_from", "valid_to", "version_number", "population_served"),
        [(dates[0], dates[4], 1, 12.0), (dates[4], None, 2, None)],
    )


def test_weighted_median_at_exactly_half_of_population(make_inputs):
    inputs = make_inputs(
        readings=[
            reading(pwsid, "PFOA", float(rank)) for rank, pwsid in enumerate("ABCD", 1)
        ],
        water_systems=list(map(registered, "ABCD", ("0.7", "0.1", "0.64", "0.16"))),
    )
    quantiles = distributions.compute_weighted_quantiles(
        inputs.summary, inputs.populations
    )
    assert_same_rows(quantiles.select("p50", "p90", "p99"), [(2.0, 3.0, 4.0)])


def test_censored_reading_is_in_risk_set_at_and_above_reporting_limit(make_inputs):
    rows = [reading("A", "PFOA", value) for value in (1.0, None, 4.0, 8.0)]
    curve = distributions.reverse_kaplan_meier(make_inputs(readings=rows).readings)
    assert_same_rows(
        curve.drop("contaminant"), [(1, 1, 1, 0.5), (4, 1, 3, 0.75), (8, 1, 4, 1)]
    )


def test_mean_without_dominant_system_is_numerically_stable(make_inputs):
    inputs = make_inputs(
        readings=[reading("city", "PFOA", 1e6), reading("village", "PFOA", 0.001)],
        service_zips=make_service_zips("city", "10001")
        + make_service_zips("village", "10002"),
        water_systems=[registered("city", "1e12"), registered("village", "3")],
    )
    dominant_df = exposure.find_dominant_systems(inputs.weighted_rows)
    assert_same_rows(
        dominant_df.select("dominant_pwsid", "mean_without"), [("city", 0.001)]
    )


def test_cooccurrence_counts_only_samples_tested_for_both_contaminants(make_inputs):
    samples = {
        "1": {"X": 1.0, "Y": 1.0},
        "2": {"X": 1.0, "Y": None},
        "3": {"X": None, "Y": None},
    }
    rows = [
        reading(pwsid, *result)
        for pwsid in samples
        for result in samples[pwsid].items()
    ]
    readings = make_inputs(readings=[*rows, *rows, reading("4", "X", 1.0)]).readings
    assert_same_rows(
        mixtures.cooccurrence(readings), [("X", "Y", 3, 2, 1, 1, 1.5, 0.5)]
    )
    assert_same_rows(mixtures.frequent_sets(readings), [("X", 1, 3, 0.75)])


def test_deduplication_keeps_latest_result_and_all_null_key_rows(make_inputs):
    rows = [
        reading(
            "A", "PFOA", 2.0, received_at=DEFAULT_RECEIVED_AT + timedelta(seconds=1)
        ),
        reading("A", "PFOA", 1.0),
        *2 * [reading("A", "PFOS")],
        *2 * [reading("A", "PFOS", sample_id=None)],
    ]
    latest_df = validation.get_latest_results(make_inputs(readings=rows).readings)
    assert_same_rows(
        latest_df.select("seq", "num_versions", "conflicting"),
        [(0, 2, True), (3, 2, False), (4, 1, False), (5, 1, False)],
    )


def test_latest_revision_is_selected_by_timestamp_then_id(make_inputs):
    inputs = make_inputs(
        readings=[reading(pwsid, "PFOA", 1.0) for pwsid in "AABC"],
        reading_revisions=[
            revision(1, "upsert", 0, reading("A", "PFOA", 2.0)),
            revision(2, "delete", None, reading("A", "PFOA")),
            revision(3, "upsert", 0, reading("B", "PFOA", 3.0)),
            revision(4, "delete", 0, reading("B", "PFOA")),
            revision(5, "DELETE", 0, reading("C", "PFOA")),
        ],
    )
    merged_df = apply_revisions(
        inputs.readings, get_latest_revisions(inputs.table("reading_revisions"))
    )
    assert_same_rows(
        merged_df.select("origin", "origin_id", "pwsid", "analytical_result_value"),
        [("revision", 1, "A", 2.0), ("reading", 3, "C", 1.0)],
    )


def test_registry_join_keeps_duplicates_and_weights_only_positive_populations(
    make_inputs,
):
    inputs = make_inputs(
        readings=[reading(pwsid, "PFOA", 1.0) for pwsid in "ABC"],
        service_zips=[
            row for pwsid in "ABC" for row in make_service_zips(pwsid, "10001")
        ],
        water_systems=[
            *[registered("A", "10")] * 2,
            registered("B", "0", "SW", "1,200"),
        ],
    )
    columns = ("pwsid", "population_served", "water_source_type", "service_connections")
    weighted = [("A", 10.0, "GW", 1.0)] * 2
    unweighted = [("B", 0.0, "SW", None), ("C", None, None, None)]
    assert_same_rows(
        run_query("system_analysis_table", inputs).select(*columns),
        weighted + unweighted,
    )
    assert_same_rows(
        run_query("weighted_system_rows", inputs).select(*columns), weighted
    )


def test_reporting_delays_account_for_every_reading(make_inputs):
    dates = ("2024-01-31", "2024-01-29", "2024-01-21", "2024-02-02", "pending")
    inputs = make_inputs(
        readings=[*map(on, dates), {**on("2024-02-01"), "state": None}]
    )
    assert_same_rows(
        run_query("reporting_delays", inputs),
        [
            ("NY", date(2024, 1, 1), 4, 1, 5.0, 3.0, 10.2, 11),
            ("NY", None, 1, 1, None, None, None, None),
            (None, date(2024, 1, 1), 1, 0, 0.0, 0.0, 0.0, 0),
        ],
    )


def test_unconverted_nanogram_reading_inflates_area_mean(make_inputs):
    inputs = make_inputs(
        readings=[
            reading("A", "PFOA", 3000.0, units="ng/L"),
            reading("A", "PFOA", 1.0, units=None),
            reading("B", "PFOA", 6.0),
        ],
        service_zips=make_service_zips("A", "10001") + make_service_zips("B", "10002"),
        water_systems=[registered("A", "100"), registered("B", "300")],
    )
    published_mean = (1500.5 + 3 * 6) / 4
    corrected_mean = (2 + 3 * 6) / 4
    expected = [
        (
            "100",
            "PFOA",
            1,
            published_mean,
            corrected_mean,
            published_mean / corrected_mean,
        )
    ]
    assert_same_rows(run_query("unit_corrected_area_means", inputs), expected)


def test_only_unambiguous_identifiers_are_recovered(spark, make_inputs, tmp_path):
    id_pairs = [
        (" a1", "s"),
        (None, "s"),
        ("b2 ", "t"),
        ("A1", "u"),
        ("B2", "u"),
        (None, "u"),
    ]
    inputs = make_inputs(
        readings=[
            reading(pwsid, "PFOA", sample_id=sample_id) for pwsid, sample_id in id_pairs
        ],
        water_systems=[registered(pwsid, "1") for pwsid in ("A1", "A1", "B2", "b2")],
    )
    assert_same_rows(
        run_query("recover_system_ids", inputs, str(tmp_path)).select("seq", "outcome"),
        [(0, "spelling"), (1, "sample"), (2, "unresolved"), (5, "unresolved")],
    )
    stored_df = spark.read.parquet(str(tmp_path / "repaired_readings"))
    assert_same_rows(
        stored_df["seq", "pwsid"], enumerate(["A1", "A1", "b2 ", "A1", "B2", None])
    )
    assert_same_rows(stored_df.drop("pwsid"), inputs.readings.drop("pwsid"))


def test_zip3_with_all_detections_is_hotspot_and_variance_is_between_areas(make_inputs):
    detection_flags = {f"S{i}": i < 6 for i in range(12)}
    inputs = make_inputs(
        readings=[
            reading(pwsid, "PFOA", 9.0 if detected else None)
            for pwsid, detected in detection_flags.items()
        ],
        service_zips=[
            make_service_zips(pwsid, "100" if detection_flags[pwsid] else "200")[0]
            for pwsid in detection_flags
        ],
        water_systems=[registered(pwsid, "5") for pwsid in detection_flags],
    )
    assert_same_rows(
        run_query("detection_hotspots", inputs).drop("contaminant"),
        [("100", 6, 6, 0.5, 1 / 64, 2 / 64, True), ("200", 6, 0, 0.5, 1.0, 1.0, False)],
    )
    half_log_diff = math.log(9 / (4 / math.sqrt(2))) / 2
    assert_same_rows(
        run_query("area_variance_shares", inputs),
        [("PFOA", 2, 12, half_log_diff**2, 0.0, 1.0)],
    )


def test_binomial_tail_is_accurate_for_extreme_tails_and_large_trial_counts():
    assert binomial_tail(300, 299, 0.5) == pytest.approx(301 / 2**300, rel=1e-10, abs=0)
    assert binomial_tail(10**8 + 1, 5 * 10**7 + 1, 0.5) == pytest.approx(0.5, rel=1e-9)

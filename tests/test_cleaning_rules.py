"""Test the cleaning job rules that a naive implementation would get wrong."""

from aquatally.operators.answers import build_answer_features
from aquatally.operators.exclusions import ExclusionRules
from aquatally.operators.profiling import describe_column
from aquatally.operators.summaries import summarize_readings
from aquatally.plans.inputs import Inputs
from tests.compare import assert_same_rows
from tests.data import answer, reading, registered, make_service_zips


def test_summary_takes_first_non_null_value_per_column_by_seq(make_inputs):
    inputs = make_inputs(
        readings=[
            reading("A", "PFOA", seq=30, mrl=3.0, units="third", state="CT"),
            reading("A", "PFOA", seq=10, mrl=None, units="NA", state="VT"),
            reading("A", "PFOA", seq=20, mrl=2.0, units=None, state="AL"),
            reading("A", None, seq=1),
            reading("N/A", "PFOA", seq=2),
        ]
    )
    summary_df = summarize_readings(inputs.readings.repartition(5))
    assert_same_rows(summary_df.select("mrl", "units", "state"), [(2.0, "third", "VT")])


def test_excluded_rows_contribute_to_state_resolution(make_inputs):
    inputs = make_inputs(
        readings=[
            reading("coded", "PFOA", state="02"),
            reading("rare", "PFNA", state="AL"),
            reading("many1", "PFOA"),
            reading("many2", "PFOA"),
            reading("island", "PFOA", state="GU"),
            reading("stateless", "PFOA", state=None),
        ],
        service_zips=[
            *make_service_zips("coded", "10001", "96910"),
            *(
                make_service_zips(pwsid, "10002")[0]
                for pwsid in ("rare", "many1", "many2", "stateless")
            ),
            *make_service_zips("island", "96911"),
        ],
    )
    assert_same_rows(
        inputs.system_rows.select("pwsid", "zip3", "state"),
        [
            ("coded", "100", "AL"),
            ("many1", "100", "NY"),
            ("many2", "100", "NY"),
            ("stateless", "100", None),
        ],
    )


def test_unresolved_state_is_published_as_null_unless_dropped(spark, make_inputs):
    inputs = make_inputs(
        readings=[reading("A", "PFOA", state="09")],
        service_zips=make_service_zips("A", "99901"),
        water_systems=[registered("A", "10", source=None, connections=None)],
    )
    columns = (
        "zip3",
        "state",
        "water_source_type",
        "service_connections",
        "prior_pfas",
    )
    assert_same_rows(
        inputs.area_table.select(*columns), [("999", None, None, 0.0, None)]
    )
    assert Inputs(
        spark, inputs.data_dir, ExclusionRules(drop_unresolved_states=True)
    ).area_table.isEmpty()


def test_duplicate_registry_rows_affect_weights_and_modes_but_not_system_count(
    make_inputs,
):
    inputs = make_inputs(
        readings=[
            reading("A", "PFOA", 1.0, state="VT"),
            reading("B", "PFOA", 6.0, state="AL"),
        ],
        service_zips=make_service_zips("A", "10001", "10001")
        + make_service_zips("B", "10002"),
        water_systems=[
            *(registered("A", "100", source) for source in ("SW", "SW", "SW", "GW")),
            registered("A", "0", "GW"),
            registered("B", "600", "GW"),
        ],
    )
    count_columns = ("num_systems", "num_samples", "population_served")
    area_df = inputs.area_table.select(
        "mean_concentration", *count_columns, "state", "water_source_type"
    )
    assert_same_rows(area_df, [(4.0, 2, 5, 1000.0, "VT", "SW")])


def test_ties_between_unranked_answers_resolve_to_earliest(make_inputs):
    responses = {
        "A": (None, "ZZ"),
        "B": ("ZZ", None),
        "C": ("No", "DK"),
        "D": ("yes", "No"),
    }
    rows = [
        answer(pwsid, "PFASOccurrence", response)
        for pwsid in responses
        for response in responses[pwsid]
    ]
    features_df = build_answer_features(
        make_inputs(survey_answers=rows).answers.repartition(3)
    )
    assert_same_rows(
        features_df.select("pwsid", "prior_pfas", "has_pfas_treatment"),
        [("A", None, 0), ("B", "ZZ", 0), ("C", "DK", 0), ("D", "No", 0)],
    )


def test_quartiles_are_interpolated(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "value int")
    quartiles_df = describe_column(df, "value").select("num_rows", "p25", "p50", "p75")
    assert_same_rows(quartiles_df, [(4, 1.75, 2.5, 4.75)])

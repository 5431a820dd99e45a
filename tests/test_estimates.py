"""Accuracy tests for cardinality sketches and ML models."""

from __future__ import annotations

from beaconry.analytics import coverage, models
from beaconry.queries import reception, senders
from beaconry.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    at,
    beacon,
    create_input_df,
    run_sql,
    get_sample_data_dir,
    to_sorted_tuples,
)

NAMED_AIRCRAFT_FILTER = (
    "dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND src_call NOT LIKE 'RND%'"
)


def test_approx_sender_counts_are_close_to_exact_counts(spark):
    exact_sql = f"""
        WITH heard AS (
            SELECT receiver, ts::DATE AS day, src_call FROM positions WHERE {NAMED_AIRCRAFT_FILTER} AND address NOT NULL
        )
        SELECT d.receiver, d.day, count(*) FILTER (h.day = d.day), count(DISTINCT src_call) FILTER (h.day = d.day),
               count(DISTINCT src_call) FILTER (d.day - h.day < 7), count(DISTINCT src_call)
        FROM (SELECT DISTINCT receiver, day FROM heard) d
        JOIN heard h ON h.receiver = d.receiver AND d.day - h.day BETWEEN 0 AND 30
        GROUP BY ALL"""
    data_dir = get_sample_data_dir("sf0.01")
    for actual, expected in zip(
        to_sorted_tuples(reception.approx_senders_heard(spark, data_dir)),
        to_sorted_tuples(run_sql(exact_sql, data_dir)),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert all(
            abs(estimate - exact) <= max(2, 0.05 * exact)
            for estimate, exact in zip(actual[3:], expected[3:])
        )


def test_large_sketches_merge_without_double_counting(spark):
    positions_df = spark.range(120_000).selectExpr(
        "timestamp_seconds(id DIV 40000 * 4 * 86400) AS ts",
        "concat('FLR', id - id DIV 40000 * 20000) AS src_call",
        "'OGFLR' AS dst_call",
        "'Alpha' AS receiver",
        "1 AS address",
    )
    rows = to_sorted_tuples(
        coverage.estimate_distinct_senders(coverage.sender_sketches(positions_df))
    )
    for row, exact_counts in zip(
        rows,
        [(40_000, 40_000, 40_000), (40_000, 60_000, 60_000), (40_000, 60_000, 80_000)],
        strict=True,
    ):
        assert all(
            abs(estimate / exact - 1) < 0.03
            for estimate, exact in zip(row[3:], exact_counts)
        )


def test_aircraft_type_model_beats_majority_baseline_on_held_out_senders(spark):
    held_out_pdf = (
        senders.aircraft_type_model(spark, get_sample_data_dir("sf0.1"))
        .where("is_test")
        .toArrow()
        .to_pandas()
    )
    assert (
        held_out_pdf.predicted == held_out_pdf.label
    ).mean() > held_out_pdf.label.value_counts(normalize=True).max() + 0.3


def test_aircraft_type_model_is_independent_of_held_out_labels_and_row_order(spark):
    positions_df = read_input(spark, get_sample_data_dir("sf0.01"), "positions").where(
        "aircraft_type BETWEEN 1 AND 15"
    )
    relabelled_df = positions_df.selectExpr(
        "* EXCEPT (aircraft_type)",
        f"IF({models.HELD_OUT_SENDERS}, 10S, aircraft_type) AS aircraft_type",
    )
    assert_same_rows(
        *(
            models.aircraft_types(df).drop("label")
            for df in (positions_df, relabelled_df.repartition(5))
        )
    )


def test_plausibility_model_exceeds_auc_threshold_on_held_out_days(spark):
    scored_pdf = (
        reception.plausibility_model(spark, get_sample_data_dir("sf0.01"))
        .toArrow()
        .to_pandas()
    )
    assert scored_pdf.score.between(0, 1).all()
    held_out_pdf = scored_pdf[scored_pdf.is_test & scored_pdf.doubtful.notna()]
    is_suspect = held_out_pdf.doubtful.astype(bool)
    mann_whitney_u = (
        held_out_pdf.score.rank()[is_suspect].sum()
        - is_suspect.sum() * (is_suspect.sum() + 1) / 2
    )
    assert mann_whitney_u / (is_suspect.sum() * (~is_suspect).sum()) > 0.75


def test_models_handle_empty_training_set(spark):
    positions_df = create_input_df(
        spark, "positions", [beacon(at(0), src_call="FLR000001")]
    )
    assert to_sorted_tuples(
        models.aircraft_types(positions_df), "label", "is_test", "predicted"
    ) == [(1, True, None)]
    assert to_sorted_tuples(
        models.score_suspect_receptions(positions_df, train_until=at(0)), "score"
    ) == [(0.0,)]

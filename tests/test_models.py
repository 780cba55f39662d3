"""Test model quality on held-out data and robustness to dirty or missing input."""

import math
import os
from collections import Counter
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from funnelmart import RawTables, Warehouse
from funnelmart.models import locations, segments, value_grid
from funnelmart.models.conversion import predict_interview, predict_trial
from funnelmart.models.engagement_length import predict_engagement_length
from funnelmart.models.job_links import recover_job_links
from funnelmart.models.loss_reasons import classify_loss_reason
from funnelmart.models.training import load_model
from funnelmart.plain_sql import statement
from funnelmart.plans.opportunities import build_labelled_opportunities
from funnelmart.rules import VALUE_GRID, GridCell, MaturityRule
from tests.support import (
    SETTINGS,
    assert_equals_sql,
    at,
    collect_by_key,
    make_df,
    collect_sorted_rows,
)

PAIRS_SCHEMA = "job_id long, developer_id long"
SUPERVISED_MODELS = {
    predict_interview: "interview_examples",
    predict_trial: "trial_examples",
    predict_engagement_length: "engagement_length_examples",
    classify_loss_reason: "loss_reason_examples",
}


def held_out(predictions, *columns):
    return map(
        np.array,
        zip(*collect_sorted_rows(predictions.where("split = 'test'"), *columns)),
    )


def compute_concordance(lower, higher):
    """Return the fraction of pairs where ``lower < higher``, counting ties as 0.5."""
    return np.mean(np.sign(higher - lower) + 1) / 2


@pytest.fixture
def reported(spark, output_dir):
    return lambda table: Warehouse(spark, output_dir).read(table).first()


@pytest.mark.parametrize(
    "model, name, least_auc",
    [(predict_interview, "interview", 0.65), (predict_trial, "trial", 0.57)],
)
def test_conversion_models_meet_min_auc_on_test_split(
    spark, sample_dir, output_dir, reported, model, name, least_auc
):
    label, score = held_out(model(spark, sample_dir, output_dir), "label", "score")
    auc = compute_concordance(score[label == 0][:, None], score[label == 1])
    assert auc >= least_auc
    assert score.mean() == pytest.approx(label.mean(), abs=0.05)
    assert reported(f"{name}_quality").approx_roc_auc == pytest.approx(auc, abs=0.002)


def test_engagement_length_model_meets_min_concordance(spark, output_dir, reported):
    large_sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    predictions = predict_engagement_length(spark, large_sample_dir, output_dir)
    ended, observed, predicted = held_out(
        predictions, "ended", "observed_days", "predicted_days"
    )
    shorter_idx, longer_idx = np.nonzero(
        (observed[:, None] < observed) & ended[:, None]
    )
    concordance = compute_concordance(predicted[shorter_idx], predicted[longer_idx])
    assert concordance >= 0.55
    metrics = reported("engagement_length_quality")
    assert metrics.test_rows == len(ended)
    assert metrics.approx_concordance == pytest.approx(concordance, abs=0.005)


def test_loss_reason_classifier_meets_min_accuracy(
    spark, sample_dir, output_dir, reported
):
    predictions = classify_loss_reason(spark, sample_dir, output_dir)
    label, predicted = held_out(predictions, "label", "predicted_reason")
    accuracy = np.mean(label == predicted)
    assert accuracy >= 0.65
    assert reported("loss_reason_quality").accuracy == pytest.approx(accuracy)


@pytest.mark.parametrize("model", SUPERVISED_MODELS)
def test_dirty_rows_get_labels_and_valid_predictions(spark, dirty_dir, model):
    result = model(spark, dirty_dir)
    *example_cols, prediction_col = result.columns
    assert (
        assert_equals_sql(
            result.select(*example_cols), dirty_dir, statement(SUPERVISED_MODELS[model])
        )
        > 0
    )
    values = {value for (value,) in collect_sorted_rows(result, prediction_col)}
    if model is classify_loss_reason:
        assert values <= {
            label
            for (label,) in collect_sorted_rows(
                result.where("split = 'train'"), "label"
            )
        }
    else:
        upper_bound = math.inf if model is predict_engagement_length else 1
        assert all(0 < value < upper_bound for value in values)


@pytest.mark.parametrize(
    "trained_on", [[], [datetime(2023, 1, 1)]], ids=["no rows", "one row"]
)
def test_held_out_labels_do_not_leak_into_training(spark, tables, trained_on):
    test_rows = [
        {"id": n, "source": f"s{n % 2}", "created_ts": at("06-01")} for n in range(40)
    ]
    train_rows = [{"id": 99, "created_ts": created_ts} for created_ts in trained_on]
    snapshot = tables(
        job_matches=[{"job_id": 1, **match} for match in test_rows + train_rows],
        job_changes=[{"table_id": n, "new_value": "61"} for n in range(1, 40, 2)],
    )
    [(score,)] = set(collect_sorted_rows(predict_interview(spark, snapshot), "score"))
    assert 0 <= score <= 1


def test_segments_are_compact_and_saved_model_assigns_new_accounts(
    spark, sample_dir, output_dir
):
    result = segments.segment_accounts(spark, sample_dir, output_dir)
    assert_equals_sql(
        result.drop("segment"), sample_dir, statement("account_behaviour")
    )
    matrix = np.array([row[1:] for row in collect_sorted_rows(result)])
    features, segment = np.log1p(matrix[:, :4]), matrix[:, 4]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segment) >= 0.95
    assert ((features - centroids[segment]) ** 2).sum() <= (features**2).sum() / 2

    model = load_model(Warehouse(spark, output_dir), segments.MODEL_NAME)
    schema = "opportunities long, trials long, starts long, losses long"
    new_account_df = segments.assign_segments(
        make_df(spark, schema, [matrix[0, :4].tolist()]), model
    )
    assert new_account_df.first().segment == segment[0]


def test_infers_masked_locations(spark, sample_dir):
    raw = RawTables(spark, sample_dir)
    geo = raw.opportunity_geo
    is_masked = xxhash64("opportunityid") % 5 == 0
    expected_df = geo.where(is_masked & col("location").isin(*locations.LOCATIONS))
    inferred_df = locations.infer_locations(
        build_labelled_opportunities(raw), geo.where(~is_masked)
    )
    inferred_by_id = collect_by_key(inferred_df.where(is_masked), "opportunityid")
    is_correct = [
        inferred_by_id[opportunity_id]["location"] == location
        for opportunity_id, location in collect_sorted_rows(
            expected_df, "opportunityid", "location"
        )
        if opportunity_id in inferred_by_id
    ]
    assert len(is_correct) > 300 and np.mean(is_correct) >= 0.85


def test_location_inference_uses_highest_priority_evidence(spark, tables):
    account_by_opportunity = dict(
        recorded="A", known="A", twin="A", sibling="A", lone="B", stray=None
    )
    snapshot = tables(
        accounts=[
            {"id": "A", "region__c": "Bay Area"},
            {"id": "B", "region__c": "Rest of US"},
        ],
        opportunities=[
            {"id": opportunity_id, "accountid": account_id}
            for opportunity_id, account_id in account_by_opportunity.items()
        ],
        opportunity_geo=[
            {"opportunityid": "recorded", "location_ori": "3.Top 30 GDP"},
            {"opportunityid": "known", "location": "4.Others"},
            {"opportunityid": "known", "location": "5.unlabeled"},
            {"opportunityid": "twin", "location": "4.Others"},
            {"opportunityid": "sibling", "location": "5.unlabeled"},
            {"opportunityid": "sibling", "location": "1.Rest of US"},
        ],
    )
    inferred_df = locations.fill_opportunity_locations(spark, snapshot)
    assert collect_sorted_rows(
        inferred_df, "opportunityid", "location", "evidence"
    ) == [
        ("known", "4.Others", "other_row"),
        ("lone", "2.Rest of US", "account_region"),
        ("recorded", "3.Top 30 GDP", "first_recorded"),
        ("sibling", "2.Rest of US", "mistyped_label"),
        ("sibling", "4.Others", "account_opportunities"),
        ("stray", "4.Others", "most_common"),
    ]
    filled_df = locations.fill_missing_geo(
        RawTables(spark, snapshot).opportunity_geo, inferred_df
    )
    opportunity_ids, filled_locations = zip(
        *collect_sorted_rows(filled_df, "opportunityid", "location")
    )
    assert Counter(opportunity_ids) == Counter(
        [*account_by_opportunity, "known", "sibling"]
    )
    assert set(filled_locations) <= set(locations.LOCATIONS)


@pytest.mark.parametrize("source", ["sample_dir", "dirty_dir"])
def test_every_labelled_opportunity_gets_a_valid_location(spark, request, source):
    raw = RawTables(spark, request.getfixturevalue(source))
    opportunities = build_labelled_opportunities(raw)
    geo = raw.opportunity_geo
    filled_df = locations.fill_missing_geo(
        geo, locations.infer_locations(opportunities, geo)
    )
    location_rows = collect_sorted_rows(
        opportunities.join(filled_df, "opportunityid", "left"), "location"
    )
    assert {location for (location,) in location_rows} == set(locations.LOCATIONS)


def test_job_link_recovery_meets_min_accuracy(spark, sample_dir, output_dir, reported):
    suggestions = recover_job_links(spark, sample_dir, output_dir)
    label, suggested = held_out(suggestions, "label", "suggested_job_id")
    assert len(label) >= 300 and np.mean(label == suggested) >= 0.75
    assert reported("job_link_quality").accuracy == pytest.approx(
        np.mean(label == suggested)
    )
    for row in collect_by_key(suggestions, "opportunityid").values():
        assert row["split"] == ("unlinked" if row["label"] is None else "test")
        assert (
            row["score"] is None
            if row["suggested_job_id"] is None
            else 0 <= row["score"] <= 1
        )


def test_held_out_job_link_does_not_leak_into_its_suggestion(spark, tables):
    def deal(opportunity_id, job_link, **overrides):
        return {
            "id": opportunity_id,
            "matching_system_job_link__c": job_link,
            "createddate": at("06-01"),
            **overrides,
        }

    snapshot = tables(
        accounts=[{"id": "A", "name": "Acme Ltd"}],
        jobs=[{"id": 1, "created_date": at("05-30")}, {"id": 2, "company": "Other"}],
        opportunities=[
            deal("linked", "2"),
            deal("broken", "77"),
            deal("lost", "", accountid="?"),
        ],
    )
    suggestions = recover_job_links(spark, snapshot)
    assert collect_sorted_rows(suggestions.drop("score")) == [
        ("broken", "unlinked", None, 1),
        ("linked", "test", 2, 1),
        ("lost", "unlinked", None, None),
    ]


def test_realised_margin_covers_the_year_after_creation(spark, tables):
    def deal(opportunity_id, created_at, **overrides):
        rates = {"customer_bill_rate__c": 50.0, "cost_per_hour__c": 40.0}
        return {
            "id": opportunity_id,
            "createddate": created_at,
            "stagename": "Lost",
            **rates,
            **overrides,
        }

    monday = datetime(2023, 1, 2)
    friday = datetime(2023, 1, 6)
    started_deals = [
        deal("one week", monday, date_lost__c=friday),
        deal("unpriced", monday, date_lost__c=friday, cost_per_hour__c=None),
        deal("still open", monday),
        deal("too young", at("06-01")),
    ]
    snapshot = tables(
        accounts=[{"id": "A"}],
        opportunities=[*started_deals, deal("never started", monday)],
        opportunity_history=[
            {
                "opportunityid": row["id"],
                "stagename": stage,
                "createddate": row["createddate"],
            }
            for row in started_deals
            for stage in ("Interviewing", "Paying Customer")
        ],
    )
    margins = value_grid.compute_realised_margins(RawTables(spark, snapshot), SETTINGS)
    assert dict(collect_sorted_rows(margins, "opportunityid", "margin")) == {
        "one week": 400,
        "unpriced": 400,
        "still open": 262 * 80,
        "never started": 0,
    }


@pytest.mark.parametrize("threshold", [3, 25])
def test_refit_recovers_known_threshold_and_preserves_empty_cells(spark, threshold):
    populated_cell = ("4.Others", "2.Gold")
    empty_cell = ("4.Others", "3.Silver")
    settings = replace(
        SETTINGS,
        value_grid={populated_cell: GridCell(2, 2), empty_cell: GridCell(7, 9)},
    )
    engagement_counts = enumerate(n % (2 * threshold) for n in range(3_000))
    rows = [
        (*populated_cell, count, (98.0, 298.0)[count >= threshold] + n % 5)
        for n, count in engagement_counts
    ]
    schema = "region_filled string, account_tier string, active_engagements long, margin double"
    fitted_grid = value_grid.fit_grid(
        make_df(spark, schema, [*rows, (None, "2.Gold", 0, 1e9)]), settings
    )

    fitted_settings = value_grid.with_fitted_rules(settings, fitted_grid)
    assert fitted_settings.value_grid[populated_cell] == pytest.approx((3, 1), abs=0.02)
    assert fitted_settings.value_grid[empty_cell] == pytest.approx((7, 9))
    assert set(fitted_settings.maturity_rules[:2]) == {
        MaturityRule(threshold, ("2.Gold",), ("4.Others",)),
        MaturityRule(1, ("3.Silver",), ("4.Others",)),
    }


def test_refit_returns_finite_scores_for_every_cell(spark, dirty_dir):
    cells = collect_sorted_rows(value_grid.refit_value_grid(spark, dirty_dir))
    assert [cell[:2] for cell in cells] == sorted(VALUE_GRID)
    assert all(math.isfinite(value) for cell in cells for value in cell[4:])

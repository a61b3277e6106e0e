"""Compare every query that can be expressed in SQL with its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bounceback.queries import (
    cohort,
    cohort_sql,
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    fairness,
    fairness_sql,
    modelling,
    modelling_sql,
    rates,
    rates_sql,
    records,
    records_sql,
    streams,
    streams_sql,
)
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows, run_sql, settings

REFERENCE_SQL = {
    cohort.admission_features: cohort_sql.READMISSION_DATASET,
    cohort.readmission_dataset: cohort_sql.READMISSION_DATASET,
    cohort.publish_dataset_by_year: cohort_sql.YEARLY_CONTROL_TOTALS,
    cohort.refresh_readmission_dataset: cohort_sql.DATASET_CHANGES,
    cohort.readmission_horizons: cohort_sql.READMISSION_HORIZONS,
    cohort.label_follow_up_status: cohort_sql.FOLLOW_UP_STATUS,
    cohort.prior_utilization_windows: cohort_sql.UTILIZATION_WINDOWS,
    cohort.active_history_at_admission: cohort_sql.ACTIVE_HISTORY,
    cohort.latest_observations_at_discharge: cohort_sql.LATEST_OBSERVATIONS,
    cohort.care_episodes: cohort_sql.CARE_EPISODES,
    cohort.readmission_chains: cohort_sql.READMISSION_CHAINS,
    rates.dashboard_overview: rates_sql.OVERVIEW,
    rates.readmission_rates_by_reason: rates_sql.RATES_BY_REASON,
    rates.readmission_rates_by_demographics: rates_sql.RATES_BY_DEMOGRAPHICS,
    rates.monthly_readmission_trend: rates_sql.MONTHLY_TREND,
    rates.organization_readmission_ratios: rates_sql.ORGANIZATION_RATIOS,
    rates.readmission_cost_by_payer: rates_sql.COST_BY_PAYER,
    rates.readmission_incidence_curve: rates_sql.INCIDENCE_CURVE,
    rates.readmission_rates_by_follow_up: rates_sql.RATES_BY_FOLLOW_UP,
    rates.readmission_flows: rates_sql.READMISSION_FLOWS,
    rates.clinical_code_patterns: rates_sql.CODE_PATTERNS,
    rates.known_rates_at_admission: rates_sql.HISTORICAL_RATES,
    records.load_encounter_files: records_sql.VALIDATED_ENCOUNTER_LINES,
    records.infer_claims_schema: records_sql.CLAIMS_SCHEMA,
    records.merge_encounter_updates: records_sql.CORRECTED_ENCOUNTERS,
    records.table_profile: records_sql.TABLE_PROFILE,
    records.column_profile: records_sql.COLUMN_PROFILE,
    records.source_integrity_report: records_sql.INTEGRITY_REPORT,
    records.observation_value_summary: records_sql.OBSERVATION_SUMMARY,
    records.search_and_export: records_sql.FIRST_SEARCH_HITS,
    records.search_all_tables: records_sql.HITS_BY_PATIENT,
    modelling.class_weights: modelling_sql.CLASS_WEIGHTS,
    modelling.fit_preprocessor: modelling_sql.FITTED_SLOTS,
    modelling.encode_features: modelling_sql.ENCODED_FEATURES,
    modelling.feature_drift: modelling_sql.FEATURE_DRIFT,
    modelling.feature_correlations: modelling_sql.FEATURE_CORRELATIONS,
    modelling.score_with_stored_models: modelling_sql.STORED_MODEL_SCORES,
    modelling.score_raw_admissions: modelling_sql.ADMISSION_SCORES,
    modelling.high_risk_worklist: modelling_sql.FOLLOW_UP_WORKLIST,
    evaluation.score_coverage: evaluation_sql.SCORE_COVERAGE,
    evaluation.evaluate_models: evaluation_sql.MODEL_METRICS,
    evaluation.compare_models: evaluation_sql.GAINS_OVER_BASELINE,
    evaluation.auc_difference_test: evaluation_sql.AUC_DIFFERENCES,
    evaluation.model_performance_by_quarter: evaluation_sql.QUARTERLY_METRICS,
    evaluation.classification_report: evaluation_sql.CLASS_REPORT,
    evaluation.roc_pr_curves: evaluation_sql.RANKING_CURVES,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.risk_decile_lift: evaluation_sql.DECILE_LIFT,
    evaluation.calibration_table: evaluation_sql.CALIBRATION_TABLE,
    evaluation.recalibrate_scores: evaluation_sql.ISOTONIC_CALIBRATION,
    fairness.bias_audit: fairness_sql.BIAS_AUDIT,
    fairness.fairness_report: fairness_sql.FAIRNESS_REPORT,
    fairness.fairness_metric_series: fairness_sql.FAIRNESS_SERIES,
    fairness.fairness_gaps: fairness_sql.FAIRNESS_GAPS,
    fairness.intersectional_bias_audit: fairness_sql.INTERSECTIONAL_AUDIT,
    fairness.subgroup_calibration: fairness_sql.SUBGROUP_CALIBRATION,
    fairness.equal_opportunity_thresholds: fairness_sql.EQUAL_OPPORTUNITY_THRESHOLDS,
    fairness.demographic_flip_test: fairness_sql.DEMOGRAPHIC_FLIPS,
    explanation.explain_model: explanation_sql.FEATURE_IMPORTANCE,
    explanation.top_features: explanation_sql.TOP_FEATURES,
    explanation.tree_shap_values: explanation_sql.SHAP_VALUES,
    explanation.top_reasons_per_admission: explanation_sql.TOP_REASONS,
    explanation.shap_by_subgroup: explanation_sql.SHAP_BY_SUBGROUP,
    explanation.shap_interaction_strength: explanation_sql.INTERACTION_STRENGTH,
    explanation.partial_dependence: explanation_sql.PARTIAL_DEPENDENCE,
    streams.stream_encounter_files: streams_sql.FILE_AUDIT_LOG,
    streams.stream_encounter_upserts: streams_sql.UPDATE_OUTCOMES,
    streams.stream_readmission_labels: streams_sql.READMISSION_LABELS,
    streams.stream_readmission_alerts: streams_sql.READMISSION_ALERTS,
    streams.stream_prior_utilization: streams_sql.PRIOR_UTILIZATION,
    streams.stream_clinical_counts: streams_sql.CLINICAL_COUNTS,
    streams.stream_daily_admissions: streams_sql.DAILY_ACTIVITY,
    streams.stream_risk_scoring: streams_sql.ARRIVAL_SCORES,
    streams.stream_fairness_monitor: streams_sql.MONTHLY_ERROR_RATES,
}


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "one-class", "empty"])
def run(request, spark, data_dirs):
    """Return a data directory and a future with the result of each selected query on it.

    The queries run concurrently to save time. On the "awkward" dataset, they are forced to use
    the plans for large inputs.
    """
    data_dir = data_dirs[request.param]
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in test_items
    )

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with settings(spark, LARGE_INPUT_SETTINGS if request.param == "awkward" else {}):
        with ThreadPoolExecutor(6) as pool:
            return data_dir, {
                query: pool.submit(run_query, query)
                for query in reversed(selected_queries)
            }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(run, query):
    data_dir, futures = run
    assert_same_rows(futures[query].result(), run_sql(data_dir, REFERENCE_SQL[query]))

"""Check each SQL-expressible query against its DuckDB reference result on the provided and skewed datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cornerwise.queries import (
    features,
    features_sql,
    pages,
    pages_sql,
    saved_files,
    saved_files_sql,
    scores,
    scores_sql,
    scrapes,
    scrapes_sql,
    streams,
    streams_sql,
)
from cornerwise.session import configured
from tests.support.compare import assert_matches_sql
from tests.support.tables import LARGE_DATA_SETTINGS

REFERENCE_SQL = {
    pages.current_pages: pages_sql.CURRENT_PAGES,
    pages.update_page_store: pages_sql.UPDATED_PAGE_STORE,
    pages.retry_schedule: pages_sql.RETRY_SCHEDULE,
    pages.approx_most_fetched: pages_sql.MOST_FETCHED,
    saved_files.read_url_lists: saved_files_sql.URL_LIST_LINES,
    saved_files.saved_url_lookup: saved_files_sql.SAVED_URL_OUTCOMES,
    saved_files.write_url_list: saved_files_sql.FIGHTER_URL_LIST,
    saved_files.export_matchup_csv: saved_files_sql.MATCHUPS_AFTER_CSV,
    saved_files.export_bout_json: saved_files_sql.BOUTS_AFTER_JSON,
    scrapes.attach_profiles: scrapes_sql.BOUTS_WITH_PROFILES,
    scrapes.corner_differences: scrapes_sql.CORNER_DIFFERENCES,
    scrapes.attach_profiles_as_of: scrapes_sql.PROFILES_AS_OF,
    scrapes.reach_advantage_by_class: scrapes_sql.REACH_ADVANTAGE,
    scrapes.stance_win_rates: scrapes_sql.STANCE_WIN_RATES,
    scrapes.outcome_rollup: scrapes_sql.OUTCOME_ROLLUP,
    scrapes.upsert_bouts: scrapes_sql.UPSERTED_BOUTS,
    scrapes.refresh_matchups: scrapes_sql.REFRESHED_MATCHUPS,
    scrapes.profile_history: scrapes_sql.PROFILE_HISTORY,
    scrapes.changed_results: scrapes_sql.CHANGED_RESULTS,
    scrapes.validate_bouts: scrapes_sql.BROKEN_RULES,
    scrapes.stale_profiles: scrapes_sql.STALE_PROFILES,
    scrapes.career_rates_from_bouts: scrapes_sql.CAREER_RATES,
    scrapes.form_before_bout: scrapes_sql.FORM_BEFORE_BOUT,
    scrapes.head_to_head: scrapes_sql.HEAD_TO_HEAD,
    scrapes.opponent_groups: scrapes_sql.OPPONENT_GROUPS,
    features.prepare_training: features_sql.TRAINING_TABLE,
    features.apply_saved_preparation: features_sql.PREPARED_NEW_MATCHUPS,
    features.label_lookup: features_sql.LABEL_LOOKUP,
    features.missing_value_report: features_sql.MISSING_VALUE_REPORT,
    features.fit_scaling_statistics: features_sql.SCALING_STATISTICS,
    features.category_vocabularies: features_sql.VOCABULARIES,
    features.label_correlations: features_sql.LABEL_CORRELATIONS,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.assemble_features: features_sql.ASSEMBLED_FEATURES,
    features.stratified_split: features_sql.STRATIFIED_SPLIT,
    features.split_leakage: features_sql.SPLIT_LEAKAGE,
    scores.model_accuracy: scores_sql.MODEL_ACCURACY,
    scores.classification_report: scores_sql.CLASSIFICATION_REPORT,
    scores.confusion_matrix: scores_sql.CONFUSION_MATRIX,
    scores.probability_metrics: scores_sql.PROBABILITY_METRICS,
    scores.best_thresholds: scores_sql.BEST_THRESHOLDS,
    scores.calibration_table: scores_sql.CALIBRATION_TABLE,
    scores.compare_models: scores_sql.MODEL_COMPARISON,
    streams.stream_page_store: streams_sql.PAGE_STORE,
    streams.stream_fetch_health: streams_sql.FETCH_HEALTH,
    streams.stream_matchups: scrapes_sql.CURRENT_MATCHUPS,
    streams.stream_fighter_tallies: streams_sql.FIGHTER_TALLIES,
    streams.stream_feature_moments: streams_sql.FEATURE_MOMENTS,
    streams.stream_model_accuracy: streams_sql.SLIDING_ACCURACY,
}


@pytest.fixture(scope="module", params=["given", "skewed"])
def comparisons(request, spark, data_dir, skewed_dir):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    input_dir, conf_overrides = (
        (data_dir, {})
        if request.param == "given"
        else (skewed_dir, LARGE_DATA_SETTINGS)
    )
    selected = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }

    def check_query(query) -> None:
        assert_matches_sql(query(spark, input_dir), REFERENCE_SQL[query], input_dir)

    with configured(spark, conf_overrides), ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(check_query, query)
            for query in REFERENCE_SQL
            if query in selected
        }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()

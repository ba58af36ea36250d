"""The job catalog: query name -> job function of (spark, tables_dir),
with the reference SQL of the jobs whose result SQL can state."""

from __future__ import annotations

import os

from cohortkit.plans import (cohorts, dataset_jobs, extracts, feature_jobs, ingest_jobs, learning_jobs,
                             series_jobs, stream_jobs)

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

JOBS = {
    "extract_icu_procedures": extracts.extract_icu_procedures_job,
    "extract_output_events": extracts.extract_output_events_job,
    "attach_code_titles": extracts.attach_code_titles_job,
    "select_diagnosis_coding": extracts.select_diagnosis_coding_job,
    "anchor_offset": extracts.anchor_offset_job,
    "cohort_mortality": cohorts.cohort_mortality_job,
    "cohort_long_stay": cohorts.cohort_long_stay_job,
    "cohort_readmission": cohorts.cohort_readmission_job,
    "cohort_phenotype": cohorts.cohort_phenotype_job,
    "filter_by_disease": cohorts.filter_by_disease_job,
    "split_invalid_visits": cohorts.split_invalid_visits_job,
    "map_icd9_by_root": cohorts.map_icd9_by_root_job,
    "map_icd9_exact": cohorts.map_icd9_exact_job,
    "cohort_summary": cohorts.cohort_summary_job,
    "flag_censored_visits": cohorts.flag_censored_visits_job,
    "prior_visit_count": cohorts.prior_visit_count_job,
    "anchor_years": cohorts.anchor_years_job,
    "scan_code_maps": cohorts.scan_code_maps_job,
    "assign_events_to_visits": extracts.assign_events_to_visits_job,
    "elapsed_hours": extracts.elapsed_hours_job,
    "extract_chart_events": extracts.extract_chart_events_job,
    "extract_infusions": extracts.extract_infusions_job,
    "extract_hosp_procedures": extracts.extract_hosp_procedures_job,
    "extract_diagnoses": extracts.extract_diagnoses_job,
    "extract_labs": extracts.extract_labs_job,
    "extract_prescriptions": extracts.extract_prescriptions_job,
    "normalize_ndc": extracts.normalize_ndc_job,
    "map_ndc_to_generic": extracts.map_ndc_to_generic_job,
    "normalize_drug_name": extracts.normalize_drug_name_job,
    "coerce_dose": extracts.coerce_dose_job,
    "extract_drug_classes": extracts.extract_drug_classes_job,
    "map_hyphenated_ndc": extracts.map_hyphenated_ndc_job,
    "dominant_unit_filter": extracts.dominant_unit_filter_job,
    "outlier_bounds": extracts.outlier_bounds_job,
    "outlier_bounds_approx": extracts.outlier_bounds_approx_job,
    "outlier_clip": extracts.outlier_clip_job,
    "outlier_remove": extracts.outlier_remove_job,
    "event_profile": extracts.event_profile_job,
    "feature_frequency": extracts.feature_frequency_job,
    "feature_missingness": extracts.feature_missingness_job,
    "top_k_features": extracts.top_k_features_job,
    "filter_by_feature_list": extracts.filter_by_feature_list_job,
    "pivot_events": extracts.pivot_events_job,
    "filter_events_in_stay": series_jobs.filter_events_in_stay_job,
    "clip_intervals_to_stay": series_jobs.clip_intervals_to_stay_job,
    "window_first_hours": series_jobs.window_first_hours_job,
    "window_first_hours_with_gap": series_jobs.window_first_hours_with_gap_job,
    "window_last_hours": series_jobs.window_last_hours_job,
    "bucket_measurements": series_jobs.bucket_measurements_job,
    "bucket_medications": series_jobs.bucket_medications_job,
    "bucket_presence": series_jobs.bucket_presence_job,
    "densify_time_grid": series_jobs.densify_time_grid_job,
    "impute_series": series_jobs.impute_series_job,
    "observation_mask": series_jobs.observation_mask_job,
    "medication_exposure": series_jobs.medication_exposure_job,
    "collapse_time": series_jobs.collapse_time_job,
    "sequence_size_stats": series_jobs.sequence_size_stats_job,
    "build_vocabularies": feature_jobs.build_vocabularies_job,
    "dynamic_matrix": feature_jobs.dynamic_matrix_job,
    "flatten_time": feature_jobs.flatten_time_job,
    "diagnosis_multi_hot": feature_jobs.diagnosis_multi_hot_job,
    "visit_records": feature_jobs.visit_records_job,
    "one_hot_encode": feature_jobs.one_hot_encode_job,
    "assemble_feature_table": feature_jobs.assemble_feature_table_job,
    "pivot_multilabel": feature_jobs.pivot_multilabel_job,
    "export_xy": feature_jobs.export_xy_job,
    "scan_xy": feature_jobs.scan_xy_job,
    "sink_visit_tables": feature_jobs.sink_visit_tables_job,
    "scan_samples": learning_jobs.scan_samples_job,
    "site_label_balance": learning_jobs.site_label_balance_job,
    "sample_cohort": learning_jobs.sample_cohort_job,
    "oversample_minority": learning_jobs.oversample_minority_job,
    "split_train_test": learning_jobs.split_train_test_job,
    "split_site_validation": learning_jobs.split_site_validation_job,
    "partition_iid": learning_jobs.partition_iid_job,
    "partition_natural": learning_jobs.partition_natural_job,
    "partition_dirichlet": learning_jobs.partition_dirichlet_job,
    "fit_scaler": learning_jobs.fit_scaler_job,
    "standardize": learning_jobs.standardize_job,
    "score_samples": learning_jobs.score_samples_job,
    "binary_metrics": learning_jobs.binary_metrics_job,
    "auroc": learning_jobs.auroc_job,
    "auroc_approx": learning_jobs.auroc_approx_job,
    "aggregate_site_metrics": learning_jobs.aggregate_site_metrics_job,
    "average_parameters": learning_jobs.average_parameters_job,
    "train_per_site": learning_jobs.train_per_site_job,
    "train_shared": learning_jobs.train_shared_job,
    "train_personalized": learning_jobs.train_personalized_job,
    "train_local_only": learning_jobs.train_local_only_job,
    "resume_training": learning_jobs.resume_training_job,
    "sink_model_params": learning_jobs.sink_model_params_job,
    "sink_round_metrics": learning_jobs.sink_round_metrics_job,
    "learning_curve": learning_jobs.learning_curve_job,
    "lab_hourly_stream": stream_jobs.lab_hourly_stream_job,
    "ingest_clinical_tables": ingest_jobs.ingest_clinical_tables_job,
    "build_icu_dataset": dataset_jobs.build_icu_dataset_job,
    "build_hosp_dataset": dataset_jobs.build_hosp_dataset_job,
    "build_readmission_dataset": dataset_jobs.build_readmission_dataset_job,
    "build_first_day_dataset": dataset_jobs.build_first_day_dataset_job,
    "build_history_dataset": dataset_jobs.build_history_dataset_job,
}


def reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB dialect, tables as views by name) per job."""
    from cohortkit.plans.reference_sql import REFERENCE_SQL

    out = dict(REFERENCE_SQL)
    for fname in sorted(os.listdir(SQL_DIR)):
        if fname.endswith(".sql"):
            with open(os.path.join(SQL_DIR, fname)) as fh:
                out[fname[:-4]] = fh.read()
    return out

"""Spark jobs against the DuckDB reference SQL, on small and on deliberately odd tables."""

import os

import pytest

from compare import duck, mismatch
from flowlens.plans import lines, lines_sql, records, records_sql, review

CASES = [
    (records.label_counts, records_sql.LABEL_COUNTS),
    (records.label_ranking, records_sql.LABEL_RANKING),
    (records.label_category_counts, records_sql.LABEL_CATEGORY_COUNTS),
    (records.unknown_services, records_sql.UNKNOWN_SERVICES),
    (records.series_distance, records_sql.SERIES_DISTANCE),
    (records.train_test_split, records_sql.TRAIN_TEST_SPLIT),
    (records.split_label_counts, records_sql.SPLIT_LABEL_COUNTS),
    (records.sample_assignments, records_sql.SAMPLE_ASSIGNMENTS),
    (records.binary_label, records_sql.BINARY_LABEL),
    (records.numeric_features, records_sql.NUMERIC_FEATURES_SQL),
    (records.named_vectors, records_sql.NAMED_VECTORS),
    (records.labeled_examples, records_sql.LABELED_EXAMPLES),
    (records.category_dictionary, records_sql.CATEGORY_DICTIONARY),
    (records.category_arity, records_sql.CATEGORY_ARITY),
    (records.encode_categories, records_sql.ENCODE_CATEGORIES),
    (records.mixed_examples, records_sql.MIXED_EXAMPLES),
    (records.feature_moments, records_sql.FEATURE_MOMENTS),
    (records.standardize_features, records_sql.STANDARDIZE_FEATURES),
    (records.dedup_conn_records, records_sql.DEDUP_CONN_RECORDS),
    (records.linear_svm_weights, records_sql.LINEAR_SVM_WEIGHTS),
    (records.linear_svm_predictions, records_sql.LINEAR_SVM_PREDICTIONS),
    (records.svm_accuracy, records_sql.SVM_ACCURACY),
    (records.standardized_svm_weights, records_sql.STANDARDIZED_SVM_WEIGHTS),
    (records.score_unlabelled_connections, records_sql.SCORE_UNLABELLED_CONNECTIONS),
    (review.attack_incidents_job, records_sql.ATTACK_INCIDENTS),
    (lines.ingest_conn_lines, lines_sql.INGEST_CONN_LINES),
    (lines.reject_conn_lines, lines_sql.REJECT_CONN_LINES),
    (lines.line_quality_by_file, lines_sql.LINE_QUALITY_BY_FILE),
    (lines.raw_line_labels, lines_sql.RAW_LINE_LABELS),
    (lines.raw_label_ranking, lines_sql.RAW_LABEL_RANKING),
    (lines.linear_svm_job, lines_sql.LINEAR_SVM_JOB),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    problem = mismatch(job(spark, data_dir), duck(data_dir), sql)
    assert problem is None, problem

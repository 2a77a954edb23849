"""Every job with reference SQL returns the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from seriesflow.plans import messages, numbered, preparation, scoring
from seriesflow.plans.reference_sql import reference_sql
from tests.compare import assert_same

JOBS = {
    "read_series_text": preparation.read_series_text,
    "label_by_position": preparation.label_by_position,
    "corpus_label_counts": preparation.corpus_label_counts,
    "split_counts": preparation.split_counts,
    "prepare_chart_dataset": preparation.prepare_chart_dataset,
    "shuffle_split": preparation.shuffle_split,
    "write_split_dataset": preparation.write_split_dataset_job,
    "write_numbered_files": preparation.write_numbered_files_job,
    "write_series_csv": preparation.write_series_csv_job,
    "series_to_long": preparation.series_to_long,
    "align_end_targets": preparation.align_end_targets,
    "standardize_series": preparation.standardize_series,
    "build_training_batches": preparation.build_training_batches,
    "read_feature_files": numbered.read_feature_files,
    "read_label_files": numbered.read_label_files,
    "attach_labels": numbered.attach_labels,
    "select_split_range": numbered.select_split_range,
    "split_label_counts": numbered.split_label_counts,
    "fit_standardizer": numbered.fit_standardizer_job,
    "standardize_all_splits": numbered.standardize_all_splits,
    "assign_minibatches": numbered.assign_minibatches,
    "stale_duplicate_files": numbered.stale_duplicate_files,
    "unpaired_numbered_files": numbered.unpaired_numbered_files,
    "assemble_event_series": scoring.assemble_event_series,
    "assemble_series": scoring.assemble_series,
    "incomplete_series_report": scoring.incomplete_series_report,
    "decode_messages": messages.decode_messages,
    "quarantine_invalid_messages": messages.quarantine_invalid_messages,
    "invalid_message_counts": messages.invalid_message_counts,
    "input_drift_report": messages.input_drift_report,
    "read_message_source": messages.read_message_source,
    "write_message_sink": messages.write_message_sink,
    "collect_prediction_messages": messages.collect_prediction_messages,
    "ingest_message_stream": messages.ingest_message_stream,
}
SQL = reference_sql()


def test_every_reference_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sf001(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_odd(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, SQL[name])

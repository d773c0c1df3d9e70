"""Registry of jobs by name. Each job requires only a SparkSession and a location, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from logmill.plans.applications import costs, runs, summaries
from logmill.plans.exports import backfill, timeline
from logmill.plans.exports import tables as exports
from logmill.plans.inventory import files, health, partitions, retention
from logmill.plans.lineage import tables as lineage
from logmill.plans.metrics import memory, samples
from logmill.plans.models import anomalies, failure_risk, profiles, run_time, templates
from logmill.plans.reading import faults, formats, pruning, schemas
from logmill.plans.reports import jobs as reports
from logmill.plans.tasks import culprits, failures, load, retries, scheduling, skew
from logmill.plans.textlogs import errors, volumes
from logmill.streaming import jobs as monitors

_JOBS = (
    # Standard reports
    reports.failed_jobs,
    reports.skewed_stages,
    reports.slow_task_deserialization,
    reports.tagged_apps,
    reports.skewed_stages_of_tagged_apps,
    reports.stage_throughput,
    reports.skewed_stages_of_hour,
    # Reading
    formats.event_log_table,
    formats.read_json_logs,
    formats.read_json_documents,
    formats.read_csv_logs,
    formats.read_csv_default_schema,
    formats.read_text_logs,
    formats.read_whole_text_files,
    formats.read_with_reader_options,
    formats.read_tfile_logs,
    formats.read_zstd_event_logs,
    formats.read_lz4_snappy_event_logs,
    formats.read_gzip_bzip2_logs,
    faults.read_csv_drop_malformed,
    faults.read_skipping_corrupt_files,
    faults.read_skipping_missing_files,
    faults.error_line_provenance,
    pruning.read_one_partition,
    pruning.read_listed_apps,
    pruning.read_cluster_apps,
    pruning.read_time_range,
    pruning.filter_mixed_predicates,
    schemas.read_json_inferred,
    schemas.read_csv_inferred,
    schemas.infer_event_log_schema,
    schemas.switch_schema_at_run_time,
    schemas.json_field_drift,
    # Inventory
    files.list_log_files,
    files.skipped_files_audit,
    files.rolling_log_gaps,
    partitions.show_partitions,
    partitions.show_partitions_matching,
    partitions.partition_sizes,
    partitions.partitions_by_time_zone,
    partitions.partitions_with_rows,
    health.log_coverage,
    health.damaged_files_audit,
    health.copied_log_files,
    health.log_arrival_lag,
    retention.plan_log_retention,
    # Applications
    summaries.application_summary,
    summaries.job_durations,
    summaries.job_failure_causes,
    costs.sql_execution_costs,
    costs.executor_utilization,
    costs.application_idle_time,
    costs.daily_usage_by_user,
    runs.run_time_regressions,
    runs.property_changes_between_runs,
    runs.spark_property_usage,
    lineage.table_usage,
    lineage.table_lineage_reach,
    # Tasks
    skew.straggler_tasks,
    skew.shuffle_read_skew,
    skew.stage_memory_pressure,
    failures.host_failure_rates,
    failures.wasted_task_time,
    failures.unfinished_tasks,
    failures.failure_incidents,
    retries.stage_retries,
    retries.speculation_outcomes,
    load.peak_concurrent_tasks,
    load.approx_run_time_percentiles,
    load.stage_critical_path,
    culprits.trace_job_failures,
    scheduling.stage_launch_delays,
    scheduling.simulate_core_scaling,
    # Text logs and executor samples
    volumes.log_level_counts,
    volumes.error_signatures,
    volumes.approx_distinct_messages,
    volumes.frequent_stack_frames,
    errors.assemble_error_records,
    errors.search_aggregated_logs,
    errors.errors_before_job_failure,
    samples.executor_metrics_hourly,
    samples.heap_before_task_failure,
    memory.unused_executor_memory,
    # Stored tables
    exports.quarantine_malformed_lines,
    exports.export_task_table,
    exports.refresh_app_totals,
    backfill.backfill_daily_reports,
    timeline.merge_application_logs,
    # Monitors
    monitors.stream_failed_jobs,
    monitors.stream_task_windows,
    monitors.stream_job_status,
    monitors.stream_error_bursts,
    monitors.stream_partition_inventory,
    # Models
    run_time.fit_task_run_time,
    failure_risk.predict_task_failure,
    profiles.cluster_app_profiles,
    templates.mine_log_templates,
    anomalies.detect_anomalous_runs,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}

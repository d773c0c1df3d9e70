WITH tagged AS (
    SELECT DISTINCT dt, app_id FROM spark_properties WHERE property = 'spark.yarn.tags' AND contains(value, 'KYUUBI')
), timed_stages AS (
    SELECT DISTINCT dt, app_id, stage_id FROM task_ends WHERE run_ms IS NOT NULL
), large_stages AS (
    SELECT dt
    FROM task_ends
    WHERE reason = 'Success' AND run_ms IS NOT NULL
    GROUP BY dt, app_id, stage_id, stage_attempt_id
    HAVING sum(run_ms) > 0 AND 10240 <=
        (sum(input_bytes) + sum(remote_read_bytes + local_read_bytes)
            + sum(shuffle_write_bytes) + sum(output_bytes)) / 1048576
), counts AS (
    SELECT
        dt,
        (SELECT count(*) FROM spark_events WHERE dt = one.dt AND event_kind = 'JobEnd' AND job_result = 'JobFailed')
            AS failed_jobs,
        (SELECT least(count(*), 100) FROM timed_stages WHERE dt = one.dt) AS skewed_stages,
        (SELECT least(count(*), 50) FROM task_ends WHERE dt = one.dt) AS slow_task_deserialization,
        (SELECT count(*) FROM tagged WHERE dt = one.dt) AS tagged_apps,
        (SELECT least(count(*), 100) FROM timed_stages JOIN tagged USING (dt, app_id) WHERE dt = one.dt)
            AS skewed_stages_of_tagged_apps,
        (SELECT least(count(*), 100) FROM large_stages WHERE dt = one.dt) AS stage_throughput
    FROM (SELECT DISTINCT dt FROM event_records) AS one
)
SELECT dt, report, row_count FROM counts UNPIVOT (row_count FOR report IN (COLUMNS(* EXCLUDE (dt))))

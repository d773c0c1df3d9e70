-- Every task's end, repeats included.
SELECT
    * EXCLUDE (metrics),
    metrics[1] AS deserialize_ms,
    metrics[2] AS run_ms,
    metrics[3] AS cpu_ns,
    metrics[4] AS gc_ms,
    metrics[5] AS peak_memory,
    metrics[6] AS memory_spilled,
    metrics[7] AS disk_spilled,
    metrics[8] AS input_bytes,
    metrics[9] AS remote_read_bytes,
    metrics[10] AS local_read_bytes,
    metrics[11] AS shuffle_write_bytes,
    metrics[12] AS output_bytes
FROM (
    SELECT
        dt, hour, app_id, modified_at, stage_id, stage_attempt_id, task_id, launch_ms, finish_ms, host,
        doc ->> '/Task Type' AS task_type,
        doc ->> '/Task End Reason/Reason' AS reason,
        doc ->> '/Task End Reason/Block Manager Address/Host' AS blamed_host,
        doc ->> '/Task End Reason/Class Name' AS exception_class,
        try_cast(regexp_extract((doc -> '/Task Info/Index')::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS task_index,
        doc ->> '/Task Info/Executor ID' AS executor_id,
        CASE (doc -> '/Task Info/Failed')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS failed,
        (doc -> '/Task Info/Speculative')::VARCHAR = 'true' AS speculative,
        list_transform(
            json_extract(doc -> '/Task Metrics', [
                '/Executor Deserialize Time', '/Executor Run Time', '/Executor CPU Time', '/JVM GC Time',
                '/Peak Execution Memory', '/Memory Bytes Spilled', '/Disk Bytes Spilled', '/Input Metrics/Bytes Read',
                '/Shuffle Read Metrics/Remote Bytes Read', '/Shuffle Read Metrics/Local Bytes Read',
                '/Shuffle Write Metrics/Shuffle Bytes Written', '/Output Metrics/Bytes Written'
            ]),
            lambda number: try_cast(regexp_extract(number::VARCHAR, '^-?[0-9]+$') AS BIGINT)
        ) AS metrics
    FROM spark_events
    WHERE event_kind = 'TaskEnd'
)

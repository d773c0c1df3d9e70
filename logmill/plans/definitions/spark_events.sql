-- The records as typed columns. event_kind is the event's name without its package and prefix.
SELECT
    * EXCLUDE (numbers),
    regexp_extract(event, '^(?:org\.apache\.spark\.sql\.execution\.ui\.)?SparkListener(.*)', 1) AS event_kind,
    numbers[1] AS timestamp_ms,
    numbers[2]::INT AS executor_cores,
    numbers[3] AS execution_id,
    numbers[4] AS execution_ms,
    numbers[5] AS job_id,
    numbers[6] AS submitted_ms,
    numbers[7] AS completed_ms,
    numbers[8]::INT AS stage_id,
    numbers[9]::INT AS stage_attempt_id,
    numbers[10] AS task_id,
    numbers[11] AS launch_ms,
    numbers[12] AS finish_ms
FROM (
    SELECT
        *,
        doc ->> '/Event' AS event,
        doc ->> '/App Name' AS app_name,
        doc ->> '/User' AS user_name,
        doc ->> '/Job Result/Result' AS job_result,
        doc ->> '/Job Result/Exception/Message' AS job_error,
        doc ->> '/Task Info/Host' AS host,
        list_transform(
            json_extract(doc, [
                '/Timestamp', '/Executor Info/Total Cores', '/executionId', '/time', '/Job ID', '/Submission Time',
                '/Completion Time', '/Stage ID', '/Stage Attempt ID', '/Task Info/Task ID', '/Task Info/Launch Time',
                '/Task Info/Finish Time'
            ]),
            lambda number: try_cast(regexp_extract(number::VARCHAR, '^-?[0-9]+$') AS BIGINT)
        ) AS numbers
    FROM event_records
)

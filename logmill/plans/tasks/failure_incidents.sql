WITH RECURSIVE hits AS (
    SELECT DISTINCT app_id, host, floor(finish_ms / 3600000) AS slot FROM task_ends WHERE failed
), links AS (
    SELECT DISTINCT one.app_id, other.app_id AS neighbour FROM hits AS one JOIN hits AS other USING (host, slot)
), reached AS (
    -- Only an application that is smaller than all its neighbours can name an incident.
    SELECT app_id, app_id AS origin FROM links GROUP BY app_id HAVING app_id = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (app_id)
)
SELECT app_id, incident, count(*) OVER (PARTITION BY incident) AS incident_apps
FROM (SELECT app_id, min(origin) AS incident FROM reached GROUP BY app_id)

WITH RECURSIVE links AS (
    SELECT DISTINCT source, unnest(tables_written) AS target
    FROM (SELECT unnest(tables_read) AS source, tables_written FROM query_plans)
), paths (upstream, downstream, hops) USING KEY (upstream, downstream) AS (
    SELECT source, target, 1 FROM links
    UNION ALL
    SELECT DISTINCT paths.upstream, target, paths.hops + 1
    FROM paths
    JOIN links ON source = paths.downstream
    ANTI JOIN recurring.paths AS known ON known.upstream = paths.upstream AND known.downstream = target
)
SELECT upstream, downstream, hops FROM paths WHERE upstream <> downstream

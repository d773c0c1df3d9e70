SELECT line[5:] AS frame, count(*) AS occurrences
FROM text_lines
WHERE kind = 'container' AND starts_with(line, chr(9) || 'at ')
GROUP BY frame
QUALIFY 100 * occurrences >= sum(occurrences) OVER ()

-- The number of errors of each source at each instant.
SELECT source, broker_time, count(*) AS at_once
FROM {{decoded_logs}}
WHERE contains(line, 'ERROR')
GROUP BY ALL

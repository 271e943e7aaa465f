SELECT concat(
    '{"window":{"start":"', strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z'),
    '","end":"', strftime(window_end, '%Y-%m-%dT%H:%M:%S.000Z'), '"}',
    ',"groupBy":' || to_json(group_by),
    ',"term_type":' || to_json(term_type),
    ',"state":' || to_json(state),
    ',"count":', cnt, ',"groupByType":"', group_by_type, '"}'
) AS value
FROM (SELECT * FROM {{bank_counts}} UNION ALL SELECT * FROM {{merchant_counts}})

SELECT run_id, CASE WHEN report_json IS NULL THEN 'absent'
    WHEN report IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
    counters[1] AS rows_in, counters[2] AS rows_out, list_sum(counters[3:])::BIGINT AS rows_removed,
    rows_in - rows_removed = rows_out AS balanced
FROM (
    SELECT *, if(report IS NULL, NULL, [
        if(json_type(report, name) IN ('BIGINT', 'UBIGINT'), try_cast(report ->> name AS BIGINT), 0)
        FOR name IN ['rows_in', 'rows_out', 'rows_dropped_unrecoverable', 'rows_dropped_bad_dates',
            'duplicates_removed', 'rows_dropped_missing_price', 'rows_dropped_missing_region']
    ]) AS counters
    FROM (SELECT *, if(json_type(try_cast(report_json AS JSON)) = 'OBJECT', report_json, NULL) AS report
        FROM audit_reports)
)

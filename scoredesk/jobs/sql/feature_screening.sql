SELECT request_id, foo, amount, try_cast(tenure_days AS SMALLINT) AS tenure_days,
    CASE WHEN host IS NOT NULL THEN {
        'options': list_transform(options, lambda option:
            CASE WHEN option IS NOT NULL THEN {'value': option.value, 'name': option.name} END),
        'cores': cores::BIGINT
    } END AS process,
    CASE
        WHEN amount IS NULL THEN 'amount is null'
        WHEN unique_requests.tenure_days NOT BETWEEN -32768 AND 32767 THEN 'tenure_days is no smallint'
        WHEN host IS NULL THEN 'process is null'
        WHEN len(list_filter(options, lambda option: option IS NOT NULL AND option.name IS NULL)) > 0
            THEN 'process.options[].name is null'
    END AS fault
FROM unique_requests LEFT JOIN runs USING (run_id)

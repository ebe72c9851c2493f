SELECT code, date, close, volume, ma20, vma20, forward_high, horizon_complete,
    if(success, 'Success', 'Fail') AS status
FROM ${judged_bars}
WHERE signal

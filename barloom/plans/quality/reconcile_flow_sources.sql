WITH trades AS (
    SELECT * FROM ${latest_fetches}
    UNPIVOT INCLUDE NULLS (net FOR investor_class IN (kt, bh, ts, sm, bk, ek, yk, eb, pe, fr, ef, tot))
)
SELECT code, date, investor_class, files.net AS file_net, trades.net AS trades_net,
    files.net - trades.net AS difference
FROM ${read_flow_files} files JOIN trades USING (code, date, investor_class)
WHERE files.net IS DISTINCT FROM trades.net

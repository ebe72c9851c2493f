SELECT code, date, ts + sm + yk AS inst_net, fr AS foreign_net,
    CASE
        WHEN inst_net > foreign_net AND inst_net > 0 THEN 'inst'
        WHEN foreign_net > inst_net AND foreign_net > 0 THEN 'foreign'
        ELSE ''
    END AS label
FROM daily_agent

-- Net buying per fetch, with a column per investor class.
SELECT code, date, fetch_id,
    sum(net) FILTER (investor = '금융투자')::BIGINT AS kt,
    sum(net) FILTER (investor = '보험')::BIGINT AS bh,
    sum(net) FILTER (investor = '투신')::BIGINT AS ts,
    sum(net) FILTER (investor = '사모')::BIGINT AS sm,
    sum(net) FILTER (investor = '은행')::BIGINT AS bk,
    sum(net) FILTER (investor = '기타금융')::BIGINT AS ek,
    sum(net) FILTER (investor IN ('연기금 등', '연기금등'))::BIGINT AS yk,
    sum(net) FILTER (investor = '기타법인')::BIGINT AS eb,
    sum(net) FILTER (investor = '개인')::BIGINT AS pe,
    sum(net) FILTER (investor = '외국인')::BIGINT AS fr,
    sum(net) FILTER (investor = '기타외국인')::BIGINT AS ef,
    sum(net) FILTER (investor = '전체')::BIGINT AS tot
FROM (SELECT DISTINCT * FROM investor_trades)
GROUP BY code, date, fetch_id

SELECT * FROM ${flow_file_days}
UNPIVOT (net FOR investor_class IN (kt, bh, ts, sm, bk, ek, yk, eb, pe, fr, ef, tot))

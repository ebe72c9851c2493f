-- The data lines of price and flow files, each with its file's header.
SELECT file_id, kind, code, lines[1] AS header, unnest(lines[2:]) AS cells,
    generate_subscripts(lines[2:], 1)::INTEGER AS line_no
FROM ${file_cells}

WITH @clean_lines@
SELECT trade_date, token, list_sort(list(DISTINCT stream_id)) AS streams,
       count(DISTINCT stream_id) AS n_streams, count(*) AS n_lines
FROM clean_lines WHERE token IS NOT NULL GROUP BY trade_date, token

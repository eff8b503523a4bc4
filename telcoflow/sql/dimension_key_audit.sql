-- Dimension lookup keys held by two or more rows, with row and distinct-row counts.
WITH k AS (
  SELECT 'subscribers' AS table_name, 'msisdn' AS key_name, msisdn AS key_value, md5(s::VARCHAR) AS h FROM subscribers s
  UNION ALL SELECT 'location_mtd', 'subs_id|msisdn', subs_id || '|' || msisdn, md5(m::VARCHAR) FROM location_mtd m
  UNION ALL SELECT 'location_mm', 'subs_id|msisdn', subs_id || '|' || msisdn, md5(m::VARCHAR) FROM location_mm m
  UNION ALL SELECT 'cells', 'lacci_id', lacci_id, md5(c::VARCHAR) FROM cells c
  UNION ALL SELECT 'cells', 'eci', eci, md5(c::VARCHAR) FROM cells c
  UNION ALL SELECT 'cells', 'cgi_post', cgi_post, md5(c::VARCHAR) FROM cells c
  UNION ALL SELECT 'products', 'rkey', rkey, md5(p::VARCHAR) FROM products p)
SELECT table_name, key_name, key_value, count(*)::BIGINT AS "rows", count(DISTINCT h)::BIGINT AS variants
FROM k WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) >= 2

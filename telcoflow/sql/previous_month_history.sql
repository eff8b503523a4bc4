-- History rows dated in the month before the run date (2026-12-10).
SELECT trx_date, subs_id, msisdn, lacci_id FROM location_mtd
WHERE try_strptime(trx_date, '%Y-%m-%d')::DATE BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'

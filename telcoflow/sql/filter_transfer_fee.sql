-- Transfer-fee top-ups and pay-as-you-go bonus entries, by case-insensitive code.
SELECT 'recharge' AS kind, recharge_id AS code FROM recharges WHERE upper(recharge_method) = 'TPFEE'
UNION ALL
SELECT 'bonus' AS kind, l4 AS code FROM bonus_catalogue WHERE upper(source) = 'PAYD'

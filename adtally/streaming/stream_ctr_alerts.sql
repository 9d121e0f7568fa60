SELECT seq, clicked, ad_id, ts, if(ctr < 0.1, 'low', 'recovered') AS alert, ctr
FROM smoothed
WHERE source = 'stored' AND n >= 30 AND (ctr < 0.1 OR ctr > 0.15)
QUALIFY alert != lag(alert, 1, 'recovered') OVER (PARTITION BY ad_id ORDER BY n)

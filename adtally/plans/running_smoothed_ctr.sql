SELECT seq, clicked, ad_id, ts, n, click_ma, impression_ma, ctr
FROM smoothed
WHERE source = 'stored'

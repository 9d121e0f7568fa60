SELECT seq, clicked, ad_id, ts, click_ma, impression_ma, ctr
FROM smoothed
WHERE source = 'history'

SELECT kind, seq, clicked, ad_id, ts, ctr
FROM smoothed
WHERE source = 'topics'

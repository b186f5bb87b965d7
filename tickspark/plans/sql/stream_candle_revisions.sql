-- uses: daily_revisions
SELECT *, (row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_day))::INTEGER AS revision
FROM daily_revisions

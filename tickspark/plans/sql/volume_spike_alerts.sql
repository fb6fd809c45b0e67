SELECT tick_id, symbol, fetch_timestamp, total_volume_usd, avg(total_volume_usd) OVER recent AS baseline_volume,
    total_volume_usd / baseline_volume AS spike_ratio
FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL AND total_volume_usd > 0
WINDOW recent AS (PARTITION BY symbol ORDER BY fetch_timestamp, tick_id ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 12
    AND total_volume_usd > (SELECT volume_spike_multiplier FROM job_settings WHERE settings_id = 'default') * baseline_volume

WITH lists AS (
    SELECT tick_id, symbol, [point FOR point IN sparkline_7d IF point > 0] AS points FROM price_ticks
)
SELECT tick_id, symbol, len(points)::INT AS point_count, list_min(points) AS low_price, list_max(points) AS high_price,
    list_avg(points) AS avg_price, 100 * (points[-1] - points[1]) / points[1] AS change_percent,
    list_max([abs(100 * (points[i + 1] - points[i]) / points[i]) FOR i IN range(1, len(points))]) AS largest_step_percent
FROM lists WHERE len(points) > 0

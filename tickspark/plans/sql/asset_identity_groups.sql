WITH RECURSIVE uses AS (
    SELECT DISTINCT coin_id, upper(trim(symbol, ' ')) AS ticker FROM price_ticks WHERE coin_id IS NOT NULL AND ticker != ''
), reachable (coin_id, other) AS (
    SELECT coin_id, coin_id FROM uses
    UNION
    SELECT reachable.coin_id, onward.coin_id
    FROM reachable JOIN uses ON uses.coin_id = reachable.other JOIN uses onward USING (ticker)
), members AS (
    SELECT * FROM uses JOIN (SELECT coin_id, min(other) AS group_id FROM reachable GROUP BY ALL) USING (coin_id)
), sizes AS (
    SELECT group_id, count(DISTINCT coin_id) AS group_coins, count(DISTINCT ticker) AS group_symbols FROM members GROUP BY ALL
)
SELECT coin_id, group_id, group_coins, group_symbols, count(*) AS own_symbols FROM members JOIN sizes USING (group_id) GROUP BY ALL

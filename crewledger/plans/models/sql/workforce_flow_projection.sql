WITH RECURSIVE placed AS (
    SELECT party_id, date_trunc('month', mth_end_dt) AS month, min(bo_id) AS bo_id
    FROM headcount_snapshots WHERE party_id IS NOT NULL AND bo_id IS NOT NULL
    GROUP BY ALL
), past AS (
    SELECT p.bo_id, later.bo_id AS to_bo_id
    FROM placed p LEFT JOIN placed later ON later.party_id = p.party_id AND later.month = p.month + INTERVAL 1 MONTH
    WHERE p.month < (SELECT max(month) FROM placed)
), rates AS (
    SELECT bo_id, to_bo_id, count(*) / sum(count(*)) OVER (PARTITION BY bo_id) AS rate FROM past
    GROUP BY bo_id, to_bo_id
    UNION ALL
    SELECT DISTINCT bo_id, bo_id, 1 FROM placed ANTI JOIN past USING (bo_id)
), stock AS (
    SELECT bo_id, 0 AS months_ahead, count(*)::DOUBLE AS people
    FROM placed WHERE month = (SELECT max(month) FROM placed) GROUP BY bo_id
    UNION ALL
    SELECT to_bo_id, months_ahead + 1, sum(people * rate)
    FROM stock JOIN rates USING (bo_id) WHERE months_ahead < 12 GROUP BY 1, 2
)
SELECT bo_id, months_ahead, coalesce(people, 0) AS expected_people
FROM (SELECT bo_id, unnest(range(1, 13))::INT AS months_ahead FROM (SELECT DISTINCT bo_id FROM placed))
LEFT JOIN stock USING (bo_id, months_ahead)

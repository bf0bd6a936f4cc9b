-- uses: snapshot_months
WITH present AS (
    SELECT party_id, month, min(dep_name_l2) AS division FROM snapshot_months WHERE party_id IS NOT NULL GROUP BY ALL
), report_months AS (
    SELECT unnest(generate_series(min(month) + INTERVAL 12 MONTH, max(month), INTERVAL 1 MONTH)) AS report_month
    FROM snapshot_months
)
SELECT strftime(report_month, '%Y%m')::INT AS mth_id, p.division, count(*) AS person_months,
       count(*) - count(later.party_id) AS leavers, 12 * leavers / person_months AS turnover
FROM present p
LEFT JOIN present later ON later.party_id = p.party_id AND later.month = p.month + INTERVAL 1 MONTH
JOIN report_months ON p.month < report_month AND p.month >= report_month - INTERVAL 12 MONTH
GROUP BY 1, 2

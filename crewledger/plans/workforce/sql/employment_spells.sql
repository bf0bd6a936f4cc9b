-- uses: snapshot_months
WITH present AS (
    SELECT party_id, month, first_month, last_month, bool_or(is_maternity > 0) AS on_leave,
           bool_or(is_intern > 0) AS intern,
           date_diff('month', lag(month) OVER (PARTITION BY party_id ORDER BY month), month) - 1 AS away
    FROM snapshot_months WHERE party_id IS NOT NULL
    GROUP BY party_id, month, first_month, last_month
)
SELECT party_id, spell_nr, strftime(min(month), '%Y%m')::INT AS first_mth_id,
       strftime(max(month), '%Y%m')::INT AS last_mth_id,
       count(*)::INT AS months_present, (count(*) FILTER (on_leave))::INT AS leave_months,
       (count(*) FILTER (intern))::INT AS intern_months, nullif(max(away), 0)::INT AS months_away,
       bool_or(month = first_month) AS from_start, bool_or(month = last_month) AS ongoing
FROM (SELECT *, (count(*) FILTER (away IS DISTINCT FROM 0) OVER (PARTITION BY party_id ORDER BY month))::INT AS spell_nr
      FROM present)
GROUP BY party_id, spell_nr

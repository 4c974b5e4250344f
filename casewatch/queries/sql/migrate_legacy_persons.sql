SELECT printf('%011d', fnr) AS person_id, siste_aktivitet AS last_activity_at,
       neste_paminnelsetidspunkt AS next_reminder_at
FROM (SELECT DISTINCT fnr, siste_aktivitet, neste_paminnelsetidspunkt FROM legacy_persons)
WHERE fnr >= 0 AND siste_aktivitet IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY fnr) = 1

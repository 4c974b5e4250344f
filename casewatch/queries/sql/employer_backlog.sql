SELECT employer_id, count(*) AS case_count, count(DISTINCT person_id) AS person_count,
       count(*) FILTER (state = 'AVVENTER_INNTEKTSMELDING') AS awaiting_report,
       min(changed_at) AS oldest_changed_at, rank() OVER (ORDER BY count(*) DESC) AS place
FROM final_cases
WHERE state NOT IN (FROM terminal)
GROUP BY employer_id

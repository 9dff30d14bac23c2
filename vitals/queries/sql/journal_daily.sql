SELECT *, 'export' AS source FROM journal_export_daily
UNION ALL BY NAME
SELECT *, 'form' AS source
FROM journal_form_daily f
WHERE NOT EXISTS (SELECT 1 FROM journal_export_daily e WHERE e.user_id = f.user_id AND e.date >= f.date)

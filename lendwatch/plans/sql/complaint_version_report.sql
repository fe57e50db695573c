-- Complaints published more than once: versions, distinct versions, first and last publication, response change.
WITH r AS (SELECT * FROM complaint_log WHERE complaint_id IS NOT NULL),
g AS (SELECT complaint_id, count(*) AS versions, min(published_at) AS first_published, max(published_at) AS last_published,
             count(DISTINCT coalesce(company_response_to_consumer, chr(0) || 'NULL')) AS responses FROM r GROUP BY 1),
dv AS (SELECT complaint_id, count(*) AS distinct_versions FROM (SELECT DISTINCT * FROM r) GROUP BY 1)
SELECT g.complaint_id, versions, distinct_versions, first_published, last_published, responses > 1 AS response_changed
FROM g JOIN dv USING (complaint_id) WHERE versions > 1

steps AS (SELECT * FROM workflow_log WHERE workflow = 'vendor_onboarding'),
sc AS (
  SELECT case_id, step, score FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id, step ORDER BY started_at DESC, run_id DESC) AS rn
    FROM steps WHERE step IN ('screening', 'due_diligence')) WHERE rn = 1),
cases AS (SELECT case_id, max(vendor_id) AS vendor_id FROM steps GROUP BY case_id),
j AS (
  SELECT c.case_id, c.vendor_id,
         (SELECT score FROM sc WHERE sc.case_id = c.case_id AND step = 'screening') AS screening_score,
         (SELECT score FROM sc WHERE sc.case_id = c.case_id AND step = 'due_diligence') AS diligence_score
  FROM cases c)
SELECT case_id, vendor_id, screening_score, diligence_score,
       CASE WHEN screening_score IS NULL THEN NULL WHEN screening_score < 70 THEN 'reject'
            WHEN diligence_score IS NULL THEN NULL WHEN diligence_score >= 80 THEN 'negotiate'
            WHEN diligence_score >= 60 THEN 'conditional' ELSE 'reject' END AS decision
FROM j

p AS (SELECT vendor_id, CASE status WHEN 'approved' THEN 'Active' ELSE 'Under Review' END AS new_status FROM (
        SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY ended_at DESC NULLS LAST, run_id DESC) AS rn
        FROM workflow_log WHERE workflow = 'performance_review' AND step = 'approval' AND status IN ('approved', 'rejected')
          AND vendor_id IS NOT NULL) WHERE rn = 1)
SELECT v.vendor_id, coalesce(p.new_status, v.status) AS status, p.new_status IS NOT NULL AS patched
FROM c_vendors v LEFT JOIN p USING (vendor_id)

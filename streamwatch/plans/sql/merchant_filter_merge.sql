SELECT id, org_type, merchant_id, edit_id AS last_edit_id
FROM merchant_filter_edits
QUALIFY row_number() OVER (PARTITION BY id ORDER BY edited_at DESC, edit_id DESC) = 1
    AND edit_kind <> 'delete'
UNION ALL
SELECT id, org_type, merchant_id, NULL
FROM merchant_filter
WHERE id NOT IN (SELECT id FROM merchant_filter_edits)

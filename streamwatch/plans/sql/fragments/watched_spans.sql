-- Each version of a row that watches a merchant, with the times at which it came and went.
WITH versions AS (
    SELECT *, TIMESTAMPTZ '-infinity' AS edited_at, 'insert' AS edit_kind FROM merchant_filter
    UNION BY NAME
    SELECT * FROM merchant_filter_edits
)
SELECT
    merchant_id, edited_at AS came,
    lead(edited_at, 1, TIMESTAMPTZ 'infinity') OVER (PARTITION BY id ORDER BY edited_at, edit_id)
        AS went
FROM versions
QUALIFY edit_kind <> 'delete' AND org_type = '1' AND merchant_id IS NOT NULL AND came < went

SELECT id, org_type, merchant_id FROM merchant_filter WHERE org_type = '1'

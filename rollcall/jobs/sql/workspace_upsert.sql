SELECT workspace_id, user_pk, created_at, modified_at, status, in_cart, filter3, task_progress
FROM workspace
QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY modified_at DESC) = 1

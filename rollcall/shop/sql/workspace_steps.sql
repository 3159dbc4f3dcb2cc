SELECT workspace_id AS ws_id, status AS ws_status,
    filter1_1, filter1_2, filter2, filter3, filter4, filter5, filter6, task_progress
FROM workspace

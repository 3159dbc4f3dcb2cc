SELECT id AS child_id, date_birth, gender, user_id FROM families_child WHERE parent_id IS NOT NULL

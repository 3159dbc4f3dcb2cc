SELECT workspace_id, username, user_pk AS user_id, child_info, shelf_period, created_at AS created_time,
    modified_at AS recently_modified_time, in_cart AS is_in_cart, notes_from_home, notes_from_center,
    short_notes, notes_without_photo, note_comments, albums, off_ratio_photos,
    device_model, device_version, device_os, device_id
FROM workspace

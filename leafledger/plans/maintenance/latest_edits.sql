-- The latest edit of each position.
FROM specimen_edits
QUALIFY row_number() OVER (PARTITION BY $position ORDER BY edited_at DESC, edit_id DESC) = 1

SELECT membership.*, typed.member IS NULL AS is_new FROM membership LEFT JOIN typed USING (member, class_term)

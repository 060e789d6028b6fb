SELECT DISTINCT message_id, user_id, item_id, interaction_type, rating, received_at AS logged_at,
    CASE WHEN user_id IS NULL THEN 'user_id' WHEN item_id IS NULL THEN 'item_id' ELSE 'interaction_type' END
        AS missing_field
FROM interactions
WHERE user_id IS NULL OR item_id IS NULL OR interaction_type IS NULL

SELECT DISTINCT message_id, user_id, item_id, interaction_type, rating, received_at AS logged_at
FROM interactions
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND interaction_type IS NOT NULL

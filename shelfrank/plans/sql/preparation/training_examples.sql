-- uses: preprocess_reviews
SELECT row_no, split, user_idx, item_idx, is_positive AS label, rating_normalized,
    count(*) FILTER (split = 'train') OVER same_user AS user_reviews,
    avg(overall) FILTER (split = 'train') OVER same_user AS user_avg_rating,
    avg(is_positive) FILTER (split = 'train') OVER same_user AS user_positive_ratio,
    count(*) FILTER (split = 'train') OVER same_item AS item_reviews,
    avg(overall) FILTER (split = 'train') OVER same_item AS item_avg_rating,
    avg(is_positive) FILTER (split = 'train') OVER same_item AS item_positive_ratio
FROM preprocess_reviews
WINDOW same_user AS (PARTITION BY user_idx), same_item AS (PARTITION BY item_idx)

-- uses: review_pieces
SELECT row_no,
    (count(DISTINCT piece) FILTER (piece IN (
        -- The fixed positive words.
        'good', 'great', 'excellent', 'amazing', 'love', 'best', 'perfect', 'awesome', 'fantastic',
        'wonderful', 'outstanding', 'superb', 'brilliant', 'impressive', 'incredible', 'spectacular',
        'delightful', 'fabulous', 'exceptional', 'remarkable', 'quality', 'recommend', 'satisfied', 'happy',
        'beautiful', 'nice', 'pleasant', 'enjoyable', 'comfortable', 'reliable', 'sturdy', 'durable',
        'efficient', 'effective', 'helpful', 'useful', 'powerful', 'fast', 'quick', 'easy', 'simple',
        'convenient', 'affordable'
    )))::INT AS positive_words_count,
    (count(DISTINCT piece) FILTER (piece IN (
        -- The fixed negative words.
        'bad', 'poor', 'worst', 'terrible', 'hate', 'awful', 'disappointing', 'useless', 'broken',
        'defective', 'horrible', 'pathetic', 'waste', 'garbage', 'junk', 'cheap', 'failed', 'returned',
        'refund', 'complaint', 'avoid', 'never', 'disgusting', 'unacceptable', 'frustrating', 'annoying',
        'difficult', 'hard', 'complicated', 'confusing', 'slow', 'expensive', 'overpriced', 'uncomfortable',
        'unreliable', 'flimsy', 'weak', 'fragile'
    )))::INT AS negative_words_count
FROM review_pieces
GROUP BY row_no

-- uses: review_pieces
SELECT row_no, place, piece AS word
FROM review_pieces
WHERE length(piece) > 2 AND piece NOT IN (
    -- The function words that are never keywords.
    'the', 'and', 'but', 'for', 'with', 'from', 'was', 'are', 'were', 'been', 'have', 'has', 'had', 'does',
    'did', 'will', 'would', 'could', 'should', 'may', 'might', 'can', 'this', 'that', 'these', 'those', 'you',
    'she', 'they', 'your', 'his', 'her', 'its', 'our', 'their', 'what', 'which', 'who', 'when', 'where',
    'why', 'how', 'all', 'each', 'every', 'both', 'few', 'more', 'most', 'other', 'some', 'such', 'nor',
    'not', 'only', 'own', 'same', 'than', 'too', 'very', 'just', 'don', 'now'
)

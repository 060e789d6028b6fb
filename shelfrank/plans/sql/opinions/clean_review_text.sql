SELECT row_no,
    lower(coalesce(review_text, ''))
        .regexp_replace('(http|www)[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g')
        .regexp_replace('[^\pZ\t-\r\x1c-\x1f\x85]+@[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g')
        .regexp_replace('<[^\n]*?>', '', 'g')
        .regexp_replace('[^a-z0-9\pZ\t-\r\x1c-\x1f\x85.!?,''-]', '', 'g')
        .regexp_replace('[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')
        .trim() AS cleaned_text
FROM reviews

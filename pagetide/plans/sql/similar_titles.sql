WITH unit AS (
    SELECT pagename, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY pagename)) AS share
    FROM title_weights
    WHERE weight > 0
),
pairs AS (
    SELECT own.pagename, other.pagename AS similar_pagename, sum(own.share * other.share) AS similarity
    FROM unit AS own JOIN unit AS other ON own.term = other.term AND own.pagename <> other.pagename
    WHERE own.pagename IN (SELECT pagename FROM top_pages_by_month)
    GROUP BY ALL
)
SELECT *, row_number() OVER best::INTEGER AS similar_rank
FROM pairs
WINDOW best AS (PARTITION BY pagename ORDER BY round(similarity, 6) DESC, similar_pagename)
QUALIFY similar_rank <= 5

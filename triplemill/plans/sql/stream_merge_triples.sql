SELECT s, p, o,
    count(DISTINCT feed_id) AS message_count,
    min(arrived_at) AS first_arrived_at,
    max(arrived_at) AS last_arrived_at,
    first(g ORDER BY arrived_at DESC, feed_id DESC) AS last_g,
    EXISTS (FROM fact WHERE (fact.s, fact.p, fact.o) = (feed.s, feed.p, feed.o)) AS was_known
FROM triple_feed AS feed
GROUP BY s, p, o
